"""Production operator settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from hitsieve.llm.domains import fit_domain_classifier
from hitsieve.llm.mixing import Mixture, fit_mixture
from hitsieve.llm.packing import SequencePacker
from hitsieve.llm.tokenizing import tokenize_pieces

LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0


def language_mixture(docs: DataFrame, max_rate: float) -> Mixture:
    """Fit sampling rates that target :data:`LANGUAGE_WEIGHTS`, training the classifier on rows with a ``lang``."""
    classifier = fit_domain_classifier(docs, "lang", list(LANGUAGE_WEIGHTS))
    return fit_mixture(docs, classifier, LANGUAGE_WEIGHTS, max_rate)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with its token ids replaced by their CRC-32."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_pieces(docs, path, SEQUENCE_TOKENS, SEPARATOR_ID)
    return SequencePacker(SEQUENCE_TOKENS).pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
