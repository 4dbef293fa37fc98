"""Toxicity classification by compression distance, using a toxic and a non-toxic Zstandard dictionary.

Most of a toxic document is non-toxic text, so dictionaries trained on full documents barely differ. The toxic
dictionary is therefore trained on each toxic document's most informative windows, and the non-toxic one on
the words of non-toxic documents. Every window of every text is compressed with both. The savings threshold
for a hit and the logistic regression that maps a text's hits to its score are calibrated on all labelled rows.

A word's windows are the lowercased word and its stems (fixed-length prefixes), so forms absent from the
labelled data are also detected. A word is a hit if any of its windows is, and very long words are split into
several. Null or empty text has no hits, and a score never depends on the id or other columns. Null labels are
ignored, and an id with multiple labels is toxic if any label is. Without toxic training examples, no text is
predicted toxic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    broadcast,
    ceil,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    flatten,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from hitsieve.functions.matrices import from_matrix
from hitsieve.llm.corpus import bounded_sample
from hitsieve.llm.expressions import let, text_or_empty
from hitsieve.llm.logistic import fit_logistic
from hitsieve.llm.words import dictionary_encode, rebatch_by_size
from hitsieve.operators.joins import lookup_join
from hitsieve.operators.ranking import top_per_group
from hitsieve.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]{1,24}"
# A much larger non-toxic dictionary could match any word from fragments and would no longer discriminate.
DICTIONARY_BYTES = 8 * 1024
DICTIONARY_WINDOWS = 20_000
BLOCK_BYTES = 8 * 1024 * 1024
# Candidate hit thresholds for calibration, as the fraction saved relative to the non-toxic compressed length.
SAVINGS_THRESHOLDS = np.arange(1, 20) / 20

STEM_LENGTHS = (4, 5, 6, 7)
INFORMATIVE_WINDOWS_PER_DOCUMENT = 4
MIN_EVIDENCE_NATS = 5.0
# Texts with more distinct words than this contain rare words by chance, so their votes are down-weighted.
FULL_VOTE_WORDS = 300
# Drop windows far weaker than the document's best: that one explains the label, so they are likely noise.
MIN_FRACTION_OF_BEST = 0.5

# Delimiters make short words long enough to match. Padding is needed as Zstandard skips matching on the last bytes.
_OPEN, _CLOSE, _PADDING = b"<<<", b">", bytes(24)
_MIN_MATCH = 6
# The dictionary trainer rejects fewer samples than this, and input that small can be used in full.
_MIN_TRAINING_WINDOWS = 100


@dataclass(frozen=True)
class CompressionDictionaries:
    """Contents of the toxic and non-toxic (``ordinary``) dictionaries, each at most ``DICTIONARY_BYTES`` long."""

    toxic: bytes
    ordinary: bytes

    def measure(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words`` and ``hits``, the word counts that meet each of :data:`SAVINGS_THRESHOLDS`."""
        contents = self.toxic, self.ordinary

        def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in rebatch_by_size(batches, BLOCK_BYTES):
                word_lists = pc.split_pattern(block["text"], " ")
                words, indices = dictionary_encode(
                    pc.list_flatten(word_lists).cast(pa.string())
                )
                levels = np.searchsorted(
                    SAVINGS_THRESHOLDS, _best_savings(words, *contents), side="right"
                )[indices]
                bins = (
                    pc.list_parent_indices(word_lists).to_numpy()
                    * (len(SAVINGS_THRESHOLDS) + 1)
                    + levels
                )
                counts = np.bincount(
                    bins, minlength=len(block) * (len(SAVINGS_THRESHOLDS) + 1)
                ).reshape(len(block), -1)
                totals = np.cumsum(counts[:, ::-1], axis=1, dtype=np.int32)[:, ::-1]
                columns = {
                    "doc_id": block["doc_id"],
                    "n_words": totals[:, 0],
                    "hits": from_matrix(totals[:, 1:]),
                }
                yield pa.record_batch(columns)

        normalized_text = let(
            concat_ws(" ", _extract_lowercase_words()),
            lambda text: when(text != "", text),
        )
        texts = docs.select(col("doc_id").cast("long"), normalized_text.alias("text"))
        return texts.mapInArrow(count_hits, "doc_id long, n_words int, hits array<int>")


@dataclass(frozen=True)
class Calibration:
    """The hit threshold, as an index into :data:`SAVINGS_THRESHOLDS`, and the logistic regression weights."""

    level: int
    weights: tuple[float, ...]

    def score(self, hit_counts: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and ``n_hits``."""
        hits = col("hits")[self.level]
        score = 1 / (
            1
            + exp(
                -sum(
                    weight * feature
                    for weight, feature in zip(self.weights, _features(hits))
                )
            )
        )
        predicted = (score >= 0.5).cast("int")
        return hit_counts.select(
            "doc_id",
            score.alias("score"),
            predicted.alias("predicted"),
            hits.alias("n_hits"),
        )


def score_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``toxic``) and score every row. See :meth:`Calibration.score` for the output.

    The dictionaries are trained on at most ``max_documents`` labelled ids; calibration uses all of them.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = materialize(
        doc_labels.agg(F.max(col("toxic").cast("int") > 0).alias("is_toxic")), "labels"
    )
    sample = broadcast(bounded_sample(doc_labels, max_documents, col("doc_id")))
    dictionaries = train_dictionaries(
        docs.select("doc_id", "text").join(sample, "doc_id")
    )
    hit_counts = materialize(dictionaries.measure(docs), "hits")
    return calibrate(lookup_join(hit_counts, doc_labels, "doc_id")).score(hit_counts)


def train_dictionaries(examples: DataFrame) -> CompressionDictionaries:
    """Train both dictionaries on deduplicated (``text``, ``is_toxic``) rows."""
    deduplicated = examples.select("text", "is_toxic").distinct()
    words = array_distinct(_extract_lowercase_words()).alias("words")
    texts = materialize(
        deduplicated.select(xxhash64("text").alias("example"), "is_toxic", words),
        "examples",
    )
    occurrences = texts.select("example", "is_toxic", explode("words").alias("word"))

    windows = occurrences.filter("is_toxic").withColumn(
        "window", explode(_word_windows(col("word")))
    )
    by_word = windows.join(_find_toxic_windows(texts), "window").groupBy(
        "example", "word"
    )
    scored = by_word.agg(F.max(struct("nats", "window")).alias("best")).select(
        "example", "best.*"
    )
    top_windows = top_per_group(
        scored,
        "example",
        [desc("nats"), col("window")],
        INFORMATIVE_WINDOWS_PER_DOCUMENT,
    )
    fraction_of_best = col("nats") / F.max("nats").over(Window.partitionBy("example"))
    toxic_windows = top_windows.withColumn("share", fraction_of_best).filter(
        col("share") >= MIN_FRACTION_OF_BEST
    )
    nontoxic_windows = occurrences.filter("NOT is_toxic").select(
        _mark_word_boundary(col("word")).alias("window")
    )
    return CompressionDictionaries(
        _train_dictionary(toxic_windows), _train_dictionary(nontoxic_windows)
    )


def calibrate(labelled: DataFrame) -> Calibration:
    """Select the threshold and logistic regression that best predict ``is_toxic`` from hit counts.

    Log features are rounded to one decimal, so the collected count table stays bounded regardless of row count.
    """
    by_level = labelled.select(
        "is_toxic", "n_words", posexplode("hits").alias("level", "n_hits")
    )
    features = _features(col("n_hits"))
    grouped = by_level.groupBy(
        "level", *(feature.alias(f"feature{i}") for i, feature in enumerate(features))
    )
    counts = sorted(
        grouped.agg(count_if("is_toxic"), count_if(~col("is_toxic"))).collect()
    )
    # Add a pseudocount of one non-toxic text with no hits, so the prediction defaults to "not toxic".
    pseudocounts = [
        [level, 1, *[0] * len(features), 1] for level in range(len(SAVINGS_THRESHOLDS))
    ]
    table = np.array([*counts, *pseudocounts], np.float64)
    by_threshold = (
        table[table[:, 0] == level] for level in range(len(SAVINGS_THRESHOLDS))
    )
    fits = [
        fit_logistic(rows[:, 1:-2], rows[:, -2], rows[:, -1]) for rows in by_threshold
    ]
    best_level = min(range(len(fits)), key=lambda level: fits[level][1])
    return Calibration(best_level, tuple(fits[best_level][0].tolist()))


def _features(hits: Column) -> list[Column]:
    hit_rate_pct = 100.0 * hits / (col("n_words") + 50)
    return [
        lit(1.0),
        F.round(log1p(hits), 1),
        F.round(log1p(hit_rate_pct), 1),
        least(hits, lit(2)),
    ]


def _extract_lowercase_words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0)


def _mark_word_boundary(word: Column) -> Column:
    """Append a space to distinguish a full word from a stem with the same letters."""
    return concat(word, lit(" "))


def _word_windows(word: Column) -> Column:
    return array(
        _mark_word_boundary(word),
        *(substring(_mark_word_boundary(word), 1, length) for length in STEM_LENGTHS),
    )


def _find_toxic_windows(texts: DataFrame) -> DataFrame:
    """Return windows that occur mostly in toxic texts, with their log-likelihood ratio against chance as ``nats``."""
    n_toxic_texts, n_texts = texts.agg(count_if("is_toxic"), F.count("*")).first()
    prior = (n_toxic_texts + 1) / (n_texts + 2)
    n_toxic = col("toxic")
    n_nontoxic = col("ordinary")
    window = explode(array_distinct(flatten(transform("words", _word_windows)))).alias(
        "window"
    )
    # Use integer weights (thousandths) so the sum does not depend on aggregation order.
    weight = ceil(
        1000 * FULL_VOTE_WORDS / greatest(array_size("words"), lit(FULL_VOTE_WORDS))
    )
    votes = texts.withColumn("vote", when(col("is_toxic"), weight).otherwise(-weight))
    label_counts = count_if("is_toxic").alias("toxic"), count_if(
        ~col("is_toxic")
    ).alias("ordinary")
    counts = (
        votes.select("is_toxic", "vote", window)
        .groupBy("window")
        .agg(*label_counts, F.sum("vote").alias("votes"))
    )

    def log_ratio_term(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * log(count / (n_toxic + n_nontoxic) / expected_rate)
        ).otherwise(0.0)

    nats = log_ratio_term(n_toxic, prior) + log_ratio_term(n_nontoxic, 1 - prior)
    is_mostly_toxic = (col("votes") > 0) & (n_toxic > prior * (n_toxic + n_nontoxic))
    return counts.filter(is_mostly_toxic & (nats >= MIN_EVIDENCE_NATS)).select(
        "window", nats.alias("nats")
    )


def _train_dictionary(occurrences: DataFrame) -> bytes:
    """Train a dictionary on the most frequent windows, repeating each about ``log2(count)`` times in the samples."""
    top_windows = (
        occurrences.groupBy("window")
        .count()
        .orderBy(desc("count"), "window")
        .take(DICTIONARY_WINDOWS)
    )
    delimited = [
        (_OPEN + window.encode() + _CLOSE, count.bit_length())
        for window, count in top_windows
    ]
    samples = [
        window
        for repeat in range(64)
        for window, repeats in delimited
        if repeat < repeats
    ]
    if len(samples) < _MIN_TRAINING_WINDOWS:
        return b"".join(window for window, _ in delimited)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=200, d=8, split_point=1.0
    ).as_bytes()


def _best_savings(
    words: pa.Array, toxic_dict: bytes, nontoxic_dict: bytes
) -> np.ndarray:
    """Return, per word, the largest fraction any window saves with the toxic dictionary over the non-toxic one."""
    full_words = pc.binary_join_element_wise(words, "", " ")
    max_savings = np.zeros(len(words))
    compressors = _build_compressor(toxic_dict), _build_compressor(nontoxic_dict)
    for length in (None, *STEM_LENGTHS):
        distinct, indices = dictionary_encode(
            pc.utf8_slice_codeunits(full_words, 0, length).cast(pa.binary())
        )
        windows, savings = distinct.to_numpy(zero_copy_only=False), np.zeros(
            len(distinct)
        )
        # Skip windows with no match in the toxic dictionary (most of them), since they cannot yield savings.
        matched = _has_dictionary_match(
            windows, pc.binary_length(distinct).to_numpy(), toxic_dict
        )
        toxic_sizes, nontoxic_sizes = (
            _compressed_lengths(windows[matched], compressor)
            for compressor in compressors
        )
        savings[matched] = 1 - toxic_sizes / nontoxic_sizes
        np.maximum(max_savings, savings[indices], out=max_savings)
    return max_savings


def _has_dictionary_match(
    windows: np.ndarray, sizes: np.ndarray, content: bytes
) -> np.ndarray:
    """Return a mask of the delimited windows that share ``_MIN_MATCH`` consecutive bytes with the dictionary."""

    def byte_ngrams(data: bytes) -> pa.Array:
        return pa.array(
            np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
            & np.uint64(256**_MIN_MATCH - 1)
        )

    # 0xFF never occurs in UTF-8, so an n-gram spanning two windows cannot match.
    sep = _CLOSE + b"\xff" + _OPEN
    found = pc.is_in(
        byte_ngrams(_OPEN + sep.join(windows) + _CLOSE), byte_ngrams(content)
    ).to_numpy(zero_copy_only=False)
    strides = sizes + len(sep)
    return np.logical_or.reduceat(found, np.cumsum(strides) - strides)


def _compressed_lengths(
    windows: Iterable[bytes], compressor: zstandard.ZstdCompressor
) -> np.ndarray:
    """Return compressed lengths excluding frame overhead. A full dictionary match takes about one byte."""
    lengths = np.array(
        [
            len(compressor.compress(_OPEN + window + _CLOSE + _PADDING))
            for window in windows
        ],
        np.int64,
    )
    return np.maximum(lengths - len(compressor.compress(_CLOSE + _PADDING)), 0) + 1


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that uses ``content`` as a raw dictionary.

    Both dictionaries use the same size and parameters and no entropy tables, so they differ only in content.
    """
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=17,
        hash_log=17,
        chain_log=16,
        search_log=4,
        min_match=_MIN_MATCH,
        write_content_size=False,
    )
    padded = content.rjust(DICTIONARY_BYTES) + _CLOSE + 2 * _PADDING
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
