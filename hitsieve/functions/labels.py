"""Label encoding for annotation tags."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Markets, annotation tags and the class labels derived from them for training.
MARKETS = ("Snacking", "Beverages")
RELEVANCE_CODES = {"irrelevant": 0, "relevant": 1}
LABEL = "is_relevant_label"
PREDICTION = "is_relevant_pred"


def encode(value: Column, codes: Mapping, keep_unlisted: bool = False) -> Column:
    """Map a value to its integer code. Unmapped values become null, or are cast to int if ``keep_unlisted``."""
    encoded = when(lit(False), None)
    for category, code in codes.items():
        encoded = encoded.when(value.eqNullSafe(category), code)
    return encoded.otherwise(value if keep_unlisted else None).try_cast("int")
