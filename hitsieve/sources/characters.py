"""Transliteration and emoji lookup tables for text cleaning."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from hitsieve.sources.tables import read_table

# Upper bound for both lookups: transliteration has at most one entry per code point, and there are about 5,000 emoji.
MAX_ENTRIES = sys.maxunicode + 1


def read_ascii_folds(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Read the mapping from symbols to their ASCII transliterations."""
    return _collect_as_dict(read_table(spark, data_dir, "ascii_folds"))


def read_emoji(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Read the mapping from emoji to their names."""
    return _collect_as_dict(read_table(spark, data_dir, "emoji_names"))


def _collect_as_dict(lookup_df: DataFrame) -> dict[str, str]:
    entries = lookup_df.take(MAX_ENTRIES + 1)
    if len(entries) > MAX_ENTRIES:
        raise ValueError(
            f"The list of {lookup_df.columns[0]} values has more entries than Unicode has code points."
        )
    return dict(sorted(entries))
