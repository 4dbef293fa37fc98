"""Stages that apply a single projection and therefore also support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from hitsieve.functions.labels import LABEL, RELEVANCE_CODES, encode
from hitsieve.functions.text import normalize
from hitsieve.functions.vectors import element_columns
from hitsieve.stages.base import Setting, Stage


def _as_pairs(codes: Mapping | Iterable) -> list[list]:
    """Convert a mapping to key-value pairs, since saving it as a JSON object would turn integer keys into strings."""
    return [list(pair) for pair in dict(codes).items()]


class ColumnSelector(Stage, Transformer):
    """Selects the named columns in the given order. Fails fast on an unknown column."""

    columns = Setting("names of the columns to keep", convert=list)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select(*self["columns"])


class MessageCleaner(Stage, Transformer):
    """Normalizes raw social media text using the rules in :mod:`hitsieve.functions.text`."""

    folds = Setting("ASCII replacement of each symbol", convert=dict)
    emoji = Setting("name of each emoji", convert=dict)
    inputCol = Setting("raw text", "message")
    outputCol = Setting("cleaned text", "message_norm")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self["outputCol"],
            normalize(col(self["inputCol"]), self["folds"], self["emoji"]),
        )


class DictionaryEncoder(Stage, Transformer):
    """Maps values to integer codes. Unmapped integers are unchanged; other unmapped values become null."""

    codes = Setting("integer code of each value", _as_pairs(RELEVANCE_CODES), _as_pairs)
    inputCol = Setting("values to encode", "is_relevant")
    outputCol = Setting("integer codes", LABEL)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value = col(self["inputCol"])
        is_integer = isinstance(dataset.select(value).schema[0].dataType, IntegralType)
        codes = {
            key: code for key, code in self["codes"] if (type(key) is int) == is_integer
        }
        return dataset.withColumn(
            self["outputCol"], encode(value, codes, keep_unlisted=is_integer)
        )


class VectorColumns(Stage, Transformer):
    """Extracts the first ``count`` elements of an array into numbered double columns."""

    inputCol = Setting("array of numbers", "embedding")
    prefix = Setting("start of the new columns' names", "vec")
    count = Setting("number of elements to take", 5)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            element_columns(col(self["inputCol"]), self["prefix"], self["count"])
        )
