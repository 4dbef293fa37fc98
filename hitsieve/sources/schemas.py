"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLOATS = ArrayType(FloatType())


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


MENTIONS = ArrayType(_struct(topic=TEXT, lens=TEXT, start_index=INT, end_index=INT))
TAGGED_POSTS = _struct(
    _unit_id=LONG,
    category=TEXT,
    message=TEXT,
    topic=TEXT,
    is_relevant=TEXT,
    inclusion=TEXT,
    date=TEXT,
    taxonomies_lenses=TEXT,
    taxonomies=MENTIONS,
)
LIVE_POSTS = _struct(
    source_id=LONG,
    category=TEXT,
    message=TEXT,
    topic=TEXT,
    inclusion=TEXT,
    date=TEXT,
    taxonomies_lenses=TEXT,
    taxonomies=MENTIONS,
    fetched_at=TimestampType(),
)
TAGGED_LINES = _struct(line_id=LONG, file_name=TEXT, json_text=TEXT)

TABLES = {
    "train_posts": TAGGED_POSTS,
    "test_posts": TAGGED_POSTS,
    "live_posts": LIVE_POSTS,
    "tagged_lines": TAGGED_LINES,
    "train_vectors": _struct(_unit_id=LONG, embedding=FLOATS),
    "test_vectors": _struct(_unit_id=LONG, embedding=FLOATS),
    "live_vectors": _struct(source_id=LONG, embedding=FLOATS),
    "embeddings": _struct(vec_id=LONG, embedding=FLOATS, label=INT),
    "word_vectors": _struct(word=TEXT, embedding=FLOATS),
    "query_words": _struct(phrase=TEXT, topic=TEXT, category=TEXT, lens=TEXT),
    "emoji_names": _struct(emoji=TEXT, emoji_name=TEXT),
    "ascii_folds": _struct(symbol=TEXT, ascii_text=TEXT),
}


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has a column of the wrong type."""


def check_schema(
    df: DataFrame, schema: StructType, name: str, required: Iterable[str] | None = None
) -> None:
    """Raise ``SchemaError`` listing any missing columns and type mismatches. All columns are required by default."""
    actual_types = dict(df.dtypes)
    required = schema.names if required is None else required
    errors = [
        f"column {column} is missing"
        for column in required
        if column not in actual_types
    ]
    errors += [
        f"column {field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if field.name in actual_types
        and actual_types[field.name] != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, name: str, required: Iterable[str] | None = None
) -> DataFrame:
    """Validate ``df`` against ``schema`` and add missing optional columns as nulls. Extra columns are preserved."""
    check_schema(df, schema, name, required)
    missing_fields = [field for field in schema if field.name not in df.columns]
    return df.select(
        "*",
        *[lit(None).cast(field.dataType).alias(field.name) for field in missing_fields],
    )
