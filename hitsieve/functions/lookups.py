"""Small lookup tables as literal expressions."""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import crc32, from_json, lit, try_element_at


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode a nested list or dictionary as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def look_up_text(key: Column, mapping: Mapping[str, str]) -> Column:
    """Return the mapped value for ``key``, or null if it is missing.

    Spark map lookups are linear scans, so the mapping is hashed into buckets of about two
    entries. This keeps the lookup cost constant regardless of the mapping's size.
    """
    buckets: list[dict[str, str]] = [{} for _ in range(len(mapping) // 2 + 1)]
    for text, value in mapping.items():
        buckets[zlib.crc32(text.encode()) % len(buckets)][text] = value
    bucket_index = (crc32(key.cast("binary")) % len(buckets)).cast("int")
    return try_element_at(
        nested_literal(buckets, "array<map<string,string>>")[bucket_index], key
    )
