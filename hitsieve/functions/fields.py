"""Column expressions for post metadata: dates and lens lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    timestamp_micros,
    transform,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_QUOTED_ITEM = """(?:'[^']*+'|"[^"]*+")"""
_QUOTED_LIST = rf"\A *+\[ *+(?:{_QUOTED_ITEM} *+(?:, *+{_QUOTED_ITEM} *+)*+)?\] *+\z"


def post_day(date_text: Column) -> Column:
    """Parse the first ten characters as a YYYY-MM-DD date, returning null if invalid."""
    return regexp_extract(
        date_text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0
    ).try_cast("date")


def _floor_micros(timestamp: Column, interval_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(interval_micros))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return timestamp_micros(_floor_micros(timestamp, MICROS_PER_HOUR))


def utc_day(timestamp: Column) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        (_floor_micros(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column) -> Column:
    """Format a timestamp's UTC month as YYYY-MM."""
    return date_format(utc_day(timestamp), "yyyy-MM")


def quoted_list_items(text: Column) -> Column:
    """Parse a Python-style list of strings into an array. Return null unless the entire text is such a list."""
    items = regexp_extract_all(text, lit(_QUOTED_ITEM), 0)
    return when(
        text.rlike(_QUOTED_LIST),
        transform(items, lambda item: item.substr(lit(2), length(item) - 2)),
    )
