"""Column expressions for texts and word arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    transform,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise recomputes it for each use in a lambda."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Recursive doubling avoids copying long arrays once per element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: when(i < offset, x).otherwise(combine(acc[i - offset], x))
        )

    def scan(array: Column) -> Column:
        last_step = log2(greatest(array_size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return let(values, scan)


def bit_mask(flags: Iterable[Column]) -> Column:
    """Build a long bitmask with bit ``i`` set where flag ``i`` is true. Nulls are treated as false."""
    bits = (when(flag, lit(1 << bit)).otherwise(0) for bit, flag in enumerate(flags))
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits, lit(0).cast("long"))
