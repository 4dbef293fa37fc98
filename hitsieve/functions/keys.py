"""Pseudorandom values derived from key hashes, deterministic across runs and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)


def assign_fold(key: Column, folds: int) -> Column:
    """Hash a key to a fold from 0 to ``folds - 1``. Folds are balanced even for patterned keys."""
    return pmod(xxhash64(key, lit("fold")), lit(folds)).cast("int")


def hash_to_uniform(*keys: Column) -> Column:
    """Hash the keys to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys, lit("uniform")), 11) / float(2**53)


def random_vector(key: Column, size: int) -> Column:
    """Generate a vector of uniform noise between -1 and 1, seeded by ``key``."""
    return transform(
        sequence(lit(1), lit(size)), lambda index: 2 * hash_to_uniform(key, index) - 1
    )


def compute_digest(value: Column) -> Column:
    """Return a non-null 128-bit hash to use as a sort or join key for a large value, such as a vector."""
    return struct(
        xxhash64(lit(1), value).alias("high"), xxhash64(lit(2), value).alias("low")
    )
