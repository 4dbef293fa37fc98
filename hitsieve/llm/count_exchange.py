"""Compute corpus-wide counts for each text block's keys without building a single global key table.

Each block sends its distinct 64-bit keys and local counts to the shards of the key space. Each shard sums
the counts and responds to every block with the totals, in request order. A block sends each key once,
regardless of its frequency. Keys are delta-encoded and compressed, many per row, and omitted from responses.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

REQUEST_SCHEMA = "block long, table int, shard int, gaps binary, counts binary"
RESPONSE_SCHEMA = "block long, table int, shard int, totals binary, counted_keys long"


def pack(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers one byte plane at a time, so that unused bits take almost no space."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=8 * len(numbers))
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    chunks = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in planes
    ]
    return b"".join(chunks) + compressor.flush()


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Decompress the output of :func:`pack` into unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(
        8, -1
    )
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def build_count_requests(
    block_id: int, table_id: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Build a block's :data:`REQUEST_SCHEMA` rows for one count table, one row per shard that it has keys in."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    shards = ((keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.int32
    )
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    runs = [slice(start, stop) for start, stop in pairwise([*starts, len(keys)])]
    return pa.record_batch(
        {
            "block": np.full(len(runs), block_id, np.int64),
            "table": np.full(len(runs), table_id, np.int32),
            "shard": shards[starts],
            "gaps": pa.array(
                [pack(np.diff(keys[run], prepend=np.uint64(0))) for run in runs],
                pa.binary(),
            ),
            "counts": pa.array([pack(counts[run]) for run in runs], pa.binary()),
        }
    )


def build_count_responses(requests: DataFrame) -> DataFrame:
    """Return one :data:`RESPONSE_SCHEMA` row per request.

    Summing ``counted_keys`` over a count table gives the number of keys with a positive total.
    """

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(deltas)) for deltas in shard["gaps"]]
        _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(
            inverse, np.concatenate([unpack(counts) for counts in shard["counts"]])
        )
        block_totals = np.split(
            totals[inverse],
            np.cumsum([len(chunk) for chunk in keys[:-1]], dtype=np.int64),
        )
        counted_keys = np.count_nonzero(totals) * (np.arange(len(shard)) == 0)
        responses = shard.select(["block", "table", "shard"]).append_column(
            "totals", [list(map(pack, block_totals))]
        )
        return responses.append_column("counted_keys", [counted_keys])

    return requests.groupBy("table", "shard").applyInArrow(
        aggregate_shard, RESPONSE_SCHEMA
    )


def extract_totals(keys: np.ndarray, responses: pa.Table, table_id: int) -> np.ndarray:
    """Return the total for each key that a block requested from one count table, given all its responses."""
    table_responses = responses.filter(
        responses["table"].to_numpy() == table_id
    ).sort_by("shard")
    totals = np.empty(len(keys), np.int64)
    totals[np.argsort(keys)] = np.concatenate(
        [np.empty(0, np.uint64), *map(unpack, table_responses["totals"])]
    )
    return totals
