"""Encode texts as flat NumPy arrays of word ids, in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ROW_BYTES = 32
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], block_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into blocks of about ``block_bytes`` of text. A single text is never split, even if oversized."""
    pending, bytes_left = [], block_bytes
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        while len(batch):
            ends = np.cumsum(sizes, dtype=np.int64)
            count = min(len(batch), int(np.searchsorted(ends, bytes_left)) + 1)
            pending.append(batch.slice(0, count))
            batch = batch.slice(count)
            sizes = sizes[count:]
            bytes_left = bytes_left - ends[count - 1]
            if bytes_left <= 0:
                yield pa.concat_batches(pending)
                pending, bytes_left = [], block_bytes
    if pending:
        yield pa.concat_batches(pending)
    pa.default_memory_pool().release_unused()


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    encoded = values.dictionary_encode()
    # Release the hash table's memory, which would otherwise stay in Arrow's pool and be unavailable to NumPy.
    pa.default_memory_pool().release_unused()
    return encoded.dictionary, encoded.indices.to_numpy()


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of concatenated texts, where ``ids`` index the ``hashes`` of the distinct words."""

    ids: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Lowercase A-Z and split on ASCII whitespace. Null text yields no words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    vocabulary, ids = dictionary_encode(pc.list_flatten(word_lists).cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return EncodedWords(
        ids, hashes, pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one word."""
    return (
        prefix_hashes ^ (prefix_hashes >> np.uint64(29))
    ) * _ODD_MULTIPLIER + word_hashes


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    # Zero-pad each text so shingles never span two texts and short texts still fill one shingle.
    starts = np.cumsum(words.per_text + width) - (words.per_text + width)
    padded = np.zeros(len(words.ids) + width * (len(texts) + 1), np.uint64)
    padded[concatenated_ranges(starts, words.per_text)] = words.hashes[words.ids]
    shingles = padded[:-width]
    for offset in range(1, width):
        shingles = extend_hashes(shingles, padded[offset : offset - width])
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    return [
        _sorted_distinct(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    indices = np.repeat(
        (starts - (np.cumsum(lengths) - lengths)).astype(np.int32), lengths
    )
    indices += np.arange(len(indices), dtype=np.int32)
    return indices
