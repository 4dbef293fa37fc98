"""Small test corpora. All texts, addresses, numbers and keys are synthetic."""

import random
import re

import pyarrow as pa

# Column names the operators use internally, included to verify that input tables can use them too.
CONFLICTING_COLUMNS = "row key digest identity rate copies spans measured failure_bits shard slot position score".split()


def prose(seed, count, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(count))


def word(word_id):
    return "".join(
        ["ka", "lo", "mi", "né", "pu", "ra", "si", "to", "ve", "zu"][int(digit)]
        for digit in str(word_id)
    )


def edit_random_words(text, seed, count):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = word(rng.randrange(10**6, 10**7))
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return [token.encode().lower().decode() for token in split_words(text)]


EDGE_CASE_ROWS = [
    (-7, None),
    (-6, ""),
    (-5, " \t\r\n\x0b\x0c"),
    (-4, "One"),
    (-3, "\N{COOKIE} ÀB\xa0c\x85d \x1c\x00 e f　 g\n\n"),
    (-2, prose("twice", 60)),
    (-2, prose("twice", 60)),
    (-1, prose("first", 70)),
    (-1, prose("second", 80)),
    (None, prose("unnamed", 55)),
    (None, None),
    (2**63 - 1, prose("long", 30_000)),
    (-(2**63), "x" * 50_000),
]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows, with a dummy column for each of ``CONFLICTING_COLUMNS``."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).repartition(partitions)


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
