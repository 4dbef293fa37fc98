"""Build a copy of the smallest tables with edge-case rows added. All texts, handles and links are synthetic."""

import itertools
import json

from tests.brute_force import is_valid_vector
from tests.support import copy_tables, read_rows, utc

# Synthetic messages, some deliberately garbled.
MESSAGES = [
    None,
    "",
    " \t\n ",
    "RT @someone: snack time http://example.invalid/a #crunchy",
    "caf\xc3\xa9 and caf\xe9 and caf\xc3\x83\xc2\xa9, it\x92s \x81 \xed\xa0\x80 \xc0\xaf \xf0\x9f\x98\x80",
    "@someone\U0001f600 ❤\ufe0f\u200d\U0001f525❤\ufe0f\u200d \U0001f44d\U0001f3fd\U0001f3fd \U0001f9ff",
    "ＲＴ ＠someone： ＃snacks\xa0 www x 中文",
    "zzqx qqzx",
    "a\x00b\x1cc\x85d awww yes",
    "hot hot cookies cookie cookies " * 400,
]
DATES = [
    None,
    "",
    "2024-02-29",
    "2023-02-29",
    " 2024-03-05",
    "2024-3-5 00:00:00",
    "2024-03-051",
    "1970-01-01T00:00Z",
]
LENSES = [
    None,
    "[]",
    "nan",
    "['a',]",
    " [ 'a' , \"b'c\",'' ] ",
    "['a, b', 'a, b']",
    "['a']\n",
    "['a' 'b']",
    "['a\nb']",
]
CATEGORIES = [None, "", "Snacking", "snacking", "Beverages", "Snacking ", "a/b=c"]
TOPICS = [None, "", "cookies", "Cookies", "～", "\U0001f600", "cookies "]
TAGS = [None, "relevant", "irrelevant", "Relevant", "1", "relevant "]


def mention(topic, start, end):
    return {
        "topic": topic,
        "lens": topic and "Products",
        "start_index": start,
        "end_index": end,
    }


MENTIONS = [
    None,
    [],
    [None, mention(None, 0, 1), mention("jam", None, 3)],
    [
        mention("jam", 0, 2),
        mention("jam", 0, 2),
        mention("nuts", 2, 2),
        mention("dip", -1, 2),
    ],
    [
        mention("jam", 3, 2**31 - 1),
        mention("nuts", -(2**31), 5),
        mention("dip", 35, 40),
    ],
    [mention(f"topic {index}", index, index + 3) for index in range(150)],
]

# Synthetic JSON lines; all but the first three are deliberately malformed.
LINES = [
    '{"_unit_id": 7, "message": 12, "is_relevant": true, "taxonomies": [null, {}], "extra": {"a": [1]}}',
    '  {"taxonomies": null, "message": "a\\n\\u00e9\\"", "_unit_id": -9223372036854775808}\t',
    '{"_unit_id": 7}',
    "",
    " \t",
    "\xa0",
    "null",
    '[{"_unit_id": 8}]',
    '{"_unit_id": 8} x',
    '{"_unit_id": 8}{"_unit_id": 9}',
    '{"_unit_id": 8},0]',
    '{"_unit_id": 8}]',
    '{"_unit_id": "8"}',
    '{"_unit_id": 8.0}',
    '{"_unit_id": null}',
    '{"_unit_id": 9223372036854775808}',
    "{'_unit_id': 8}",
    '{"_unit_id": 8, "taxonomies": ""}',
    '{"_unit_id": 8, "taxonomies": {}}',
    '{"_unit_id": 8, "taxonomies": [1]}',
    '{"_unit_id": 8, "taxonomies": [{"start_index": "x"}]}',
    '{"_unit_id": 8, "message": "cut of',
]


def _make_edge_case_posts(count):
    columns = {
        "message": MESSAGES,
        "inclusion": MESSAGES[:7],
        "date": DATES,
        "taxonomies_lenses": LENSES,
        "category": CATEGORIES,
        "topic": [*TOPICS, "jam", "jam", "dip", "dip"],
        "is_relevant": TAGS,
        "taxonomies": [*MENTIONS, None],
    }
    values = zip(*map(itertools.cycle, columns.values()))
    return [dict(zip(columns, row)) for row in itertools.islice(values, count)]


def _make_edge_case_vectors(valid_vector, count):
    """Return a few invalid or scaled vectors, padded to ``count`` with duplicates of ``valid_vector``."""
    invalid = [
        None,
        [],
        valid_vector[:47],
        [*valid_vector, 1.0],
        [0.0] * 48,
        [None, *valid_vector[1:]],
        [float("nan"), *valid_vector[1:]],
    ]
    unusual = [
        [float("inf"), *valid_vector[1:]],
        [2 * value for value in valid_vector],
        [0.0] * 47 + [1.0],
    ]
    return [*invalid, *unusual, *[valid_vector] * count][:count]


def write_edge_case_tables(source_dir, target_dir):
    """Write skewed tables: a third of unlabeled rows belong to one post, a third of training vectors are identical."""
    tables = {}
    for name, id_column in [
        ("train", "_unit_id"),
        ("test", "_unit_id"),
        ("live", "source_id"),
    ]:
        posts, vectors = read_rows(source_dir, f"{name}_posts"), read_rows(
            source_dir, f"{name}_vectors"
        )
        for index, post in enumerate(_make_edge_case_posts(60)):
            posts.append(
                {
                    **post,
                    id_column: index - 3,
                    "fetched_at": utc(2024, 3, 31, 23, index),
                }
            )
        edge_case_vectors = _make_edge_case_vectors(
            next(
                row["embedding"] for row in vectors if is_valid_vector(row["embedding"])
            ),
            50,
        )
        vectors += [
            {id_column: index + 12, "embedding": vector}
            for index, vector in enumerate(edge_case_vectors)
        ]
        tables.update({f"{name}_posts": posts, f"{name}_vectors": vectors})

    refetches = enumerate(_make_edge_case_posts(90) * 2)
    tables["live_posts"] += [
        {**post, "source_id": 30, "fetched_at": utc(2024, 4, 1 + n % 3)}
        for n, post in refetches
    ]
    tables["live_vectors"] += tables["live_vectors"][-45:]

    redelivered_line = json.dumps(
        {"_unit_id": tables["train_posts"][0]["_unit_id"], "is_relevant": "irrelevant"}
    )
    tables["tagged_lines"] = read_rows(source_dir, "tagged_lines") + [
        {
            "line_id": 10**9 + index,
            "file_name": f"odd-{index // 9}.json",
            "json_text": line,
        }
        for index, line in enumerate([*LINES, redelivered_line, redelivered_line])
    ]
    tables["query_words"] = read_rows(source_dir, "query_words") + [
        {"phrase": phrase, "topic": "cookies", "category": category}
        for phrase in ["", "hot hot", "HOT-cookies cookie cookies hot", "Caf\xe9"]
        for category in ["", "a/b=c"]
    ]
    return copy_tables(source_dir, target_dir, **tables)
