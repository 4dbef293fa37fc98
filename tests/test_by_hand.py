"""Tests for report jobs on small synthetic datasets with hand-computed expected results."""

import math
from datetime import date

import pytest

from hitsieve.plans import (
    cleaning,
    clustering,
    diagnostics,
    embedding,
    geometry,
    intake,
    keywords,
    topics,
)
from tests.support import copy_tables, utc


def zero_pad(size, *elements):
    return [*map(float, elements), *[0.0] * (size - len(elements))]


def sigmoid(logit):
    return 1 / (1 + math.exp(-logit))


# The mean word vector is zero, so a text's score is sigmoid(10 * cosine similarity to the label word).
AXES = {
    "snacking": (1, 0),
    "snack": (1, 0),
    "technology": (-2, 0),
    "beverages": (0, 1),
    "music": (0, -1),
}
WORD_EMBEDDINGS = [
    {"word": word, "embedding": zero_pad(32, *coords)} for word, coords in AXES.items()
]


def live(source_id, message=None, hour=0, **fields):
    return {
        "source_id": source_id,
        "message": message,
        "fetched_at": utc(2024, 3, 20, hour),
        **fields,
    }


def make_tagged_posts(*posts):
    return [
        {"_unit_id": unit_id, **post} for unit_id, post in enumerate(posts, start=1)
    ]


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    def run_job(job, job_kwargs=None, **tables):
        result = job(
            spark,
            copy_tables(tiny_dir, tmp_path, word_vectors=WORD_EMBEDDINGS, **tables),
            **(job_kwargs or {}),
        )
        rows = result.orderBy(*result.columns).collect()
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        ]

    return run_job


def test_audit_tagged_deliveries(run):
    existing = '{"_unit_id": 1, "is_relevant": "relevant"}'
    new = '{"_unit_id": 9, "is_relevant": "Relevant"}'
    texts = [
        ("a", existing),
        ("a", existing),
        ("a", new),
        ("a", " "),
        ("a", '{"topic": "no id"}'),
        ("b", "{"),
    ]
    lines = [
        {"line_id": i, "file_name": name, "json_text": text}
        for i, (name, text) in enumerate(texts)
    ]
    assert run(
        intake.audit_tagged_deliveries,
        tagged_lines=lines,
        train_posts=make_tagged_posts({}),
    ) == [
        ("a", 5, 3, 1, 1, 1, 2, 1),
        ("b", 1, 0, 1, 0, 0, 0, 0),
    ]


def test_validate_post_tables(run):
    valid_post = {
        "category": "Snacking",
        "date": "2024-03-05 10:00:00",
        "is_relevant": "relevant",
        "message": "x",
    }
    assert run(
        intake.validate_post_tables,
        train_posts=make_tagged_posts(
            valid_post,
            {"category": "snacking", "date": "2024-02-30", "is_relevant": "1"},
        ),
        train_vectors=make_tagged_posts(
            {"embedding": zero_pad(48, 1)}, {"embedding": zero_pad(48)}
        ),
        test_posts=[],
        live_posts=[
            live(7, "x", category="Beverages", date="05/03/2024"),
            live(7),
            live(8, "", date="2024-03-05"),
        ],
        live_vectors=[{"source_id": 8, "embedding": zero_pad(48, 2)}] * 2,
    ) == [
        ("live", 3, 2, 1, 2, 2, None, 2),
        ("test", 0, 0, 0, 0, 0, 0, 0),
        ("train", 2, 2, 1, 1, 1, 1, 1),
    ]


def test_cleaning_rule_counts(run):
    messages = [
        "caf\xc3\xa9",
        "RT @bob: #tea",
        "http://a.b",
        "[URL]",
        "hi @al \N{HOT BEVERAGE}",
        None,
    ]
    assert run(
        cleaning.cleaning_rule_counts,
        live_posts=[live(1, message) for message in messages],
        ascii_folds=[{"symbol": "\xe9", "ascii_text": "e"}],
        emoji_names=[{"emoji": "\N{HOT BEVERAGE}", "emoji_name": "hot_beverage"}],
    ) == [
        (1, 1, 0, -1),
        (2, 1, 0, 0),
        (3, 1, 0, -2),
        (4, 1, 0, -5),
        (5, 1, 1, -10),
        (6, 1, 1, -5),
        (7, 1, 0, -2),
        (8, 1, 0, 2),
        (9, 1, 0, 11),
        (10, 1, 0, -1),
    ]


def test_unknown_words(run):
    posts = [
        live(1, "Zorp snack zorp"),
        live(1, "zorp"),
        live(2, "zorp blip music music"),
        live(3),
    ]
    assert run(embedding.unknown_words, live_posts=posts) == [
        ("blip", 1, 1, 1 / 8),
        ("zorp", 4, 2, 4 / 8),
    ]


def test_topic_similarity(run):
    posts = [
        live(key, topic=topic)
        for key, topic in [(1, "a"), (1, "a"), (2, "a"), (1, "b"), (3, "c"), (4, "d")]
    ]
    coords_by_id = {1: (6, 0), 2: (0, 8), 3: (0, -1)}
    vectors = [
        {"source_id": key, "embedding": zero_pad(48, *coords)}
        for key, coords in coords_by_id.items()
    ]
    assert run(geometry.topic_similarity, live_posts=posts, live_vectors=vectors) == [
        ("a", 1, "b", 0.4, 2),
        ("a", 2, "c", 1.8, 2),
        ("b", 1, "a", 0.4, 1),
        ("b", 2, "c", 1.0, 1),
        ("c", 1, "b", 1.0, 1),
        ("c", 2, "a", 1.8, 1),
    ]


def test_cluster_profiles(run):
    vectors = make_tagged_posts(
        *({"embedding": zero_pad(48, x)} for x in (1, 1.01, 1.02, 1.03, 1.04, 1.05, 9))
    )
    tags = [
        ("tea", "relevant"),
        ("tea", "relevant"),
        ("jam", "relevant"),
        ("jam", "irrelevant"),
        (None, "unsure"),
    ]
    posts = make_tagged_posts(
        *({"topic": topic, "is_relevant": tag} for topic, tag in tags)
    )
    assert run(
        clustering.cluster_profiles, train_vectors=vectors, train_posts=posts
    ) == [
        (-1, 1, 0, 0, None, None, 0),
        (1, 6, 3, 1, 0.75, "jam", 2),
    ]


def test_cluster_keywords(spark, run):
    assignment = spark.createDataFrame(
        [(1, 5), (2, 5), (3, -1), (9, 6)], "source_id long, cluster_id long"
    )
    posts = [
        live(1, "old words"),
        live(1, "tea tea jam", hour=1),
        live(2),
        live(3, "jam"),
        live(4, "unassigned"),
    ]
    assert run(
        clustering.cluster_keywords, {"assignment": assignment}, live_posts=posts
    ) == [
        (-1, 1, "jam", 1, math.log(2), 1),
        (5, 1, "tea", 2, 2 / 3 * math.log(4 / 3), 2),
        (5, 2, "jam", 1, 1 / 3 * math.log(2 / 3), 2),
    ]


def test_seed_topic_scores(run):
    posts = [live(1, "music"), live(1, "snack", hour=1), live(2, "beverages"), live(3)]
    assert run(topics.seed_topic_scores, live_posts=posts) == [
        (1, True, sigmoid(10 * (1 - 0.5**0.5))),
        (2, False, sigmoid(10 * (0 - 0.5**0.5))),
        (3, False, 0.5),
    ]


def test_best_theme_label(run):
    messages = ["snack", "snack snack snack music", "snack beverages", "zorp"]
    posts = [live(1, message, topic="chips") for message in messages] + [
        live(2, "music")
    ]
    assert run(topics.best_theme_label, live_posts=posts) == [
        ("chips", "beverages", 1, 0.25, sigmoid(10 * 0.5**0.5)),
        ("chips", "none", 1, 0.25, 0.5),
        ("chips", "snacking", 2, 0.5, (sigmoid(10) + sigmoid(10 * 0.9**0.5)) / 2),
    ]


def test_daily_topic_trends(run):
    hits = [
        (1, "snack", 1),
        (1, "music", 1),
        (2, "snack", 1),
        (3, "technology", 7),
        (4, "snack", 8),
        (5, "zorp", 15),
    ]
    posts = [
        live(key, message, topic="chips", date=f"2024-03-{day:02}")
        for key, message, day in hits
    ]
    assert run(
        topics.daily_topic_trends, live_posts=[*posts, live(6, "snack", topic="chips")]
    ) == [
        ("chips", date(2024, 3, 1), 2, 2, 2, 0, None),
        ("chips", date(2024, 3, 7), 1, 0, 2, 0, None),
        ("chips", date(2024, 3, 8), 1, 1, 1, 2, -0.5),
        ("chips", date(2024, 3, 15), 1, 0, 0, 1, -1.0),
    ]


def test_score_drift(run):
    train = make_tagged_posts({"message": "technology"}, {"message": "snack"})
    rows = run(
        topics.score_drift,
        train_posts=train,
        live_posts=[live(1), *[live(2, "snack")] * 3],
    )
    assert rows[0] == (0, 1, 0, 0.5, 0.0, -0.5) and rows[1:5] == [
        (i, 0, 0, 0.0, 0.0, -0.5) for i in range(1, 5)
    ]
    assert rows[5] == (5, 0, 1, 0.0, 0.25, -0.25) and rows[6:9] == [
        (i, 0, 0, 0.0, 0.0, -0.25) for i in range(6, 9)
    ]
    assert rows[9:] == [(9, 1, 3, 0.5, 0.75, 0.0)]


def test_gather_keyword_hits(run):
    phrase_topics = [
        ("Ha-Ha", "laugh"),
        ("ha ha", "laugh"),
        ("caf\xe9", "coffee"),
        ("!!", "nothing"),
        ("old", "gone"),
    ]
    phrases = [
        {"phrase": phrase, "topic": topic, "category": "Beverages"}
        for phrase, topic in phrase_topics
    ]
    posts = [
        live(1, "old"),
        live(1, "oh ha ha HA, a cafe", hour=1),
        live(2, "ha cafeteria"),
    ]
    assert run(keywords.gather_keyword_hits, live_posts=posts, query_words=phrases) == [
        (1, "Beverages", "coffee", 1, 6),
        (1, "Beverages", "laugh", 2, 2),
    ]


def test_suggest_query_words(run):
    posts = [
        live(1, "snack time"),
        live(2, "snack snack"),
        live(3, "technology time"),
        live(4),
    ]
    phrases = [{"phrase": "Snack-Time", "topic": "t", "category": "Snacking"}]
    assert run(keywords.suggest_query_words, live_posts=posts, query_words=phrases) == [
        ("Snacking", 1, "snack", 2, 2, 1.0),
        ("Snacking", 2, "snack snack", 1, 1, 2 / 12**0.5),
    ]


def test_mention_contexts(run):
    def make_mention(start, end):
        return {
            "topic": "tea",
            "lens": "Drinks",
            "start_index": start,
            "end_index": end,
        }

    message = "\N{COOKIE}" * 35 + "tea!"
    posts = [
        live(1, message, taxonomies=[make_mention(35, 38), None, make_mention(36, 40)]),
        live(2, "tea", taxonomies=[]),
    ]
    assert run(keywords.mention_contexts, live_posts=posts) == [
        (1, 1, "tea", "Drinks", True, "tea", "\N{COOKIE}" * 30, "!"),
        (1, 2, None, None, False, None, None, None),
        (1, 3, "tea", "Drinks", False, None, None, None),
    ]


def test_lens_counts(run):
    raw_lenses = [
        (1, """['A, B', "Kids' Treats" , 'A, B']"""),
        (1, "['A, B']"),
        (2, "['A, B']"),
    ]
    raw_lenses += [(3, "['A, B', 'cut"), (4, "[]")]
    posts = [
        live(key, category="Snacking", taxonomies_lenses=text)
        for key, text in raw_lenses
    ]
    assert run(
        keywords.lens_counts, live_posts=[*posts, live(5, taxonomies_lenses="['A, B']")]
    ) == [
        ("Snacking", "A, B", 4, 2),
        ("Snacking", "Kids' Treats", 1, 1),
    ]


def test_topic_noise_rates(run):
    tags = [
        ("chips", "relevant"),
        *[("chips", "irrelevant")] * 3,
        ("chips", "unsure"),
        ("jam", None),
    ]
    train = make_tagged_posts(
        *(
            {"category": "Snacking", "topic": topic, "is_relevant": tag}
            for topic, tag in tags
        )
    )
    hits = [(1, "chips"), (1, "chips"), (2, "chips"), (2, "tea")]
    posts = [live(key, category="Snacking", topic=topic) for key, topic in hits]
    assert run(keywords.topic_noise_rates, train_posts=train, live_posts=posts) == [
        ("Snacking", "chips", 1, 3, 0.75, 2, 1.5),
        ("Snacking", "jam", 0, 0, None, 0, None),
        ("Snacking", "tea", 0, 0, None, 1, None),
    ]


def test_keyword_exclusion_terms(run):
    off_topic = [
        "poker night chips",
        "poker poker night chips",
        "poker night",
        "night casino",
    ]
    tags = [(message, "irrelevant") for message in off_topic] + [
        ("salty chips", "relevant"),
        ("dip", "relevant"),
    ]
    keyword = {"category": "Snacking", "topic": "chips"}
    train = make_tagged_posts(
        *(keyword | {"message": text, "is_relevant": tag} for text, tag in tags)
    )
    assert run(diagnostics.keyword_exclusion_terms, train_posts=train) == [
        ("Snacking", "chips", 1, "night", 4, 0, 1.0),
        ("Snacking", "chips", 2, "poker", 3, 0, 0.75),
    ]
