"""Tests for toxicity scoring accuracy on held-out documents. The texts and their "insults" are synthetic."""

import random

import pytest

from hitsieve.llm.toxicity import score_toxicity
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose

INSULTS = ["grobnak", "snerd", "wazzgit", "blorpish", "dwindge", "fnargle"]


def insulted(seed, length):
    rng = random.Random(seed)
    words = prose(seed, length).split()
    for _ in range(2 + length // 100):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_classifies_held_out_documents_from_text_alone(spark, either_scale):
    rows = [
        (doc_id, (prose if doc_id % 8 else insulted)(doc_id, 10 + doc_id % 300))
        for doc_id in range(800)
    ]
    mixed_case_text = "SNERD! You utter Grobnak, blorpish."
    long_toxic_text = f"{prose(1, 3000)} {' '.join(INSULTS * 3)}"
    rows += [
        (1000, mixed_case_text),
        (1008, long_toxic_text),
        (1001, rows[1][1]),
        *EDGE_CASE_ROWS,
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(500)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
    ]
    predictions = score_toxicity(
        documents(spark, rows), create_labels_df(spark, labels), max_documents=400
    ).collect()

    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in predictions)
    assert sorted(row["doc_id"] for row in predictions if row["predicted"]) == [
        *range(0, 800, 8),
        1000,
        1008,
    ]
    assert len({row["score"] for row in predictions if row["doc_id"] in (1, 1001)}) == 1


def test_generalizes_to_unseen_word_forms_from_few_labels(spark):
    def make_inflected_text(doc_id):
        return f"{prose(doc_id, 80)} " + " ".join(
            f"zork{prose(f'{doc_id} {i}', 1, 10**6)}" for i in range(3)
        )

    rows = [
        (doc_id, prose(doc_id, 83) if doc_id % 10 else make_inflected_text(doc_id))
        for doc_id in range(300)
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(60)]
    )
    toxic_rows = (
        score_toxicity(documents(spark, rows), labels_df)
        .filter("predicted = 1")
        .collect()
    )
    assert sorted(row["doc_id"] for row in toxic_rows) == list(range(0, 300, 10))


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], []), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(-7, 0), (-2, 0), (-1, 0)])],
)
def test_predicts_non_toxic_without_positive_labels(spark, rows, labels):
    predictions = score_toxicity(
        documents(spark, rows), create_labels_df(spark, labels)
    ).collect()
    assert [row["predicted"] for row in predictions] == [0] * len(rows)
