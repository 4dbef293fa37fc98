"""Test ML stages in isolation, in pipelines, and through save/load round trips."""

import math

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType

from hitsieve.functions.inference import apply_text_model
from hitsieve.sources import files
from hitsieve.stages import (
    ColumnSelector,
    DictionaryEncoder,
    EntailmentScorer,
    ManifoldClusterer,
    MessageCleaner,
    NewColumns,
    SentenceEncoder,
    StageChain,
    TokenHasher,
    TopicScorer,
    VectorColumns,
    WordMeanEmbedder,
    load_model,
    save_model,
)
from tests.onnx_models import write_model


@pytest.fixture(scope="module")
def words(spark):
    vectors = {
        "chips": [1.0, 0.0],
        "snacking": [2.0, 0.0],
        "laptop": [0.0, 3.0],
        "Jam": [-3.0, 1.0],
    }
    return spark.createDataFrame(vectors.items(), "word string, embedding array<float>")


def texts(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "id int, message_norm string")


def column(df, name):
    return [row[name] for row in sorted(df.collect(), key=lambda row: row["id"])]


def test_selector_preserves_requested_order_and_reports_unknown_column(spark):
    assert ColumnSelector(columns=["message_norm", "id"]).transform(
        texts(spark)
    ).columns == ["message_norm", "id"]
    with pytest.raises(AnalysisException, match="nowhere"):
        ColumnSelector(columns=["id", "nowhere"]).transform(texts(spark))


def test_encoder_returns_null_for_unmapped_strings(spark):
    tags_df = texts(spark, "relevant", "irrelevant", "Relevant", "7", None)
    encoded_df = DictionaryEncoder(inputCol="message_norm", outputCol="y").transform(
        tags_df
    )
    assert column(encoded_df, "y") == [1, 0, None, None, None]


def test_encoder_preserves_unmapped_integers_after_reload(spark, tmp_path):
    df = spark.createDataFrame(
        list(enumerate([1, 2, None, 2**40])), "id int, code long"
    )
    encoder = DictionaryEncoder(
        codes={1: 10, "2": 20}, inputCol="code", outputCol="code"
    )
    loaded = load_model(spark, save_model(spark, encoder, str(tmp_path)))
    assert column(loaded.transform(df), "code") == [10, 2, None, None]


def test_vector_columns(spark):
    df = spark.createDataFrame(
        [(0, [1.5, 2.5, 3.5]), (1, [4.5]), (2, None)], "id int, embedding array<float>"
    )
    result_df = VectorColumns(prefix="x", count=2).transform(df)
    assert sorted(result_df.select("id", "x01", "x02").collect()) == [
        (0, 1.5, 2.5),
        (1, 4.5, None),
        (2, None, None),
    ]


def test_new_columns_drops_overwritten_columns_unless_passthrough(spark):
    transformer = SQLTransformer(
        statement="SELECT id + 1 AS id, message_norm, 5 AS added FROM __THIS__"
    )
    assert NewColumns(transformer).transform(texts(spark, "a", "a")).collect() == [
        (5,),
        (5,),
    ]
    assert NewColumns(transformer, passthrough=True).transform(
        texts(spark, "a")
    ).collect() == [(1, "a", 5)]


def test_word_means_and_topic_scores(spark, words, either_scale):
    df = texts(
        spark, "Chips chips laptop jam", "laptop chips CHIPS", "jam", None, "chips"
    )
    embedded_df = WordMeanEmbedder(words, countCol="known").transform(df)
    assert column(embedded_df, "word_mean") == [
        [2 / 3, 1.0],
        [2 / 3, 1.0],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, 0.0],
    ]
    assert column(embedded_df, "known") == [3, 3, 0, 0, 1]
    scores = column(TopicScorer(words, outputCol="p").transform(df), "p")
    assert scores[2:] == [0.5, 0.5, pytest.approx(1 / (1 + math.exp(-10)))]


def test_out_of_vocabulary_label_has_zero_similarity(spark, words):
    scores = column(
        TopicScorer(words, label="unheard").transform(texts(spark, "laptop")),
        "mnli_proba",
    )
    assert scores == [pytest.approx(1 / (1 + math.exp(10)))]


def test_hashed_vectors_are_order_invariant_after_reload(spark, tmp_path):
    model = TokenHasher(size=8).fit(texts(spark, "all a b", "all b c", "all"))
    loaded = load_model(spark, save_model(spark, model, str(tmp_path)))
    vectors = column(
        loaded.transform(texts(spark, "a b new", "new B a", "all", None, "a b new")),
        "hashed_vector",
    )
    assert loaded["postCount"] == 3
    assert vectors[0] == vectors[1] == vectors[4] and np.linalg.norm(
        vectors[0]
    ) == pytest.approx(1)
    assert vectors[2] == vectors[3] == [0.0] * 8


def test_save_fully_overwrites_previous_model(spark, words, tmp_path):
    save_model(spark, PipelineModel([TopicScorer(words)]), str(tmp_path))
    save_model(spark, DictionaryEncoder(), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["metadata"]


@pytest.mark.parametrize(
    ("stopped_at", "survivor"), [("touch", DictionaryEncoder), ("rename", TopicScorer)]
)
def test_interrupted_save_leaves_loadable_model(
    spark, words, tmp_path, stopped_at, survivor
):
    path = save_model(spark, DictionaryEncoder(), f"{tmp_path}/model")
    with patch.object(files, stopped_at, side_effect=KeyboardInterrupt), pytest.raises(
        KeyboardInterrupt
    ):
        save_model(spark, TopicScorer(words), path)
    assert type(load_model(spark, path)) is survivor
    assert (
        load_model(spark, save_model(spark, TopicScorer(words, label="tea"), path))[
            "label"
        ]
        == "tea"
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["model"]


def test_loaded_model_uses_given_spark_session(spark, words, tmp_path):
    path = save_model(spark, PipelineModel([TopicScorer(words)]), f"{tmp_path}/model")
    new_session = spark.newSession()
    assert (
        load_model(new_session, path).stages[0].words.table.sparkSession is new_session
    )


def test_save_refuses_to_overwrite_source_model_or_unrelated_files(
    spark, words, tmp_path
):
    loaded = load_model(
        spark,
        save_model(spark, PipelineModel([TopicScorer(words)]), f"{tmp_path}/model"),
    )
    with pytest.raises(FileExistsError, match="over itself"):
        save_model(spark, loaded, f"{tmp_path}/model")
    with pytest.raises(FileExistsError, match="other than a saved model"):
        save_model(spark, loaded, str(tmp_path))


def test_apply_text_model_aligns_results_with_input_rows(spark):
    def load_length_model():
        return lambda batch: [len(text) for text in batch]

    length_col = apply_text_model(
        col("message_norm"), load_length_model, IntegerType(), batch_size=2
    )
    df = texts(spark, "ccc", None, "a", "ccc", "", "bb").coalesce(1)
    assert column(df.withColumn("n", length_col), "n") == [3, None, 1, 3, 0, 2]


def test_sentence_encoder_does_not_truncate_long_texts(spark, tmp_path):
    model_dir = write_model(
        tmp_path / "encoder", {"chips": [1.0, 0.0], "laptop": [0.0, 10.0]}
    )
    df = texts(spark, "chips", "chips " * 19 + "laptop", "", None).coalesce(1)
    vectors = column(
        SentenceEncoder(modelDir=model_dir, windowTokens=3, batchSize=4).transform(df),
        "embedding",
    )
    assert vectors == [[1.0, 0.0], pytest.approx([0.95, 0.5]), [0.0, 0.0], None]


def test_entailment_pairs_each_window_with_hypothesis_and_takes_max_score(
    spark, tmp_path
):
    logits = {
        "chips": [0.0, 0.0, 2.0],
        "laptop": [3.0, 0.0, 0.0],
        "snacking": [0.0, 9.0, 1.0],
    }
    scorer = EntailmentScorer(
        modelDir=write_model(tmp_path / "entailment", logits, summed=True),
        windowTokens=8,
    )
    scores = column(
        scorer.transform(texts(spark, "laptop", "laptop " * 10 + "chips", "")),
        "mnli_proba",
    )
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in (-2, 3, 1)]
    )


def test_pipeline_clusters_raw_text_with_pretrained_encoder(spark, tmp_path):
    word_vectors = dict(zip(["chips", "salty", "laptop", "fast"], np.eye(4).tolist()))
    topics = [("chips ", "salty "), ("laptop ", "fast ")]
    messages = [
        "RT #" + 20 * primary + count * secondary
        for primary, secondary in topics
        for count in range(1, 13)
    ]
    posts_df = spark.createDataFrame(
        list(enumerate([*messages, None])), "id long, message string"
    )
    pipeline = StageChain(
        [
            MessageCleaner(folds={}, emoji={}),
            SentenceEncoder(modelDir=write_model(tmp_path / "encoder", word_vectors)),
            ManifoldClusterer(inputSize=4, count=2, keyCol="id"),
        ]
    )
    loaded = load_model(
        spark, save_model(spark, pipeline.fit(posts_df), f"{tmp_path}/model")
    )
    labels = column(loaded.transform(posts_df), "cluster_label")
    assert labels in ([0] * 12 + [1] * 12 + [None], [1] * 12 + [0] * 12 + [None])
