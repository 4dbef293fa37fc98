"""Stages that embed and score cleaned text using a word vector lookup table."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hitsieve.functions.vectors import affinities
from hitsieve.operators.word_model import WordModel
from hitsieve.stages.base import Setting, Stage

TOPIC_SCORE = "mnli_proba"
NEUTRAL_SCORE = 0.5
# Reports compare scores at this precision, so that floating-point noise cannot break a tie.
SCORE_DECIMALS = 6


class _WordStage(Stage, Transformer):
    inputCol = Setting("cleaned text", "message_norm")

    def __init__(self, words: WordModel | DataFrame, **settings: Any):
        super().__init__(**settings)
        self.words = words if isinstance(words, WordModel) else WordModel(words)

    def parts(self) -> dict:
        return {"words": self.words.table}


class WordMeanEmbedder(_WordStage):
    """Embeds a text as the mean vector of its in-vocabulary words, or as a zero vector if it has none."""

    outputCol = Setting("mean word vector", "word_mean")
    countCol = Setting("number of words averaged, if wanted", None)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.words.with_means(
            dataset, self["inputCol"], self["outputCol"], self["countCol"]
        )


class TopicScorer(_WordStage):
    """Computes the zero-shot probability that a text is about a label word, without tagged data or other posts.

    The score increases with how much closer the text's mean word vector is to the label than to the
    vocabulary centroid. A text with no in-vocabulary words scores 0.5.
    """

    label = Setting("word that names the topic", "snacking")
    outputCol = Setting("probability", TOPIC_SCORE)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scores = affinities(
            col("_text_vector"),
            self.words.vectors_of([self["label"]]),
            self.words.centre,
        )
        embedded_df = self.words.with_means(dataset, self["inputCol"], "_text_vector")
        return embedded_df.withColumn(self["outputCol"], scores[0]).drop("_text_vector")
