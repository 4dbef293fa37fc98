"""Evaluation of the zero-shot topic score against annotator tags, and cross-validation fold assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hitsieve.functions.keys import assign_fold
from hitsieve.functions.labels import LABEL, PREDICTION
from hitsieve.models import FOLDS
from hitsieve.operators.frames import stack, with_empty_groups
from hitsieve.operators.metrics import area_under_roc, confusion, threshold_curve
from hitsieve.plans.inputs import SPLITS, Inputs
from hitsieve.stages import DictionaryEncoder
from hitsieve.stages.words import NEUTRAL_SCORE, SCORE_DECIMALS, TOPIC_SCORE


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled training post a fold based on its id, so folds stay stable when the table changes."""
    posts = (
        DictionaryEncoder()
        .transform(Inputs(spark, data_dir).table("train_posts"))
        .dropna(subset=[LABEL])
    )
    return posts.select(
        "_unit_id", LABEL, assign_fold(col("_unit_id"), FOLDS).alias("fold")
    )


def auc_hard_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and ROC AUC per split, classifying scores above 0.5 as relevant."""
    pred_df = _scored_splits(spark, data_dir).withColumn(
        PREDICTION, (col(TOPIC_SCORE) > NEUTRAL_SCORE).cast("int")
    )
    return confusion(pred_df, LABEL, PREDICTION, by=["split"])


def auc_of_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the continuous scores per split."""
    return area_under_roc(
        _round_scores(_scored_splits(spark, data_dir)), LABEL, TOPIC_SCORE, by=["split"]
    )


def auc_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC on the test posts per market and keyword, to show where the score is reliable."""
    inputs = Inputs(spark, data_dir)
    group_cols = ["category", "topic"]
    scored_df = inputs.scored(inputs.labelled_posts("test").dropna(subset=group_cols))
    return area_under_roc(_round_scores(scored_df), LABEL, TOPIC_SCORE, group_cols)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve and precision on the test posts in 1% steps, for choosing a decision threshold."""
    inputs = Inputs(spark, data_dir)
    return threshold_curve(
        inputs.scored(inputs.labelled_posts("test")), LABEL, TOPIC_SCORE
    )


def _scored_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.scored(
        stack({split: inputs.labelled_posts(split) for split in SPLITS}, "split")
    )
    return with_empty_groups(
        scored_df.select("split", LABEL, TOPIC_SCORE), split=SPLITS
    )


def _round_scores(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(TOPIC_SCORE, F.round(TOPIC_SCORE, SCORE_DECIMALS))
