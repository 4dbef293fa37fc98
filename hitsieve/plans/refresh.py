"""Retrain the random forest on newly delivered labels and promote it only if it outperforms the serving model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from hitsieve import models
from hitsieve.functions.labels import LABEL, PREDICTION
from hitsieve.models import DEFAULTS, ModelSettings
from hitsieve.operators.frames import stack
from hitsieve.operators.metrics import confusion
from hitsieve.plans.inputs import Inputs
from hitsieve.plans.intake import merge_tagged_deliveries
from hitsieve.registry import ModelRegistry
from hitsieve.sources.scratch import materialize, new_scratch_path
from hitsieve.sources.tables import write_table
from hitsieve.stages import DictionaryEncoder


def refresh_relevance_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    components: int = 10,
) -> DataFrame:
    """Train a candidate on the merged deliveries, promote it if test AUC improves, and return a model comparison.

    The current model is the serving version in the registry at ``model_dir``; the first run trains it on the
    training posts. The merged posts, quarantined lines and live post ``scores`` are written to ``output_dir``.
    Scores come from the serving model, with the other model's prediction in ``rival_pred``.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "refresh")
    registry = ModelRegistry(spark, model_dir or new_scratch_path(spark, "registry"))
    if registry.serving() is None:
        registry.promote(
            _train_and_register(registry, inputs, inputs.posts("train"), DEFAULTS)
        )
    merge_tagged_deliveries(spark, data_dir, output_dir)
    candidate = _train_and_register(
        registry,
        inputs,
        Inputs(spark, output_dir).posts("train"),
        ModelSettings(components=components),
    )

    versions = {"current": registry.serving(), "candidate": candidate}
    loaded_models = {
        name: registry.model(version) for name, version in versions.items()
    }
    # Recompute AUC because the test set may have changed since the current model was saved.
    test_aucs = {
        name: _test_auc(model, inputs) for name, model in loaded_models.items()
    }
    is_better = (
        None not in test_aucs.values() and test_aucs["candidate"] > test_aucs["current"]
    )
    serving_name, shadow_name = (
        ("candidate", "current") if is_better else ("current", "candidate")
    )
    if is_better:
        registry.promote(candidate)

    scores = _score_with_both(
        loaded_models[serving_name],
        loaded_models[shadow_name],
        inputs,
        f"{output_dir}/scores",
    )
    predictions = {serving_name: col(PREDICTION), shadow_name: col("rival_pred")}

    def summarize_model(name: str) -> DataFrame:
        return scores.agg(
            lit(test_aucs[name]).cast("double").alias("test_auc"),
            lit(name == serving_name).alias("serving"),
            count("*").alias("live_rows"),
            count_if(predictions[name] == 1).alias("live_relevant"),
            count_if(predictions[name] != predictions["current"]).alias("live_changed"),
        )

    metrics = stack(
        {
            name: registry.figures(version).drop("test_auc")
            for name, version in versions.items()
        },
        "model",
    )
    return metrics.join(
        stack({name: summarize_model(name) for name in versions}, "model"), "model"
    )


def _train_and_register(
    registry: ModelRegistry, inputs: Inputs, posts: DataFrame, settings: ModelSettings
) -> str:
    feature_model = models.fit_svd_features(
        posts, inputs.cleaner(), inputs.words, settings
    )
    model = models.fit_model(feature_model, models.build_random_forest(settings), posts)
    metrics = (
        DictionaryEncoder()
        .transform(posts)
        .agg(
            lit(settings.components).alias("components"),
            count(LABEL).alias("train_rows"),
            count_if(col(LABEL) == 1).alias("train_relevant"),
            lit(feature_model.stages[-1]["energyShare"])
            .cast("double")
            .alias("energy_share"),
            lit(_test_auc(model, inputs)).cast("double").alias("test_auc"),
        )
    )
    return registry.add(model, metrics)


def _test_auc(model: PipelineModel, inputs: Inputs) -> float | None:
    return confusion(
        model.transform(inputs.labelled_posts("test")), LABEL, PREDICTION
    ).first()["auc"]


def _score_with_both(
    serving: PipelineModel, shadow: PipelineModel, inputs: Inputs, path: str
) -> DataFrame:
    posts = inputs.posts("live").select(col("source_id").alias("_unit_id"), "message")
    shadow_scored = shadow.transform(posts).select(
        *posts.columns, col(PREDICTION).alias("rival_pred")
    )
    # Materialize between models so that tasks do not keep both models' Python workers alive at once.
    shadow_scored = materialize(shadow_scored, "rival-verdicts")
    return write_table(
        serving.transform(shadow_scored).select(
            *models.scored_columns(serving), "rival_pred"
        ),
        path,
    )
