"""Jobs that build feature tables and train, tune, save and evaluate the relevance models.

All stages are fitted on the training split; test posts are only transformed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hitsieve import models
from hitsieve.concurrency import run_concurrently
from hitsieve.functions.labels import LABEL, PREDICTION
from hitsieve.models import DEFAULTS, ModelSettings
from hitsieve.operators.frames import stack
from hitsieve.operators.joins import lookup_join, validate_vector_size
from hitsieve.plans.inputs import SPLITS, Inputs
from hitsieve.sources.scratch import materialize, new_scratch_path
from hitsieve.sources.tables import write_table
from hitsieve.stages import DictionaryEncoder, load_model, save_model

_PREDICTED = ["_unit_id", LABEL, "probability", PREDICTION]


def fit_boosted(inputs: Inputs, settings: ModelSettings = DEFAULTS) -> PipelineModel:
    """Fit the boosted-tree pipeline on the training posts."""
    return _with_boosted_trees(_manifold_features(inputs, settings), inputs, settings)


def fit_forest(inputs: Inputs, settings: ModelSettings = DEFAULTS) -> PipelineModel:
    """Fit the random forest pipeline on the training posts."""
    return models.fit_model(
        _fit_svd_features(inputs, settings),
        models.build_random_forest(settings),
        inputs.posts("train"),
    )


def predicted(model: PipelineModel, inputs: Inputs, dataset: str) -> DataFrame:
    """Return the train, test or live posts with the model's output columns appended."""
    join_key = "source_id" if dataset == "live" else "_unit_id"
    return models.predict(
        model, inputs.posts(dataset), inputs.table(f"{dataset}_vectors"), join_key
    )


def saved_model(
    inputs: Inputs,
    fit: Callable[[Inputs], PipelineModel],
    model_path: str | None = None,
) -> PipelineModel:
    """Load the model from ``model_path``. If no path is given, fit and save a model first."""
    spark = inputs.spark
    return load_model(
        spark,
        model_path or save_model(spark, fit(inputs), new_scratch_path(spark, "model")),
    )


def load_or_train_models(
    inputs: Inputs, model_dir: str | None = None
) -> dict[str, PipelineModel]:
    """Load the ``boosted`` and ``forest`` models from ``model_dir``. If it is not given, fit and save them first."""
    trainers = {"boosted": fit_boosted, "forest": fit_forest}
    job_args = [
        (inputs, fit, model_dir and f"{model_dir}/{name}")
        for name, fit in trainers.items()
    ]
    return dict(zip(trainers, run_concurrently(inputs.spark, saved_model, job_args)))


def fit_manifold_clusters(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    settings: ModelSettings = DEFAULTS,
) -> DataFrame:
    """Fit and save the manifold embedding and density-based clustering of the training vectors."""
    vectors = Inputs(spark, data_dir).table("train_vectors")
    validate_vector_size(vectors, settings.vector_size)
    model = settings.clusterer().fit(vectors)
    save_model(spark, model, model_path or new_scratch_path(spark, "manifold-model"))
    return lookup_join(vectors, model.fitted_places(), "embedding").drop("embedding")


def manifold_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULTS,
) -> DataFrame:
    """Write the boosted model's features and labels for both splits, and save the fitted feature pipeline."""
    inputs = Inputs(spark, data_dir, settings.vector_size)
    posts = _read_labelled_splits(inputs.posts_with_vectors)
    return _write_features(
        _manifold_features(inputs, settings),
        settings.boosted_features,
        posts,
        output_dir,
    )


def svd_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULTS,
) -> DataFrame:
    """Write the random forest's features and labels for both splits, and save the fitted feature pipeline."""
    inputs = Inputs(spark, data_dir)
    return _write_features(
        _fit_svd_features(inputs, settings),
        settings.forest_features,
        _read_labelled_splits(inputs.posts),
        output_dir,
    )


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    settings: ModelSettings = DEFAULTS,
) -> DataFrame:
    """Train and save the boosted model, then score both splits. Posts without a valid vector get null predictions."""
    inputs = Inputs(spark, data_dir, settings.vector_size)
    model = fit_boosted(inputs, settings)
    save_model(spark, model, model_path or new_scratch_path(spark, "boosted-model"))
    return _read_labelled_splits(lambda split: predicted(model, inputs, split)).select(
        "split", *_PREDICTED
    )


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    settings: ModelSettings = DEFAULTS,
) -> DataFrame:
    """Train and save the random forest model, then score both splits."""
    inputs = Inputs(spark, data_dir)
    model = fit_forest(inputs, settings)
    save_model(spark, model, model_path or new_scratch_path(spark, "forest-model"))
    return model.transform(_read_labelled_splits(inputs.posts)).select(
        "split", *_PREDICTED
    )


def train_context_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save the model that adds market, keyword and mention features, then score the test posts."""
    inputs = Inputs(spark, data_dir)
    model = models.fit_context_model(
        inputs.posts("train"), inputs.cleaner(), inputs.words
    )
    save_model(spark, model, model_path or new_scratch_path(spark, "context-model"))
    return model.transform(DictionaryEncoder().transform(inputs.posts("test"))).select(
        *_PREDICTED
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Load both saved models and compute their ROC AUC on each split."""
    loaded_models = load_or_train_models(Inputs(spark, data_dir), model_dir)
    inputs = Inputs(spark, data_dir, loaded_models["boosted"].stages[0]["inputSize"])
    return models.evaluate_models(
        loaded_models, {split: inputs.posts_with_vectors(split) for split in SPLITS}
    )


def tune_boosted_depth(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    settings: ModelSettings = DEFAULTS,
) -> DataFrame:
    """Choose the boosted trees' depth by cross-validation, then refit on all folds and save that model."""
    inputs = Inputs(spark, data_dir)
    feature_model = _manifold_features(inputs, settings)
    train_df = DictionaryEncoder().transform(predicted(feature_model, inputs, "train"))
    train_df = materialize(
        train_df.select("_unit_id", LABEL, *settings.boosted_features), "examples"
    ).dropna()
    estimators = {
        depth: models.build_boosted_trees(settings, depth)
        for depth in models.CANDIDATE_DEPTHS
    }
    cv_scores = models.cross_validate(estimators, train_df, "_unit_id")

    best_model = estimators[cv_scores.filter("chosen").first()["candidate"]].fit(
        train_df
    )
    save_model(
        spark,
        PipelineModel([*feature_model.stages, best_model]),
        model_path or new_scratch_path(spark, "boosted-model"),
    )
    return cv_scores.withColumnRenamed("candidate", "max_depth")


def reload_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    settings: ModelSettings = DEFAULTS,
) -> DataFrame:
    """Overwrite a saved model with a new boosted model, and compare its test predictions before and after reloading.

    If no path is given, the fitted feature pipeline is saved first and used as the model to overwrite.
    """
    inputs = Inputs(spark, data_dir)
    feature_model = _manifold_features(inputs, settings)
    model_path = model_path or save_model(
        spark, feature_model, new_scratch_path(spark, "boosted-model")
    )
    fitted_model = _with_boosted_trees(feature_model, inputs, settings)
    loaded_model = load_model(spark, save_model(spark, fitted_model, model_path))

    def predict(model: PipelineModel, name: str) -> DataFrame:
        predictions = predicted(model, inputs, "test").select(
            "_unit_id", "probability", PREDICTION
        )
        return predictions.toDF("_unit_id", f"probability_{name}", name)

    fitted_preds, loaded_preds = run_concurrently(
        spark, predict, [(fitted_model, "fitted"), (loaded_model, "loaded")]
    )
    joined = fitted_preds.join(loaded_preds, "_unit_id")
    return joined.withColumn(
        "same_prediction", col("fitted").eqNullSafe(col("loaded"))
    ).drop("fitted", "loaded")


def _manifold_features(inputs: Inputs, settings: ModelSettings) -> PipelineModel:
    return models.fit_manifold_features(
        inputs.table("train_vectors"), inputs.cleaner(), inputs.words, settings
    )


def _with_boosted_trees(
    feature_model: PipelineModel, inputs: Inputs, settings: ModelSettings
) -> PipelineModel:
    train_df = DictionaryEncoder().transform(predicted(feature_model, inputs, "train"))
    return PipelineModel(
        [*feature_model.stages, models.build_boosted_trees(settings).fit(train_df)]
    )


def _fit_svd_features(inputs: Inputs, settings: ModelSettings) -> PipelineModel:
    return models.fit_svd_features(
        inputs.posts("train"), inputs.cleaner(), inputs.words, settings
    )


def _read_labelled_splits(read_split: Callable[[str], DataFrame]) -> DataFrame:
    return DictionaryEncoder().transform(
        stack({split: read_split(split) for split in SPLITS}, "split")
    )


def _write_features(
    feature_model: PipelineModel,
    columns: list[str],
    posts: DataFrame,
    output_dir: str | None,
) -> DataFrame:
    spark = posts.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "features")
    save_model(spark, feature_model, f"{output_dir}/model")
    features_df = feature_model.transform(posts).select(
        "split", "_unit_id", *columns, LABEL
    )
    return write_table(features_df, f"{output_dir}/table", ["split"])
