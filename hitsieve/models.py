"""Relevance models, each a ``PipelineModel`` that maps a raw post to a probability.

- boosted: gradient-boosted trees on the layout coordinates and density cluster of the post's sentence
  vector, and the zero-shot topic score of its text. Requires an ``embedding`` input column.
- forest: a random forest on the SVD components of the mean word vector.
- context: a logistic regression on the mean word vector per market, the keyword and the mentions.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import Interaction
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, first, lit

from hitsieve.concurrency import run_concurrently
from hitsieve.functions.keys import assign_fold
from hitsieve.functions.labels import LABEL, PREDICTION
from hitsieve.functions.vectors import SENTENCE_VECTOR_SIZE, element_names
from hitsieve.operators.frames import stack, with_empty_groups
from hitsieve.operators.joins import (
    lookup_join,
    validate_vector_size,
    filter_valid_vectors,
)
from hitsieve.operators.metrics import area_under_roc, confusion
from hitsieve.operators.word_model import WordModel
from hitsieve.sources.scratch import materialize
from hitsieve.stages import (
    ContextTerms,
    DictionaryEncoder,
    ManifoldClusterer,
    ManifoldModel,
    MessageCleaner,
    RelevanceClassifier,
    TopicScorer,
    TruncatedSvd,
    WordMeanEmbedder,
)
from hitsieve.stages.words import TOPIC_SCORE

TREES = 100
TREE_DEPTH = 5
ROW_SHARE_PER_TREE = 0.75
BOOSTING_STEP = 0.1
CANDIDATE_DEPTHS = (6, 10)
FOLDS = 3
SEED = 7
# Each boosting task receives all trees since the last checkpoint, so deep trees need more frequent checkpoints.
ROUNDS_PER_CHECKPOINT = 10
LEAVES_PER_CHECKPOINT = 1024


@dataclass(frozen=True)
class ModelSettings:
    """User-configurable feature settings, all of which are persisted with a saved model.

    The boosted model takes sentence vectors of ``vector_size`` elements and scores texts against the word
    ``topic``. Its layout has ``dimensions`` axes and keeps ``neighbors`` posts close, down to ``min_dist``. Its
    clusters measure density at the ``min_samples``-th neighbour and contain at least ``min_cluster_size`` posts.
    The forest uses ``components`` SVD components.
    """

    vector_size: int = SENTENCE_VECTOR_SIZE
    topic: str = "snacking"
    dimensions: int = 5
    neighbors: int = 10
    min_dist: float = 0.1
    min_samples: int = 5
    min_cluster_size: int = 5
    components: int = 5

    @property
    def boosted_features(self) -> list[str]:
        """Feature columns for the gradient-boosted trees."""
        return [*element_names("umap", self.dimensions), TOPIC_SCORE, "cluster_label"]

    @property
    def forest_features(self) -> list[str]:
        """Feature columns for the random forest."""
        return element_names("svd", self.components)

    def clusterer(self) -> ManifoldClusterer:
        """Build the stage that fits the layout and clusters."""
        return ManifoldClusterer(
            inputSize=self.vector_size,
            count=self.dimensions,
            neighbors=self.neighbors,
            minDist=self.min_dist,
            minSamples=self.min_samples,
            minClusterSize=self.min_cluster_size,
        )


DEFAULTS = ModelSettings()
LAYOUT_COLUMNS = element_names("umap", DEFAULTS.dimensions)
FOREST_FEATURES = DEFAULTS.forest_features


def fit_manifold_features(
    train_vectors: DataFrame,
    cleaner: MessageCleaner,
    words: WordModel,
    settings: ModelSettings = DEFAULTS,
) -> PipelineModel:
    """Fit the boosted model's unsupervised feature stages."""
    validate_vector_size(train_vectors, settings.vector_size)
    return PipelineModel(
        [
            settings.clusterer().fit(train_vectors),
            cleaner,
            TopicScorer(words, label=settings.topic),
        ]
    )


def fit_svd_features(
    train_posts: DataFrame,
    cleaner: MessageCleaner,
    words: WordModel,
    settings: ModelSettings = DEFAULTS,
) -> PipelineModel:
    """Fit the forest model's unsupervised feature stages."""
    svd = TruncatedSvd(inputSize=words.size, count=settings.components)
    return Pipeline(stages=[cleaner, WordMeanEmbedder(words), svd]).fit(train_posts)


def build_boosted_trees(
    settings: ModelSettings = DEFAULTS, max_depth: int = TREE_DEPTH
) -> RelevanceClassifier:
    """Build the gradient-boosted trees estimator."""
    gbt = GBTClassifier(
        maxIter=TREES,
        maxDepth=max_depth,
        stepSize=BOOSTING_STEP,
        subsamplingRate=ROW_SHARE_PER_TREE,
        seed=SEED,
    )
    gbt.setCheckpointInterval(
        max(1, min(ROUNDS_PER_CHECKPOINT, LEAVES_PER_CHECKPOINT // 2**max_depth))
    )
    return RelevanceClassifier(gbt, featureCols=settings.boosted_features)


def build_random_forest(settings: ModelSettings = DEFAULTS) -> RelevanceClassifier:
    """Build the random forest estimator."""
    forest = RandomForestClassifier(
        numTrees=TREES,
        maxDepth=TREE_DEPTH,
        subsamplingRate=ROW_SHARE_PER_TREE,
        seed=SEED,
    )
    return RelevanceClassifier(forest, featureCols=settings.forest_features)


def fit_model(
    feature_model: PipelineModel, estimator: RelevanceClassifier, train_posts: DataFrame
) -> PipelineModel:
    """Fit an estimator on the labelled posts' features and append the fitted model to the feature stages."""
    examples = feature_model.transform(DictionaryEncoder().transform(train_posts))
    return PipelineModel([*feature_model.stages, estimator.fit(examples)])


def predict(
    model: PipelineModel, posts: DataFrame, vectors: DataFrame, key: str
) -> DataFrame:
    """Add the model's output columns to the posts. A boosted model looks up each ``embedding`` in ``vectors`` by key.

    Vectors are projected separately, so that only a few coordinates are joined to the posts, and only once.
    """
    first_stage, *remaining_stages = model.stages
    if not isinstance(first_stage, ManifoldModel):
        return model.transform(posts)
    validate_vector_size(vectors, first_stage["inputSize"])
    coordinates = first_stage.transform(
        filter_valid_vectors(vectors, key, first_stage["inputSize"])
    ).drop("embedding")
    posts_with_coordinates = lookup_join(
        posts, materialize(coordinates, "places"), key, "left", drop_repeats=True
    )
    return PipelineModel(remaining_stages).transform(posts_with_coordinates)


def scored_columns(model: PipelineModel) -> list[str]:
    """Return the columns to store for posts scored by the boosted or forest model: text, features and prediction."""
    features = sorted(
        model.stages[-1]["featureCols"], key=lambda name: name == TOPIC_SCORE
    )
    return ["_unit_id", "message", "message_norm", *features, "probability", PREDICTION]


def fit_context_model(
    train_posts: DataFrame, cleaner: MessageCleaner, words: WordModel
) -> PipelineModel:
    """Fit the context model. Its market interaction lets the same text be relevant to one market and not another."""
    labelled = DictionaryEncoder().transform(train_posts).filter(col(LABEL).isNotNull())
    feature_stages = [
        cleaner,
        WordMeanEmbedder(words),
        ContextTerms(vectorSize=words.size),
    ]
    columns = ["_unit_id", "market", "context", "text_direction", LABEL]
    examples = materialize(
        PipelineModel(feature_stages).transform(labelled).select(*columns),
        "context-examples",
    )
    regression = LogisticRegression(
        regParam=1.0 / max(examples.count(), 1), standardization=False, tol=1e-4
    )
    classifier_stages = [
        Interaction(inputCols=["market", "text_direction"], outputCol="text_by_market"),
        RelevanceClassifier(
            regression,
            featureCols=["text_direction", "text_by_market", "market", "context"],
        ),
    ]
    return PipelineModel(
        [*feature_stages, *Pipeline(stages=classifier_stages).fit(examples).stages]
    )


def predict_out_of_fold(
    estimators: dict[int, RelevanceClassifier], examples: DataFrame, key: str
) -> DataFrame:
    """Score the materialised examples once per ``candidate`` estimator, using a model fitted on the other ``fold``s.

    All fits run concurrently.
    """
    examples = examples.withColumn("fold", assign_fold(col(key), FOLDS))

    def predict_fold(candidate: int, fold: int) -> DataFrame:
        model = estimators[candidate].fit(examples.filter(col("fold") != fold))
        held_out = examples.filter(col("fold") == fold).withColumn(
            "candidate", lit(candidate)
        )
        return materialize(model.transform(held_out), "held-out")

    candidate_folds = list(itertools.product(estimators, range(FOLDS)))
    return reduce(
        DataFrame.union,
        run_concurrently(examples.sparkSession, predict_fold, candidate_folds),
    )


def cross_validate(
    estimators: dict[int, RelevanceClassifier], examples: DataFrame, key: str
) -> DataFrame:
    """Score each ``candidate`` estimator on each ``fold`` by the ROC AUC of its 0/1 predictions.

    The candidate with the highest ``mean_auc`` is marked ``chosen``; ties go to the smallest candidate.
    """
    predictions = with_empty_groups(
        predict_out_of_fold(estimators, examples, key),
        candidate=estimators,
        fold=range(FOLDS),
    )
    # These windows only process one row per candidate and fold.
    per_candidate = Window.partitionBy("candidate")
    best_first = Window.orderBy(desc("mean_auc"), "candidate")
    scores = (
        confusion(predictions, LABEL, PREDICTION, by=["candidate", "fold"])
        .withColumn(
            "held_out",
            expr("true_positives + false_positives + true_negatives + false_negatives"),
        )
        .withColumn("total_rows", F.sum("held_out").over(per_candidate))
        .withColumn("mean_auc", avg("auc").over(per_candidate))
        .withColumn("chosen", col("candidate") == first("candidate").over(best_first))
        .select(
            "candidate",
            "fold",
            "held_out",
            "total_rows",
            col("auc").alias("auc_hard"),
            "mean_auc",
            "chosen",
        )
    )
    return materialize(scores, "fold-scores")


def evaluate_models(
    models: dict[str, Transformer], splits: dict[str, DataFrame]
) -> DataFrame:
    """Compute confusion counts and the ROC AUC of both predictions and probabilities per ``model`` and ``split``."""
    posts = DictionaryEncoder().transform(stack(splits, "split"))
    group_cols = ["model", "split"]
    columns = ["split", LABEL, "probability", PREDICTION]
    scored = stack(
        {
            name: model.transform(posts).select(*columns)
            for name, model in models.items()
        },
        "model",
    )
    predictions = with_empty_groups(
        materialize(scored, "predictions"), model=models, split=splits
    )
    hard_metrics = confusion(
        predictions, LABEL, PREDICTION, group_cols
    ).withColumnRenamed("auc", "auc_hard")
    score_metrics = area_under_roc(
        predictions, LABEL, "probability", group_cols
    ).withColumnRenamed("auc", "auc_score")
    return hard_metrics.join(score_metrics, group_cols).select(
        *group_cols,
        "positives",
        "negatives",
        "true_positives",
        "true_negatives",
        "auc_hard",
        "auc_score",
    )
