"""An MLlib classifier wrapper that takes named feature columns and passes through rows with missing features."""

from __future__ import annotations

import math
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from hitsieve.functions.labels import LABEL, PREDICTION
from hitsieve.sources.scratch import materialize
from hitsieve.stages.base import Setting, Stage

DECISION_THRESHOLD = 0.5
# Up to this tree depth, task launch overhead outweighs the cost of shuffling the task's histograms.
SHALLOW_DEPTH = 5
# Beyond the first few tasks, each additional task needs this many rows to justify its launch overhead.
FIRST_TASKS, ROWS_PER_FURTHER_TASK = 8, 150_000


class _ClassifierStage(Stage):
    featureCols = Setting(
        "numeric or vector columns, in the order that the model sees them", convert=list
    )
    probabilityCol = Setting("probability of label 1", "probability")
    predictionCol = Setting("1 if the probability exceeds one half, else 0", PREDICTION)

    def __init__(self, classifier: Estimator | Model, **settings: Any):
        super().__init__(**settings)
        self.classifier = classifier

    def parts(self) -> dict:
        return {"classifier": self.classifier}

    def _assemble(self, df: DataFrame, missing: str) -> DataFrame:
        assembler = VectorAssembler(
            inputCols=self["featureCols"], outputCol="_features", handleInvalid=missing
        )
        return assembler.transform(df)


class RelevanceModel(_ClassifierStage, Model):
    """Adds probability and prediction columns. Both are null if any feature is null."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.classifier.transform(self._assemble(dataset, missing="keep"))
        has_nulls = array_contains(
            array(*[isnull(name) for name in self["featureCols"]]), True
        )
        # A model trained only on label 0 has no second class.
        probability = when(
            ~has_nulls, coalesce(get(vector_to_array(col("_classes")), 1), lit(0.0))
        )
        return (
            scored_df.withColumn(self["probabilityCol"], probability)
            .withColumn(
                self["predictionCol"],
                (col(self["probabilityCol"]) > DECISION_THRESHOLD).cast("int"),
            )
            .drop("_features", "_classes")
        )


class RelevanceClassifier(_ClassifierStage, Estimator):
    """Fits the given MLlib classifier on all rows that have a label and no missing features."""

    labelCol = Setting("0 or 1", LABEL)
    keyCol = Setting(
        "unique id; if the input has it, the fit does not depend on how the input is stored",
        "_unit_id",
    )

    def _fit(self, dataset: DataFrame) -> RelevanceModel:
        columns = [*self["featureCols"], self["labelCol"]]
        key = (
            col(self["keyCol"])
            if self["keyCol"] in dataset.columns
            else monotonically_increasing_id()
        )
        train_df = materialize(
            dataset.select(key.alias("_key"), *columns), "examples"
        ).dropna(subset=columns)
        if not (row_count := train_df.count()):
            raise ValueError("No row has both a label and all features.")
        # Tree learners track rows by position, so a lost partition must be recomputed in the same order.
        partitioned_df = train_df.repartition(
            self.partition_count(row_count), "_key"
        ).sortWithinPartitions("_key")
        classifier = (
            self.classifier.copy()
            .setFeaturesCol("_features")
            .setLabelCol(self["labelCol"])
        )
        model = classifier.fit(self._assemble(partitioned_df, missing="error"))
        model.setProbabilityCol("_classes").setRawPredictionCol("").setPredictionCol("")
        return self._copyValues(RelevanceModel(model))

    def partition_count(self, row_count: int) -> int:
        """Return the number of partitions to use for training.

        Tree learners run one job per level, so each partition incurs a task launch and a histogram per node
        hundreds of times. The square root balances this overhead against the number of rows per partition.
        """
        max_depth = (
            self.classifier.getOrDefault("maxDepth")
            if self.classifier.hasParam("maxDepth")
            else 0
        )
        target_partitions = math.sqrt(
            row_count / (32 * 2 ** max(max_depth, SHALLOW_DEPTH))
        )
        return math.ceil(
            min(target_partitions, max(FIRST_TASKS, row_count / ROWS_PER_FURTHER_TASK))
        )
