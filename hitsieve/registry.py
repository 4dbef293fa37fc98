"""Model registry that stores versioned models and tracks the serving version."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from hitsieve.sources import files
from hitsieve.sources.tables import write_table
from hitsieve.stages import load_model, save_model


@dataclass(frozen=True)
class ModelRegistry:
    """Immutable model versions under ``versions``, with a ``promotions`` log that is appended one file at a time.

    Versions are saved before promotion, so an interrupted run leaves the serving model loadable. Single writer only.
    """

    spark: SparkSession
    path: str

    def add(self, model: PipelineModel, metrics: DataFrame) -> str:
        """Save a model with its metrics and return its version."""
        save_model(self.spark, model, f"{self.path}/versions/{model.uid}/model")
        write_table(metrics, f"{self.path}/versions/{model.uid}/figures")
        return model.uid

    def model(self, version: str) -> PipelineModel:
        """Load a model version from storage."""
        return load_model(self.spark, f"{self.path}/versions/{version}/model")

    def figures(self, version: str) -> DataFrame:
        """Read the metrics saved with a version."""
        return self.spark.read.parquet(f"{self.path}/versions/{version}/figures")

    def serving(self) -> str | None:
        """Return the most recently promoted version, or ``None`` if there is none."""
        return self._last_promotion()[1]

    def promote(self, version: str) -> None:
        """Make a saved version the serving model."""
        entry = lit(self._last_promotion()[0] + 1).alias("number"), lit(version).alias(
            "version"
        )
        self.spark.range(1, numPartitions=1).select(*entry).write.mode(
            "append"
        ).parquet(f"{self.path}/promotions")

    def _last_promotion(self) -> tuple[int, str | None]:
        if not files.exists(self.spark, f"{self.path}/promotions"):
            return 0, None
        promotions = self.spark.read.schema("number int, version string").parquet(
            f"{self.path}/promotions"
        )
        return tuple(promotions.orderBy(desc("number")).first() or (0, None))
