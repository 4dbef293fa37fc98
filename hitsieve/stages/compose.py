"""Composite stages that chain or wrap other stages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.sql import DataFrame

from hitsieve.stages.base import Setting, Stage


class StageChain(Stage, Transformer):
    """Applies stages in sequence without requiring a call to ``fit``. Accepts nested chains and fitted models."""

    def __init__(self, stages: Sequence[Transformer | Estimator] | Pipeline = ()):
        super().__init__()
        self.stages = list(
            stages.getStages() if isinstance(stages, Pipeline) else stages
        )
        self._output_columns: list[str] | None = None

    def output_columns(self) -> list[str] | None:
        """Return the output column names of the last ``transform`` call, or None if it has not been called."""
        return self._output_columns

    def fit(self, dataset: DataFrame) -> StageChain:
        """Return a chain with every estimator, including nested ones, replaced by its fitted model."""
        return StageChain(Pipeline(stages=self._flattened()).fit(dataset).stages)

    def parts(self) -> dict:
        return {"stages": Pipeline(stages=self.stages)}

    def _flattened(self) -> list[Transformer | Estimator]:
        stage_lists = (
            stage._flattened() if isinstance(stage, StageChain) else [stage]
            for stage in self.stages
        )
        return [stage for stages in stage_lists for stage in stages]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        result_df = reduce(lambda df, stage: stage.transform(df), self.stages, dataset)
        self._output_columns = result_df.columns
        return result_df


class NewColumns(Stage, Transformer):
    """Applies a stage and returns only the columns it adds. Input columns are dropped even if overwritten."""

    passthrough = Setting("yield all of the stage's columns instead", False)

    def __init__(self, stage: Transformer, **settings: Any):
        super().__init__(**settings)
        self.stage = stage

    def parts(self) -> dict:
        return {"stage": self.stage}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        result_df = self.stage.transform(dataset)
        return result_df if self["passthrough"] else result_df.drop(*dataset.columns)
