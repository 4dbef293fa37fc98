"""Shared stage infrastructure: parameter declaration and persistence, including tables and nested stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hitsieve.sources import files

_REQUIRED = object()
_COMPLETION_MARKER = "metadata/_COMPLETE"
# Spark loads pipeline stages with the most recently used session, which may have different limits configured.
_LOADING_SESSION: ContextVar[SparkSession | None] = ContextVar(
    "loading_session", default=None
)


class Setting(Param):
    """A Spark ML parameter that takes its name from the class attribute and stores its default value."""

    def __init__(
        self, doc: str, default: Any = _REQUIRED, convert: Callable | None = None
    ):
        super().__init__(Params._dummy(), "", doc, convert)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, MLReadable, MLWritable):
    """Base class for stages. Settings are passed as keyword arguments and read with ``stage["name"]``."""

    def __init__(self, **settings: Any):
        super().__init__()
        self._setDefault(
            **{
                param.name: param.default
                for param in self.params
                if param.default is not _REQUIRED
            }
        )
        self._set(**settings)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)

    def parts(self) -> dict[str, DataFrame | MLWritable]:
        """Return the tables and nested stages to save, keyed by constructor argument name."""
        return {}

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        for name, part in self.stage.parts().items():
            if isinstance(part, DataFrame):
                part.write.parquet(f"{path}/tables/{name}")
            else:
                part.write().session(self.sparkSession).save(f"{path}/inner/{name}")
        # Avoid saveMetadata, which would sequentially start one Python worker per cluster core to write one line.
        metadata = DefaultParamsWriter._get_metadata_to_save(
            self.stage, self.sparkSession
        )
        self.sparkSession.range(1, numPartitions=1).select(lit(metadata)).write.text(
            f"{path}/metadata"
        )


class _StageReader(MLReader):
    def __init__(self, stage_class: type[Stage]):
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> Stage:
        spark = _LOADING_SESSION.get() or self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        parts = {
            name: load_model(spark, f"{path}/inner/{name}")
            for name in files.list_names(spark, f"{path}/inner")
        }
        for name in files.list_names(spark, f"{path}/tables"):
            parts[name] = spark.read.parquet(f"{path}/tables/{name}")
        stage = self.stage_class(**parts)._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class _StagedModelCommitter(MLWriter):
    """Moves a fully written model from its staging path to the target path, using Spark's overwrite semantics."""

    def saveImpl(self, path: str) -> None:
        files.rename(self.sparkSession, _staging_path(path), path)


def save_model(spark: SparkSession, model: MLWritable, path: str) -> str:
    """Save a stage or pipeline, overwriting any existing model, and return the path.

    The new model is fully written to a staging directory before it replaces the old one. If a run is
    interrupted, one of the two remains loadable, provided that directory renames are atomic.

    Raises ``FileExistsError`` if the directory contains anything but a saved model, or the model still reads from it.
    """
    staging_dir = _staging_path(path)
    input_files = [file for df in _iter_tables(model) for file in df.inputFiles()[:1]]
    for directory in (path, staging_dir):
        if not set(files.list_names(spark, directory)) <= {
            "metadata",
            "stages",
            "tables",
            "inner",
        }:
            raise FileExistsError(
                f"{directory} holds something other than a saved model."
            )
        if any(files.is_inside(spark, file, directory) for file in input_files):
            raise FileExistsError(
                f"The model was loaded from {path} and cannot be saved over itself."
            )
    if files.exists(spark, f"{staging_dir}/{_COMPLETION_MARKER}"):
        _StagedModelCommitter().session(spark).overwrite().save(path)
    model.write().session(spark).overwrite().save(staging_dir)
    files.touch(spark, f"{staging_dir}/{_COMPLETION_MARKER}")
    _StagedModelCommitter().session(spark).overwrite().save(path)
    return path


def load_model(spark: SparkSession, path: str) -> Any:
    """Load the latest fully written stage or pipeline for a path."""
    has_pending_commit = files.exists(
        spark, f"{_staging_path(path)}/{_COMPLETION_MARKER}"
    )
    reset_token = _LOADING_SESSION.set(spark)
    try:
        return DefaultParamsReader.loadParamsInstance(
            _staging_path(path) if has_pending_commit else path, spark
        )
    finally:
        _LOADING_SESSION.reset(reset_token)


def _staging_path(path: str) -> str:
    return f"{path.rstrip('/')}.next"


def _iter_tables(part: Any) -> Iterator[DataFrame]:
    if isinstance(part, DataFrame):
        yield part
    elif isinstance(part, Stage):
        for child in part.parts().values():
            yield from _iter_tables(child)
    elif isinstance(part, (Pipeline, PipelineModel)):
        for child in part.getStages() if isinstance(part, Pipeline) else part.stages:
            yield from _iter_tables(child)
