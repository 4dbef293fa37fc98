"""Intermediate tables in the cluster's shared checkpoint directory.

Iterative jobs truncate their lineage by writing Parquet under ``spark.checkpoint.dir``. A materialized table
survives executor loss, gives the optimizer accurate size statistics, and enables column pruning and
filter pushdown.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hitsieve.sources.files import hadoop_path
from hitsieve.sources.tables import write_table

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SCOPE_PROPERTY = "hitsieve.scratchScope"
_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark is running in local mode."""
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="hitsieve-"))
        return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the active scratch scope or the checkpoint directory."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or get_checkpoint_dir(spark)
    return f"{parent_dir}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and return a scan of the written table."""
    return write_table(frame, new_scratch_path(frame.sparkSession, purpose))


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Place this thread's new scratch paths under a temporary directory that is deleted on exit.

    DataFrames that read from it become invalid on exit, so write any results you need elsewhere first.
    """
    sc = spark.sparkContext
    scope_dir = new_scratch_path(spark, "run")
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)
        file_system, jvm_path = hadoop_path(spark, scope_dir)
        file_system.delete(jvm_path, True)
