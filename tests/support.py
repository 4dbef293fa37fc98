"""Shared helpers for setting up tests and comparing results."""

import glob
import os
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hitsieve import limits
from hitsieve.operators import cell_trees
from hitsieve.sources import scratch


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def tiny_limits(spark):
    """Lower the size limits so that a few hundred rows exercise the code paths meant for billions."""
    overrides = {
        limits.BROADCAST_BYTES_KEY: 0,
        limits.TASK_ROWS_KEY: 60,
        limits.BLOCK_POINTS_KEY: 40,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, overrides), patch.object(cell_trees, "MAX_CHILDREN", 16):
        yield


@contextmanager
def in_background(calls):
    """Run ``calls`` in a thread pool and yield their futures by name.

    Small jobs mostly wait on the Spark scheduler, so running them concurrently saves minutes.
    """
    pool = ThreadPoolExecutor(6)
    try:
        yield {name: pool.submit(call) for name, call in calls.items()}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output and cached partitions.

    The interval grows exponentially so that every stage eventually completes, even on a slow machine.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def simulate_executor_loss():
        interval = 0.1
        while not stop_event.wait(interval):
            interval *= 1.05
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def utc(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in glob.glob(f"{data_dir}/*.parquet"):
            name = os.path.basename(path).removesuffix(".parquet")
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def copy_tables(source_dir, target_dir, **overrides):
    """Symlink the source tables into ``target_dir``, writing those in ``overrides`` from the given rows instead."""
    os.makedirs(target_dir, exist_ok=True)
    for path in glob.glob(f"{source_dir}/*.parquet"):
        name = os.path.basename(path).removesuffix(".parquet")
        target_path = f"{target_dir}/{os.path.basename(path)}"
        if name in overrides:
            pq.write_table(
                pa.Table.from_pylist(overrides[name], pq.read_schema(path)), target_path
            )
        else:
            os.symlink(os.path.abspath(path), target_path)
    return str(target_dir)


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that column names, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            for index, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                if actual_value != expected_value:
                    pytest.fail(
                        f"{name}: {actual.take([index]).to_pylist()} != {expected.take([index]).to_pylist()}"
                    )


def _get_column_types(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stored_schemas():
    """Record the name and columns of each intermediate table the current thread writes within this context."""
    schemas = []
    original_write = scratch.write_table
    caller_thread_id = threading.get_ident()

    def record_and_write(df, path):
        if threading.get_ident() == caller_thread_id:
            schemas.append((os.path.basename(path).rsplit("-", 1)[0], df.columns))
        return original_write(df, path)

    with patch.object(scratch, "write_table", record_and_write):
        yield schemas


def get_file_mtimes(root_dir):
    """Return the modification time in nanoseconds of every file under ``root_dir``, keyed by path."""
    paths = [
        os.path.join(parent, name)
        for parent, _, names in os.walk(root_dir)
        for name in names
    ]
    return {path: os.stat(path).st_mtime_ns for path in paths}
