"""Size thresholds for broadcasting and partitioning, and the size estimates compared against them.

The thresholds are session configs. They only affect the choice of execution plan and never drop rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, coalesce, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

BROADCAST_BYTES_KEY = "spark.hitsieve.broadcastBytes"
TASK_ROWS_KEY = "spark.hitsieve.taskRows"
BLOCK_POINTS_KEY = "spark.hitsieve.blockPoints"

_ROW_OVERHEAD_BYTES = 48


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table. Larger tables are joined instead."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(128 * 1024 * 1024)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of narrow rows, such as graph edges, held in memory per task."""
    return int(spark.conf.get(TASK_ROWS_KEY, "250000"))


def get_points_per_block(spark: SparkSession) -> int:
    """Return the target number of vectors held in memory per task."""
    return int(spark.conf.get(BLOCK_POINTS_KEY, "50000"))


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to process ``row_count`` narrow rows."""
    return max(1, math.ceil(row_count / get_rows_per_task(spark)))


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For stored tables, this is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_auto_broadcast(df: DataFrame) -> bool:
    """Whether a frame is under ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_plan_bytes(df) <= threshold


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the DataFrame's in-memory size in bytes."""
    row_bytes = sum(
        (
            _value_bytes(df[index], field.dataType)
            for index, field in enumerate(df.schema)
        ),
        lit(0),
    )
    return coalesce(F.sum(row_bytes + _ROW_OVERHEAD_BYTES), lit(0))


def measure_bytes(df: DataFrame) -> int:
    """Evaluate :func:`total_bytes`. Triggers a Spark job."""
    return df.agg(total_bytes(df)).first()[0]


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            lit(8),
        )
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif not isinstance(data_type, ArrayType):
        payload_bytes = lit(0)
    elif isinstance(data_type.elementType, NumericType):
        payload_bytes = array_size(value) * (
            4 if isinstance(data_type.elementType, FloatType) else 8
        )
    else:
        payload_bytes = aggregate(
            value, lit(0), lambda acc, x: acc + _value_bytes(x, data_type.elementType)
        )
    return 8 + coalesce(payload_bytes, lit(0))
