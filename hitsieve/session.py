"""SparkSession builder with the recommended settings for this library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs rerun the same few plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Messages are ASCII by the time they are lower-cased, so the slow-loading ICU tables are not needed.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The recommended settings only improve performance; jobs run in any session."""
    builder = SparkSession.builder.appName("hitsieve").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
