"""File utilities backed by the Hadoop FileSystem that Spark uses for each path."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and fully qualified Path for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = jvm_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(jvm_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(jvm_path)
    )


def is_inside(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    path_uri, folder_uri = (
        hadoop_path(spark, raw_path)[1].toString() for raw_path in (path, folder)
    )
    return f"{path_uri}/".startswith(f"{folder_uri}/")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.createNewFile(jvm_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``OSError`` if the target exists or the rename fails."""
    (file_system, source_path), (_, target_path) = hadoop_path(
        spark, source
    ), hadoop_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not rename {source} to {target}.")
