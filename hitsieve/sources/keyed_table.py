"""A Parquet table with one row per key and support for batch upserts."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hitsieve.sources import files

_COMMITTED = "_COMMITTED"
_FOLDER_NAME = re.compile(r"(\d{12})-(changes|snapshot)")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    ``merge`` reduces rows of ``schema`` to one per key and must be associative. Each batch is
    reduced and written to its own folder, and the folders are merged on read. After
    ``snapshot_every`` folders, the table is compacted into a snapshot so that readers can skip older
    folders. A folder is visible only once it has a commit marker and is then immutable, so an
    interrupted upsert leaves the table unchanged. Single writer only.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 32

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        folders = self._current_folders()
        return (
            self._scan(folders) if len(folders) < 2 else self.merge(self._scan(folders))
        )

    def upsert(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch. A ``batch_id`` at or below the last committed one is treated as a replay and skipped."""
        folders = self._current_folders()
        next_id = (
            int(_FOLDER_NAME.fullmatch(folders[-1]).group(1)) + 1 if folders else 0
        )
        batch_id = next_id if batch_id is None else batch_id
        if batch_id < next_id:
            return
        is_snapshot = len(folders) >= self.snapshot_every
        merged_df = self.merge(
            self._scan(folders).unionByName(batch_df) if is_snapshot else batch_df
        )
        folder = (
            f"{self.path}/{batch_id:012}-{'snapshot' if is_snapshot else 'changes'}"
        )
        merged_df.write.mode("overwrite").parquet(folder)
        files.touch(self.spark, f"{folder}/{_COMMITTED}")

    def superseded_folders(self) -> list[str]:
        """List folders superseded by the latest snapshot. A retention job may delete them once no reader uses them."""
        current = self._current_folders()
        return [
            f"{self.path}/{name}"
            for name in self._folders()
            if current and name < current[0]
        ]

    def _folders(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if _FOLDER_NAME.fullmatch(name)
        ]

    def _current_folders(self) -> list[str]:
        """List the latest committed snapshot and the committed change folders after it, oldest first."""
        current: list[str] = []
        for name in reversed(self._folders()):
            if files.exists(self.spark, f"{self.path}/{name}/{_COMMITTED}"):
                current.insert(0, name)
                if name.endswith("snapshot"):
                    break
        return current

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{name}" for name in folders]
        )
