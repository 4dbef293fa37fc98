"""Date-partitioned output with a commit ledger, so that an interrupted job can resume."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hitsieve.functions.fields import utc_day
from hitsieve.sources import files
from hitsieve.sources.tables import overwrite_partitions

_LEDGER_SCHEMA = "fetch_day date, model_id string, attempt int, row_count long"


class ModelChangedError(RuntimeError):
    """Raised when the committed days were produced by a different model."""


class LateRowsError(RuntimeError):
    """Raised when late-arriving rows make a committed day's output incomplete."""


@dataclass(frozen=True)
class DailyResults:
    """Results partitioned by ``fetch_day`` under ``rows``, with a ledger of committed days under ``finished``.

    A day is added to the ledger only after its rows are written. Uncommitted partitions from an interrupted
    run are never returned, and are overwritten by the next run. Committed days are never reprocessed,
    and a run fails if one has gained rows, so exclude days that are still being fetched.
    """

    spark: SparkSession
    path: str
    days_per_commit: int = 64

    def ledger(self) -> DataFrame:
        """Return each committed ``fetch_day`` with its ``model_id``, ``attempt`` and input ``row_count``."""
        if not files.exists(self.spark, f"{self.path}/finished"):
            return self.spark.createDataFrame([], _LEDGER_SCHEMA)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(f"{self.path}/finished")

    def fill(
        self,
        posts: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        model_id: str,
        max_days: int | None = None,
        until: date | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to the posts of pending days, oldest first, and return the rows of all committed days.

        ``transform`` receives posts with a ``fetch_day`` column and must preserve it. A run processes at most
        ``max_days`` days, up to and including ``until``, and leaves the rest for a later run.
        """
        commits = self.ledger().collect()
        if other_models := {row["model_id"] for row in commits} - {model_id}:
            raise ModelChangedError(
                f"{self.path} was begun with {other_models.pop()}, not with {model_id}."
            )
        attempt = max((row["attempt"] for row in commits), default=0) + 1
        committed_days = [row["fetch_day"] for row in commits]
        counts = count_rows_per_day(posts)
        if stale_days := sorted(
            row["fetch_day"]
            for row in commits
            if counts.get(row["fetch_day"], 0) > row["row_count"]
        ):
            raise LateRowsError(
                f"{self.path} lacks rows that came after finishing {', '.join(map(str, stale_days))}."
            )
        pending_days = sorted(
            day
            for day in set(counts) - set(committed_days)
            if day <= (until or date.max)
        )[:max_days]

        def compute_results(batch: DataFrame) -> DataFrame:
            # Rebalance to produce well-sized files and split skewed days.
            dated = batch.withColumn("fetch_day", utc_day(col("fetched_at"))).hint(
                "rebalance", "fetch_day"
            )
            return transform(dated).withColumn("attempt", lit(attempt))

        for start in range(0, len(pending_days), self.days_per_commit):
            days = pending_days[start : start + self.days_per_commit]
            overwrite_partitions(
                compute_results(_filter_by_fetch_days(posts, days)),
                f"{self.path}/rows",
                ["fetch_day"],
            )
            self._record({day: counts[day] for day in days}, model_id, attempt)

        empty_df = compute_results(posts.limit(0))
        if not committed_days + pending_days:
            return empty_df
        stored_df = self.spark.read.schema(empty_df.schema).parquet(f"{self.path}/rows")
        return stored_df.filter(
            col("fetch_day").isin(committed_days + pending_days)
        ).select(*empty_df.columns)

    def _record(self, counts: dict[date, int], model_id: str, attempt: int) -> None:
        """Append the days to the ledger as a single file, so that they are committed atomically."""
        entries = [(day, model_id, attempt, count) for day, count in counts.items()]
        entries_df = self.spark.createDataFrame(entries, _LEDGER_SCHEMA).repartition(1)
        entries_df.write.mode("append").parquet(f"{self.path}/finished")


def count_rows_per_day(posts: DataFrame) -> dict[date, int]:
    """Count the posts fetched on each UTC day. The result has one row per day, so it is safe to collect."""
    return dict(posts.groupBy(utc_day(col("fetched_at"))).count().collect())


def _filter_by_fetch_days(posts: DataFrame, days: list[date]) -> DataFrame:
    """Filter posts to ``days``. The raw timestamp range is pushed down to Parquet to skip other days' files."""
    start = datetime.combine(days[0], time.min, timezone.utc)
    end = datetime.combine(days[-1], time.max, timezone.utc)
    return posts.filter(
        col("fetched_at").between(start, end) & utc_day(col("fetched_at")).isin(days)
    )
