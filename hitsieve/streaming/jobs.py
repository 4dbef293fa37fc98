"""Streaming jobs. Each stores its output and checkpoint in one directory and resumes exactly where it stopped.

Posts arrive days late and are refetched even later, and none may be dropped, so no job uses a
watermark. State is therefore limited to a few columns and stored on disk in RocksDB. Models are
applied to each micro-batch as in a batch job, so they can be of any size.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hitsieve.functions.fields import post_day, utc_hour
from hitsieve.sources import files, scratch
from hitsieve.sources.json_lines import bad_lines, good_posts, parse_once
from hitsieve.sources.keyed_table import KeyedTable
from hitsieve.sources.tables import write_table
from hitsieve.stages.words import NEUTRAL_SCORE, TOPIC_SCORE

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Base class for streaming jobs. Subclasses define how to write a stream to ``table_path`` and read the result."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table_path = f"{folder}/table"

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start with a trigger interval such as "1 minute". Without one, process all available files and stop."""
        return [self._launch(self._writer(stream), "checkpoint", every)]

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        """Start the job and block until it terminates. If any query fails, stop all of them."""
        queries = self.start(stream, every)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available files, then stop."""
        self.run(stream)

    def _launch(
        self, writer: DataStreamWriter, checkpoint_name: str, every: str | None
    ) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.folder}/{checkpoint_name}")
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
            return writer.start()
        self.spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(_STATE_STORE_PROVIDER_KEY)

    def result(self) -> DataFrame:
        """Return the output committed so far."""
        return self.spark.read.parquet(self.table_path)

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter: ...


class CleanPosts(StreamJob):
    """Deduplicates, cleans and appends post fetches. Redeliveries are dropped no matter how late they arrive."""

    def __init__(self, spark: SparkSession, folder: str, cleaner: Transformer):
        super().__init__(spark, folder)
        self.cleaner = cleaner

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        fetches = stream.select(
            col("source_id").alias("_unit_id"), "topic", "fetched_at", "message"
        )
        digest = unhex(sha2(to_json(struct("topic", "message")), 256))
        hashed = _deduplicate_map_side(fetches).withColumn("digest", digest)
        cleaned = self.cleaner.transform(
            hashed.dropDuplicates(["_unit_id", "fetched_at", "digest"]).drop("digest")
        )
        return cleaned.writeStream.format("parquet").option("path", self.table_path)


class ScorePosts(StreamJob):
    """Stateless job that scores every row with a saved model and appends the selected columns.

    Each micro-batch is written to its own partition, which is overwritten on replay.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: Transformer, columns: list[str]
    ):
        super().__init__(spark, folder)
        self.model, self.columns = model, columns

    def result(self) -> DataFrame:
        return super().result().select(*self.columns)

    def _score_batch(self, posts: DataFrame, batch_id: int) -> None:
        with scratch.scope(self.spark):
            scored = self.model.transform(
                posts.withColumnRenamed("source_id", "_unit_id")
            )
            write_table(
                scored.select(*self.columns), f"{self.table_path}/batch={batch_id}"
            )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._score_batch)


class TopicTrends(StreamJob):
    """Maintains exact distinct post counts per topic and post date: total, and likely on topic per ``scorer``.

    One query scores each micro-batch and appends its post observations to a staging directory. A second query
    reads that directory, deduplicates it and upserts the changed counts. A replay only adds duplicate observations.
    """

    _GROUP = ["topic", "post_day"]
    _SIGHTINGS = "topic string, post_day date, source_id long, as_likely boolean"

    def __init__(self, spark: SparkSession, folder: str, scorer: Transformer):
        super().__init__(spark, folder)
        self.scorer = scorer
        self.sightings_path = f"{folder}/sightings"
        schema = "topic string, post_day date, posts long, likely_posts long"
        self.table = KeyedTable(spark, self.table_path, schema, self._newest)

    def result(self) -> DataFrame:
        return self.table.read()

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        files.touch(self.spark, f"{self.sightings_path}/_STARTED")
        (scoring_query,) = super().start(stream, every)
        if not every:
            scoring_query.awaitTermination()
        return [
            scoring_query,
            self._launch(self._counter(), "counting-checkpoint", every),
        ]

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(
            "source_id", "topic", "date", *_scorer_inputs(stream)
        ).writeStream.foreachBatch(self._note)

    def _note(self, posts: DataFrame, _: int) -> None:
        dated_posts = posts.withColumn("post_day", post_day(col("date"))).dropna(
            subset=self._GROUP
        )
        # A post is counted when first seen, and as likely when first seen with a high score, which may be later.
        likely_flag = explode(
            array(lit(False), col(TOPIC_SCORE) > NEUTRAL_SCORE)
        ).alias("as_likely")
        with scratch.scope(self.spark):
            observations = (
                self.scorer.transform(dated_posts)
                .select(*self._GROUP, "source_id", likely_flag)
                .distinct()
            )
            observations.write.mode("append").parquet(self.sightings_path)

    def _counter(self) -> DataStreamWriter:
        deduplicated = (
            self.spark.readStream.schema(self._SIGHTINGS)
            .parquet(self.sightings_path)
            .dropDuplicates()
        )
        counts = count_if(~col("as_likely")).alias("posts"), count_if(
            "as_likely"
        ).alias("likely_posts")
        writer = (
            deduplicated.groupBy(*self._GROUP)
            .agg(*counts)
            .writeStream.outputMode("update")
        )
        return writer.foreachBatch(lambda updates, _: self.table.upsert(updates))

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per group. Counts never decrease, so the maximum is the latest."""
        latest = F.max(struct("posts", "likely_posts")).alias("newest")
        return df.groupBy(*self._GROUP).agg(latest).select(*self._GROUP, "newest.*")


class ScoreMonitor(StreamJob):
    """Tracks volume, empty texts and topic scores per fetch hour to detect feed failures or drift.

    The query is stateless: each micro-batch's sums are merged into a table exactly once, tracked by batch ID.
    """

    _COUNTS = ["row_count", "empty_rows", "likely_rows"]

    def __init__(self, spark: SparkSession, folder: str, scorer: Transformer):
        super().__init__(spark, folder)
        self.scorer = scorer
        schema = "hour_start timestamp, row_count long, empty_rows long, likely_rows long, score_sum double"
        self.table = KeyedTable(spark, self.table_path, schema, self._add_up)

    def result(self) -> DataFrame:
        mean_score = (col("score_sum") / col("row_count")).alias("mean_score")
        return self.table.read().select("hour_start", *self._COUNTS, mean_score)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(
            "fetched_at", *_scorer_inputs(stream)
        ).writeStream.foreachBatch(self._count_batch)

    def _count_batch(self, posts: DataFrame, batch_id: int) -> None:
        with scratch.scope(self.spark):
            metrics = self.scorer.transform(posts).select(
                utc_hour(col("fetched_at")).alias("hour_start"),
                lit(1).alias("row_count"),
                (coalesce("message_norm", lit("")) == "")
                .cast("int")
                .alias("empty_rows"),
                (col(TOPIC_SCORE) > NEUTRAL_SCORE).cast("int").alias("likely_rows"),
                col(TOPIC_SCORE).alias("score_sum"),
            )
            self.table.upsert(metrics, batch_id)

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in [*self._COUNTS, "score_sum"])
        )


def _scorer_inputs(stream: DataFrame) -> list[str]:
    """Return only the columns the scorer needs: the raw message, normalized text and score, where present."""
    return [
        name
        for name in ("message", "message_norm", TOPIC_SCORE)
        if name in stream.columns
    ]


class CurrentTags(StreamJob):
    """Maintains each post's latest valid tag and delivery count. Invalid lines are written to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "_unit_id long, last_line_id long, topic string, is_relevant string, deliveries long"
        self.table = KeyedTable(spark, self.table_path, schema, self._last_tags)

    def result(self) -> DataFrame:
        return self.table.read()

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their ID, file name and ``batch``."""
        return self.spark.read.parquet(f"{self.folder}/quarantine")

    def _merge_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Quarantine invalid lines and upsert tags. Both writes are keyed by batch ID, so replays are idempotent."""
        line_id = col("line_id").alias("last_line_id")
        deliveries = lit(1).alias("deliveries")
        with scratch.scope(self.spark):
            parsed = parse_once(lines)
            write_table(bad_lines(parsed), f"{self.folder}/quarantine/batch={batch_id}")
            tags = good_posts(parsed, "line_id").select(
                "_unit_id", line_id, "topic", "is_relevant", deliveries
            )
            self.table.upsert(tags, batch_id)

    @staticmethod
    def _last_tags(df: DataFrame) -> DataFrame:
        latest = F.max(struct("last_line_id", "topic", "is_relevant"))
        per_post = df.groupBy("_unit_id").agg(
            latest.alias("last"), F.sum("deliveries").alias("deliveries")
        )
        return per_post.select("_unit_id", "last.*", "deliveries")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._merge_batch)


def _deduplicate_map_side(stream: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch before the shuffle.

    Streaming deduplication has no map-side step, so without this every copy of a row is shuffled to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema.toNullable())
