"""Test streaming jobs with late, duplicate and replayed batches. All posts are synthetic."""

import shutil
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.pandas.types import to_arrow_schema

from hitsieve.sources.schemas import LIVE_POSTS, TAGGED_LINES
from hitsieve.stages import MessageCleaner, StageChain, TopicScorer
from hitsieve.streaming.folders import line_stream, post_stream
from hitsieve.streaming.jobs import (
    CleanPosts,
    CurrentTags,
    ScoreMonitor,
    ScorePosts,
    TopicTrends,
)
from tests.support import utc

NOON = utc(2024, 3, 5, 12)
YEARS_AGO = utc(2019, 1, 1, 0, 59, 59)


def post(source_id, message, fetched_at=NOON, topic="chips", day="2024-03-05"):
    return {
        "source_id": source_id,
        "message": message,
        "fetched_at": fetched_at,
        "topic": topic,
        "date": day,
    }


BATCHES = [
    [
        post(1, "RT laptop"),
        post(1, "RT laptop"),
        post(2, None, topic=None),
        post(3, "snacking"),
    ],
    [
        post(1, "#snacking"),
        post(2, None, topic=None),
        post(3, "snacking"),
        post(4, "RT", YEARS_AGO, day="2019-01-01"),
    ],
]


@pytest.fixture(scope="module")
def scorer(spark):
    vectors = [("snacking", [1.0, 0.0]), ("laptop", [-1.0, 1.0])]
    words_df = spark.createDataFrame(vectors, "word string, embedding array<float>")
    return PipelineModel([MessageCleaner(folds={}, emoji={}), TopicScorer(words_df)])


def run_batches_with_restarts(
    job, input_dir, batches=BATCHES, schema=LIVE_POSTS, read_stream=post_stream
):
    """Restart the job for each batch, simulating one crash between write and commit, and return the sorted rows."""
    input_dir.mkdir()
    for batch_id, rows in enumerate(batches):
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            input_dir / f"{batch_id}.parquet",
        )
        job.catch_up(read_stream(job.spark, str(input_dir)))
        if batch_id == 0:
            assert job.result().count()
            shutil.rmtree(f"{job.folder}/checkpoint/commits")
    return sorted(
        (tuple(row.values()) for row in job.result().toArrow().to_pylist()), key=str
    )


def test_clean_posts_deduplicates_fetches(spark, scorer, tmp_path):
    assert run_batches_with_restarts(
        CleanPosts(spark, f"{tmp_path}/job", scorer.stages[0]), tmp_path / "inbox"
    ) == [
        (1, "chips", NOON, "#snacking", "snacking"),
        (1, "chips", NOON, "RT laptop", "laptop"),
        (2, None, NOON, None, None),
        (3, "chips", NOON, "snacking", "snacking"),
        (4, "chips", YEARS_AGO, "RT", ""),
    ]


def test_streaming_scores_match_batch_scores(spark, scorer, tmp_path, either_scale):
    model = PipelineModel([scorer.stages[0], TopicScorer(scorer.stages[1].words.table)])
    actual = run_batches_with_restarts(
        ScorePosts(spark, f"{tmp_path}/job", model, ["_unit_id", "mnli_proba"]),
        tmp_path / "inbox",
    )
    batch_df = model.transform(spark.read.parquet(f"{tmp_path}/inbox")).select(
        "source_id", "mnli_proba"
    )
    assert (
        actual == sorted(map(tuple, batch_df.collect()), key=str) and len(actual) == 8
    )


def test_trends_count_each_post_once_and_update_likely_posts(
    spark, scorer, tmp_path, either_scale
):
    scorer = PipelineModel(
        [scorer.stages[0], TopicScorer(scorer.stages[1].words.table)]
    )
    assert run_batches_with_restarts(
        TopicTrends(spark, f"{tmp_path}/job", scorer), tmp_path / "inbox"
    ) == [
        ("chips", date(2019, 1, 1), 1, 0),
        ("chips", date(2024, 3, 5), 2, 2),
    ]


def test_trends_can_consume_scoring_job_output(spark, scorer, tmp_path):
    scoring_job = ScorePosts(
        spark, f"{tmp_path}/scores", scorer, ["_unit_id", "topic", "date", "mnli_proba"]
    )
    run_batches_with_restarts(scoring_job, tmp_path / "inbox")
    scored_df = spark.readStream.schema(scoring_job.result().schema).parquet(
        scoring_job.table_path
    )
    trends_job = TopicTrends(spark, f"{tmp_path}/trends", StageChain())
    trends_job.catch_up(scored_df.withColumnRenamed("_unit_id", "source_id"))
    assert sorted(trends_job.result().select("posts", "likely_posts").collect()) == [
        (1, 0),
        (2, 2),
    ]


def test_trends_update_while_both_queries_run(spark, scorer, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = TopicTrends(spark, f"{tmp_path}/job", scorer)
    queries = job.start(
        post_stream(spark, f"{tmp_path}/inbox"), every="100 milliseconds"
    )
    try:
        spark.createDataFrame(BATCHES[0], LIVE_POSTS).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/inbox")
        for query in queries * 2:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert job.result().collect() == [("chips", date(2024, 3, 5), 2, 1)]


def test_late_rows_are_aggregated_by_event_time_hour(
    spark, scorer, tmp_path, either_scale
):
    scorer = PipelineModel(
        [scorer.stages[0], TopicScorer(scorer.stages[1].words.table)]
    )
    assert run_batches_with_restarts(
        ScoreMonitor(spark, f"{tmp_path}/job", scorer), tmp_path / "inbox"
    ) == [
        (utc(2019, 1, 1, 0), 1, 1, 0, 0.5),
        (NOON, 7, 2, 3, pytest.approx(4 / 7, abs=1e-4)),
    ]


def test_out_of_order_lines_do_not_overwrite_newer_tags(spark, tmp_path):
    def make_line(line_id, json_text):
        return {"line_id": line_id, "file_name": "tags.json", "json_text": json_text}

    batches = [
        [
            make_line(5, '{"_unit_id": 1, "topic": "jam"}'),
            make_line(6, "{broken"),
            make_line(2, '{"_unit_id": 2, "topic": "a"}'),
        ],
        [
            make_line(1, '{"_unit_id": 1, "is_relevant": "relevant"}'),
            make_line(7, '{"_unit_id": 2, "topic": "b"}'),
            make_line(8, " "),
        ],
    ]
    job = CurrentTags(spark, f"{tmp_path}/job")
    tags = run_batches_with_restarts(
        job, tmp_path / "inbox", batches, TAGGED_LINES, line_stream
    )
    assert tags == [(1, 5, "jam", None, 2), (2, 7, "b", None, 2)]
    assert job.quarantine().collect() == [(6, "tags.json", "{broken", 0)]
