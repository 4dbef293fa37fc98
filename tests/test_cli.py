"""Tests for the CLI, including an end-to-end run of the study."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from hitsieve import cli
from hitsieve.stages import load_model
from tests.support import copy_tables, read_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def write_study_input(
    source_dir, input_dir, null_column=None, null_splits=("train", "test")
):
    copy_tables(source_dir, input_dir)
    for split in ("train", "test"):
        overrides = {null_column: None} if split in null_splits else {}
        lines = [
            json.dumps(post | overrides)
            for post in read_rows(source_dir, f"{split}_posts")
        ]
        (input_dir / f"{split}_posts.json").mkdir()
        (input_dir / f"{split}_posts.json" / "part.json").write_text(
            "\n".join([*lines, "not json"])
        )
    return str(input_dir)


def test_study_runs_end_to_end_and_saves_reusable_forest_model(
    spark, tiny_dir, tmp_path
):
    input_dir = write_study_input(tiny_dir, tmp_path / "input")
    output_dir = f"{tmp_path}/output"
    cli.main(
        [
            "study",
            "--input",
            input_dir,
            "--models",
            f"{tmp_path}/models",
            "--output",
            output_dir,
        ]
    )

    live_row_count = len(read_rows(tiny_dir, "live_posts"))
    summary = {
        row["model"]: row
        for row in spark.read.parquet(f"{output_dir}/summary").collect()
    }
    for name in ("boosted", "forest"):
        scores = spark.read.parquet(f"{output_dir}/scores/{name}")
        assert summary[name]["live_rows"] == scores.count() == live_row_count
        assert (
            summary[name]["live_relevant"]
            == scores.filter("is_relevant_pred = 1").count()
        )
    assert spark.read.parquet(f"{output_dir}/metrics").count() == 4
    assert spark.read.parquet(f"{output_dir}/quarantine/train").collect() == [
        ("part.json", "not json")
    ]
    class_counts = (
        spark.read.parquet(f"{output_dir}/class_counts")
        .filter("split = 'train'")
        .collect()
    )
    assert sum(row["count"] for row in class_counts) == len(
        read_rows(tiny_dir, "train_posts")
    )

    forest_args = ["--input", input_dir, "--model", f"{tmp_path}/models/forest"]
    cli.main(
        ["resume", *forest_args, "--output", f"{tmp_path}/daily", "--max-days", "2"]
    )
    assert spark.read.parquet(f"{tmp_path}/daily/finished").count() == 2
    cli.main(
        [
            "stream",
            "score",
            *forest_args,
            "--inbox",
            f"{input_dir}/live_posts.*",
            "--output",
            f"{tmp_path}/stream",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/stream/table").count() == live_row_count


def test_ingested_json_matches_source_table(odd_dir, tmp_path):
    input_dir = write_study_input(odd_dir, tmp_path / "input")
    output_args = [
        "--output",
        f"{tmp_path}/posts.parquet",
        "--quarantine",
        f"{tmp_path}/broken",
    ]
    cli.main(["ingest", "--input", f"{input_dir}/train_posts.json", *output_args])
    assert read_rows(tmp_path, "posts") == read_rows(odd_dir, "train_posts")


def test_run_accepts_job_arguments_and_writes_result(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "run",
            "preview_scored_posts",
            "--input",
            tiny_dir,
            "--set",
            "rows=3",
            "--result",
            f"{tmp_path}/preview",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 3


@pytest.mark.parametrize("job", ["clean", "trends", "monitor", "tags"])
def test_streaming_job_processes_inbox(tiny_dir, tmp_path, job):
    inbox = f"{tiny_dir}/{'tagged_lines' if job == 'tags' else 'live_posts'}.*"
    cli.main(
        [
            "stream",
            job,
            "--input",
            tiny_dir,
            "--inbox",
            inbox,
            "--output",
            str(tmp_path),
        ]
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "table").rglob("*.parquet")
        )
        > 20
    )


def test_unknown_argument_is_reported_in_error(tiny_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "class_balance", "--input", tiny_dir, "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err


def test_job_that_saves_artifacts_requires_output_dir(
    spark, tiny_dir, tmp_path, capsys
):
    command = [
        "run",
        "svd_training_table",
        "--input",
        tiny_dir,
        "--set",
        "components=2",
    ]
    with pytest.raises(SystemExit):
        cli.main(command)
    assert "output_dir" in capsys.readouterr().err
    cli.main([*command, "--set", f"output_dir={tmp_path}"])
    assert len(load_model(spark, f"{tmp_path}/model").stages[-1]["components"]) == 2


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert "density_components(level, min_size, vector_size)" in lines and len(
        lines
    ) == 2 * len(cli.discover_jobs())
