"""Command-line interface. See ``python -m hitsieve --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta, timezone
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from hitsieve import plans
from hitsieve.models import DEFAULTS, ModelSettings, scored_columns
from hitsieve.plans.inputs import Inputs
from hitsieve.plans.scoring import score_unfinished_days
from hitsieve.plans.study import run_study
from hitsieve.session import build_session
from hitsieve.sources import scratch
from hitsieve.sources.json_lines import ingest_json_lines
from hitsieve.sources.tables import read_validated_table, write_table
from hitsieve.stages import TopicScorer, load_model
from hitsieve.streaming import jobs as streams
from hitsieve.streaming.folders import line_stream, post_stream

# Rows arrive up to three days out of order, so a day is considered complete after this delay.
SETTLING_TIME = timedelta(days=4)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in :mod:`hitsieve.plans` that require only ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if (
                function.__module__ == module.name
                and not name.startswith("_")
                and required == ["spark", "data_dir"]
            ):
                jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its intermediate tables on exit."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is _list:
        return _list()
    try:
        if options.command is _run:
            options.settings = _build_job_kwargs(
                options.job, dict(options.settings), options.discard
            )
        elif options.command is _study:
            options.settings = ModelSettings(**dict(options.settings))
    except TypeError as error:
        parser.error(str(error))
    if options.command is _stream and options.job == "score" and not options.model:
        parser.error("scoring a stream needs --model")
    spark = build_session(options.master)
    with scratch.scope(spark):
        options.command(spark, options)


def _build_job_kwargs(
    name: str, kwargs: dict[str, Any], allow_discard: bool
) -> dict[str, Any]:
    """Build a job's keyword arguments, grouping model settings under ``settings``. Raise TypeError if invalid."""
    signature = inspect.signature(discover_jobs()[name])
    if "settings" in signature.parameters:
        kwargs["settings"] = ModelSettings(
            **{key: kwargs.pop(key) for key in asdict(DEFAULTS) if key in kwargs}
        )
    signature.bind(None, None, **kwargs)
    missing = [
        key
        for key in list(signature.parameters)[2:]
        if key.endswith(("_path", "_dir")) and key not in kwargs
    ]
    if missing and not allow_discard:
        raise TypeError(
            f"{name} needs --set for {' and '.join(missing)}, or --discard to lose what it makes there"
        )
    return kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hitsieve", description="Find the keyword hits that matter to a market."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help=_list.__doc__).set_defaults(command=_list)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument("--input", required=True, help="folder to read")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        return subparser

    def add_settings(subparser: argparse.ArgumentParser, help_text: str) -> None:
        append_kwargs = {"action": "append", "default": [], "type": _setting}
        subparser.add_argument(
            "--set",
            dest="settings",
            metavar="NAME=VALUE",
            help=help_text,
            **append_kwargs,
        )

    study = add_command("study", _study)
    study.add_argument("--models", required=True, help="folder for the two models")
    study.add_argument(
        "--output", required=True, help="folder for metrics and scored posts"
    )
    study.add_argument(
        "--json",
        help="folder with train_posts.json and test_posts.json, if not the input folder",
    )
    add_settings(study, f"model setting: {', '.join(asdict(DEFAULTS))}")

    ingest = add_command("ingest", _ingest)
    ingest.add_argument(
        "--output", required=True, help="Parquet folder for the good lines"
    )
    ingest.add_argument(
        "--quarantine", required=True, help="Parquet folder for the bad lines"
    )

    run = add_command("run", _run)
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name that the list command shows",
    )
    run.add_argument(
        "--result",
        help="Parquet folder for the returned rows, which are otherwise previewed",
    )
    run.add_argument(
        "--discard",
        action="store_true",
        help="let the job save into scratch, which is removed",
    )
    add_settings(run, "job argument or model setting")

    resume = add_command("resume", _resume)
    resume.add_argument("--model", required=True, help="saved forest or context model")
    resume.add_argument(
        "--output",
        required=True,
        help="folder for the scores and the record of finished days",
    )
    resume.add_argument("--max-days", type=int, help="stop after this many days")
    resume.add_argument(
        "--until",
        type=date.fromisoformat,
        help="last day to score; by default four days ago",
    )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=["clean", "score", "trends", "monitor", "tags"])
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the result and the checkpoint"
    )
    stream.add_argument("--model", help="saved forest, for the score job")
    stream.add_argument(
        "--every",
        help='interval such as "1 minute"; without it, stop once the inbox is processed',
    )
    return parser


def _setting(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list() -> None:
    """List all jobs with their optional arguments and descriptions."""
    for name, job in discover_jobs().items():
        optional = ", ".join(list(inspect.signature(job).parameters)[2:])
        print(f"{name}({optional})\n    {job.__doc__.splitlines()[0]}")


def _study(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train, evaluate and save both models, and score the unlabeled posts."""
    run_study(
        spark,
        options.input,
        options.models,
        options.output,
        options.json,
        options.settings,
    ).show()


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest a directory of labeled JSON Lines files into a table."""
    ingest_json_lines(spark, options.input, options.output, options.quarantine)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a single job."""
    result = discover_jobs()[options.job](spark, options.input, **options.settings)
    if options.result:
        write_table(result, options.result)
    else:
        result.show()


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the fetch dates that previous runs have not completed."""
    posts = read_validated_table(spark, options.input, "live_posts")
    end_date = options.until or datetime.now(timezone.utc).date() - SETTLING_TIME
    score_unfinished_days(
        load_model(spark, options.model),
        posts,
        options.output,
        options.max_days,
        end_date,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that processes files as they arrive."""
    inputs = Inputs(spark, options.input)
    output_dir = options.output
    if options.job == "tags":
        job = streams.CurrentTags(spark, output_dir)
    elif options.job == "clean":
        job = streams.CleanPosts(spark, output_dir, inputs.cleaner())
    elif options.job == "score":
        model = load_model(spark, options.model)
        job = streams.ScorePosts(
            spark, output_dir, model, [*scored_columns(model), "fetched_at"]
        )
    else:
        job_class = (
            streams.TopicTrends if options.job == "trends" else streams.ScoreMonitor
        )
        job = job_class(
            spark,
            output_dir,
            PipelineModel([inputs.cleaner(), TopicScorer(inputs.words)]),
        )
    stream_df = (line_stream if options.job == "tags" else post_stream)(
        spark, options.inbox
    )
    job.run(stream_df, options.every)
