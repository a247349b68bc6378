"""Build recommender training sets from a shop's impression, click, cart and order logs.

Each job prints its metrics as one line of JSON for a scheduler to consume.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from trailset.plans.feed_refresh import refresh_training_set
from trailset.plans.monitored_run import run_in_stages
from trailset.plans.single_cutoff import run_single_cutoff
from trailset.plans.text_feeds import build_training_set_from_feeds
from trailset.plans.training_set import (
    VolumeError,
    backfill,
    build_training_set,
    run_day,
)
from trailset.queries.catalogue import Query, all_queries
from trailset.reports.quality import validate_training_set
from trailset.session import build_session
from trailset.settings import DEFAULT_SPEC, HistorySpec
from trailset.sources.logs import LOG_TABLES, read_feeds, read_logs, table_path
from trailset.sources.parquet import read_with_file_schema, write_table
from trailset.sources.schemas import SchemaError

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a session if ``spark`` is not provided."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}{_describe_settings(query)}\n    {inspect.getdoc(query)}")
        return 0
    try:
        args.spec = HistorySpec(args.lookback_days, args.max_actions)
        if args.command == "query":
            args.settings = _parse_query_settings(all_queries()[args.name], args.set)
    except ValueError as error:
        parser.error(str(error))
    try:
        return args.run(
            spark
            or build_session(args.spec, f"trailset {args.command}", args.spark_ui),
            args,
        )
    except (AnalysisException, SchemaError, VolumeError) as error:
        print(f"trailset {args.command}: {error}", file=sys.stderr)
        return 1


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the point-in-time training set for all impression days to a new folder."""
    result = build_training_set(
        *read_logs(spark, args.data, args.coerce), args.output, args.spec
    )
    return _report_metrics(result.metrics | result.seconds)


def _daily(spark: SparkSession, args: argparse.Namespace) -> int:
    """Overwrite one daily partition of a training set, using the input partitions that arrived before that day."""
    result = run_day(
        *read_logs(spark, args.data, args.coerce), args.output, args.day, args.spec
    )
    return _report_metrics(result.metrics | result.seconds)


def _monitored(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the same training set as build, in stages, and report each stage's record counts and duration."""
    input_paths = [table_path(args.data, table) for table in LOG_TABLES]
    stages = run_in_stages(spark, *input_paths, args.output, args.spec, args.coerce)
    return _report_metrics({"stages": [stage._asdict() for stage in stages]})


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Refresh an existing training set from the two text feeds, rewriting only the affected daily partitions."""
    inputs = *read_logs(spark, args.data, args.coerce), *read_feeds(spark, args.data)
    return _report_metrics(
        refresh_training_set(*inputs, args.output, args.spec).metrics
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build the daily partitions of a training set that are not yet marked complete."""
    inputs = read_logs(spark, args.data, args.coerce)
    days_built = backfill(
        *inputs,
        args.output,
        args.first_day,
        args.last_day,
        args.spec,
        args.days_per_step,
    )
    return _report_metrics({"days_built": days_built})


def _single_cutoff(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write a training set with one history per customer, which may leak future actions."""
    inputs = read_logs(spark, args.data, args.coerce)
    return _report_metrics(
        run_single_cutoff(*inputs, args.cutoff, args.spec, args.output).metrics
    )


def _from_feeds(spark: SparkSession, args: argparse.Namespace) -> int:
    """Parse the two text feeds, quarantine invalid records and write a training set from the valid ones."""
    return _report_metrics(
        build_training_set_from_feeds(
            *read_feeds(spark, args.data), args.output, args.spec
        ).metrics
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Count the rows of a written training set that fail each check; any failure gives exit status 1."""
    checks = validate_training_set(
        read_with_file_schema(spark, args.training_set), args.spec.max_actions
    ).collect()
    failure_counts = {check.check_name: check.rows_failed for check in checks}
    _report_metrics({"rows_checked": checks[0].rows_checked, **failure_counts})
    return int(
        any(count for name, count in failure_counts.items() if name not in args.allow)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a report, store, stream or model by name, and show or write its result."""
    result = all_queries()[args.name](spark, args.data, **args.settings)
    if args.output is None:
        result.show()
        return 0
    return _report_metrics({"rows": write_table(result, args.output).count()})


def _report_metrics(metrics: dict) -> int:
    print(json.dumps(metrics))
    return 0


def _get_query_defaults(query: Query) -> dict[str, str | int]:
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _describe_settings(query: Query) -> str:
    return "".join(
        f" [{name}={default}]" for name, default in _get_query_defaults(query).items()
    )


def _parse_query_settings(
    query: Query, assignments: Sequence[str]
) -> dict[str, str | int]:
    """Parse ``NAME=VALUE`` strings, casting each value to the type of the query parameter's default."""
    defaults = _get_query_defaults(query)
    settings = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(
                f"{query.__name__}{_describe_settings(query)} has no setting {name!r}"
            )
        settings[name] = type(defaults[name])(value)
    return settings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trailset", description=__doc__)
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the job runs",
    )
    parser.set_defaults(
        lookback_days=DEFAULT_SPEC.lookback_days, max_actions=DEFAULT_SPEC.max_actions
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    data_kwargs = {
        "required": True,
        "help": "folder that holds the input tables as <table>.parquet",
    }
    length_kwargs = {
        "type": int,
        "default": DEFAULT_SPEC.max_actions,
        "help": "sequence length (default %(default)s)",
    }

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("--data", **data_kwargs)
        subparser.add_argument(
            "--output", required=True, help="folder of the training set"
        )
        subparser.add_argument("--max-actions", **length_kwargs)
        subparser.add_argument(
            "--coerce",
            action="store_true",
            help="cast log columns of other types, such as text",
        )
        subparser.add_argument(
            "--lookback-days",
            type=int,
            default=DEFAULT_SPEC.lookback_days,
            help="reach in days (default %(default)s)",
        )
        return subparser

    add_job("build", _build)
    add_job("monitored-build", _monitored)
    add_job("refresh", _refresh)
    add_job("daily", _daily).add_argument("--day", required=True, **date_kwargs)
    subparser = add_job("backfill", _backfill)
    subparser.add_argument("--first-day", **date_kwargs)
    subparser.add_argument("--last-day", **date_kwargs)
    subparser.add_argument(
        "--days-per-step",
        type=int,
        default=31,
        help="days built from one read of the logs",
    )
    add_job("single-cutoff", _single_cutoff).add_argument(
        "--cutoff", help="today by default", **date_kwargs
    )
    add_job("from-feeds", _from_feeds)

    subparser = add_command("validate", _validate)
    subparser.add_argument("training_set", help="folder of the training set")
    subparser.add_argument("--max-actions", **length_kwargs)
    subparser.add_argument(
        "--allow",
        action="append",
        default=[],
        metavar="CHECK",
        help="a check that may fail",
    )

    subparser = add_command("query", _query)
    subparser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    subparser.add_argument("--data", **data_kwargs)
    subparser.add_argument(
        "--output",
        help="new folder for the whole result; without it the first rows are shown",
    )
    subparser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the query",
    )
    subparsers.add_parser("list", help="Describe the queries and their settings.")
    return parser
