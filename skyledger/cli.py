"""Command-line interface with one subcommand per job and the job's parameters exposed as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import os
from collections.abc import Sequence
from datetime import date, time

from pyspark.sql import DataFrame, SparkSession

from skyledger.loading.synthetic import AirlineConfig
from skyledger.operators.frames import temporary_tables
from skyledger.plans.catalog import JOBS, Job
from skyledger.session import build_session
from skyledger.sources import kafka
from skyledger.sources.jdbc import Connection
from skyledger.streaming.follow import StreamOptions

# A password passed on the command line would be visible in the process list.
PASSWORD_ENV_VAR = "SKYLEDGER_JDBC_PASSWORD"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show or save its result."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(c.split("=", 1) for c in args.conf)
    )
    job = JOBS[args.job]
    with temporary_tables(spark):
        result = job(
            spark,
            args.data_dir,
            **{
                name: _resolve_argument(name, args, spark)
                for name in _get_job_parameters(job)
            },
        )
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Change-data and event-log jobs for an airline."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--master",
            help="Spark's master, such as local[8]; leave it out under spark-submit",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="else print this many rows",
        )
        for parameter, default in _get_job_parameters(job).items():
            _add_options(subparser, parameter, default)
    return parser


def _get_job_parameters(job: Job) -> dict[str, object]:
    """Map the job's parameters after ``spark`` and ``data_dir`` to their defaults."""
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(job).parameters.values())[2:]
    }


def _add_options(
    parser: argparse.ArgumentParser, parameter: str, default: object
) -> None:
    flag = f"--{parameter.replace('_', '-')}"
    if parameter == "output":
        parser.add_argument(
            flag, required=True, metavar="FOLDER", help="where the job keeps its tables"
        )
    elif parameter == "options":
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch every '30 seconds' or so",
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="the most input files that one batch takes",
        )
        parser.add_argument(
            "--from-kafka",
            nargs=2,
            metavar=("SERVERS", "TOPICS"),
            help="both comma-separated",
        )
        subscriber_group = parser.add_mutually_exclusive_group()
        subscriber_group.add_argument(
            "--print-changes",
            action="store_true",
            help="print the new rows of each batch",
        )
        subscriber_group.add_argument(
            "--to-kafka",
            metavar="SERVERS",
            help="send on the records, if the job republishes any",
        )
    elif parameter == "connection":
        parser.add_argument(
            "--jdbc-url", help="the database; by default one inside this process"
        )
        parser.add_argument(
            "--jdbc-user",
            help=f"the user, whose password is read from {PASSWORD_ENV_VAR}",
        )
    elif parameter == "blueprint":
        for field in dataclasses.fields(AirlineConfig):
            _add_options(parser, field.name, field.default)
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    else:
        value_type = int if default is None else type(default)
        converter = (
            value_type.fromisoformat if value_type in (date, time) else value_type
        )
        parser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )


def _resolve_argument(
    parameter: str, args: argparse.Namespace, spark: SparkSession
) -> object:
    if parameter == "options":
        return _build_stream_options(args, spark)
    if parameter == "connection":
        credentials = (
            {"user": args.jdbc_user, "password": os.environ.get(PASSWORD_ENV_VAR, "")}
            if args.jdbc_user
            else {}
        )
        return Connection(args.jdbc_url, credentials) if args.jdbc_url else None
    if parameter == "blueprint":
        return AirlineConfig(
            **{
                field.name: getattr(args, field.name)
                for field in dataclasses.fields(AirlineConfig)
            }
        )
    return getattr(args, parameter)


def _build_stream_options(
    args: argparse.Namespace, spark: SparkSession
) -> StreamOptions:
    source = subscriber = None
    if args.from_kafka:
        servers, topics = args.from_kafka
        source = kafka.read_topics(spark, servers, topics.split(","))
    if args.to_kafka:
        subscriber = kafka.subscriber(args.to_kafka)
    elif args.print_changes:
        subscriber = _print_changes
    return StreamOptions(args.every, args.files_per_batch, subscriber, source)


def _print_changes(table: str, rows: DataFrame, version: int) -> None:
    print(f"{table}, version {version}")
    rows.show(truncate=False)
