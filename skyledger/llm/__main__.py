"""Run one training-data job from the command line: ``python -m skyledger.llm JOB FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.llm import jobs
from skyledger.operators.frames import temporary_tables
from skyledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    parser = argparse.ArgumentParser(
        prog="skyledger.llm", description="Prepare training data for language models."
    )
    subcommands = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs.JOBS:
        command = subcommands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument("folder", help="the folder of input tables")
        command.add_argument(
            "--master",
            help="Spark's master, such as local[8]; leave it out under spark-submit",
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    with temporary_tables(spark):
        result = args.job(spark, args.folder)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show()


if __name__ == "__main__":
    main()
