"""Run a text processing job on a source folder and write the result to a new Parquet folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chargeatlas.catalog import purpose
from chargeatlas.llm.jobs import JOBS
from chargeatlas.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m chargeatlas.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=purpose(job))
        subparser.add_argument(
            "--source", required=True, help="folder of the source tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(), args.source
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
