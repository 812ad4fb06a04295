"""The command line. It exits with 1 if data checks fail, and with 2 if the request or a source is refused."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.catalog import all_jobs, purpose
from chargeatlas.functions.months import MonthRange
from chargeatlas.models.profiles import RejectedDocumentsError
from chargeatlas.plans.graph import Models
from chargeatlas.plans.jobs import (
    build_warehouse,
    publish_checked_tables,
    resume_warehouse,
)
from chargeatlas.plans.warehouse import Warehouse
from chargeatlas.quality.jobs import check_report
from chargeatlas.session import build_session
from chargeatlas.settings import (
    ASSUMPTION_SCALES,
    DEFAULT_CALENDAR,
    SUPPLY_CORRECTIONS,
    Assumptions,
    Settings,
    SupplyRules,
)
from chargeatlas.sources.files import load_csv, load_station_lines
from chargeatlas.sources.store import TableStore
from chargeatlas.sources.tables import SCHEMAS, STATIONS, SourceError
from chargeatlas.streaming.feed import read_feed
from chargeatlas.streaming.jobs import STREAM_JOBS

SUCCESS, CHECKS_FAILED = 0, 1
_MAX_DISPLAY_ROWS = 100
_STREAM_JOBS_BY_NAME = {job.name: job for job in STREAM_JOBS}


class UsageError(ValueError):
    """The arguments are well formed, but do not go together."""


def main(arguments: Sequence[str] | None = None) -> int:
    """Carry out one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("chargeatlas").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (
        UsageError,
        SourceError,
        RejectedDocumentsError,
        FileNotFoundError,
    ) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--source", required=True, help="folder of the source tables")
    common.add_argument("--target", required=True, help="folder for the stored tables")
    pairs = {"action": "append", "default": [], "type": _pair, "metavar": "NAME=VALUE"}
    common.add_argument(
        "--assume", **pairs, help=f"override one of: {', '.join(ASSUMPTION_SCALES)}"
    )
    common.add_argument(
        "--correct",
        action="append",
        default=[],
        choices=SUPPLY_CORRECTIONS,
        help="supply correction",
    )
    common.add_argument(
        "--hours-per-day",
        default=SupplyRules.hours_per_day,
        help="hours that a charger runs",
    )
    common.add_argument(
        "--first-month", type=_month, default=DEFAULT_CALENDAR.first, metavar="YYYY-MM"
    )
    common.add_argument(
        "--last-month", type=_month, default=DEFAULT_CALENDAR.last, metavar="YYYY-MM"
    )
    common.add_argument(
        "--max-demand-months", type=int, default=Settings.max_demand_months, metavar="N"
    )

    parser = argparse.ArgumentParser(prog="chargeatlas", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__, parents=parents
        )
        added.set_defaults(command=command)
        return added

    add(_list)
    add(_check, common)
    mode = add(_build, common).add_mutually_exclusive_group()
    mode.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that an earlier run finished",
    )
    mode.add_argument(
        "--checked",
        action="store_true",
        help="publish only the tables that pass their checks",
    )
    add(_sql, common).add_argument("query")
    run = add(_run, common)
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--option", **pairs, help="another parameter of the job, as JSON")
    stream = add(_stream, common)
    stream.add_argument("job", choices=_STREAM_JOBS_BY_NAME)
    stream.add_argument(
        "--feed", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--interval", help='keep running, with a batch every "1 minute" for instance'
    )
    load = add(_load)
    load.add_argument("table", choices=SCHEMAS)
    load.add_argument(
        "--files",
        required=True,
        help="folder of CSV files, or of JSON lines for stations",
    )
    load.add_argument(
        "--target", required=True, help="folder to use as --source afterwards"
    )
    load.add_argument(
        "--crlf",
        action="store_true",
        help="CSV records end in a carriage return and a line feed",
    )
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _settings(options: argparse.Namespace) -> Settings:
    try:
        rules = SupplyRules(
            options.hours_per_day, **dict.fromkeys(options.correct, True)
        )
        assumptions = Assumptions.from_overrides(dict(options.assume))
    except ValueError as error:
        raise UsageError(error) from error
    return Settings(
        assumptions,
        rules,
        MonthRange(options.first_month, options.last_month),
        options.max_demand_months,
    )


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)


def _list(options: argparse.Namespace) -> int:
    """list the jobs"""
    for name, job in all_jobs().items():
        print(f"{name:32}{purpose(job)}")
    return SUCCESS


def _build(options: argparse.Namespace) -> int:
    """build the warehouse"""
    settings = _settings(options)
    job = (
        publish_checked_tables
        if options.checked
        else resume_warehouse if options.resume else build_warehouse
    )
    outcome = job(_get_or_create_session(), options.source, options.target, settings)
    _show(outcome)
    return (
        CHECKS_FAILED
        if options.checked and outcome.filter("NOT published").count()
        else SUCCESS
    )


def _check(options: argparse.Namespace) -> int:
    """run the declared checks and store the report"""
    settings = _settings(options)
    failed = check_report(
        _get_or_create_session(), options.source, options.target, settings
    ).filter("NOT passed")
    _show(failed)
    return CHECKS_FAILED if failed.count() else SUCCESS


def _sql(options: argparse.Namespace) -> int:
    """query the tables and views of a built warehouse"""
    settings = _settings(options)
    spark = _get_or_create_session()
    Warehouse(
        spark, options.source, TableStore(spark, options.target), settings
    ).publish_views()
    _show(spark.sql(options.query))
    return SUCCESS


def _run(options: argparse.Namespace) -> int:
    """run one job and store its result as <job>_result"""
    job = all_jobs()[options.job]
    settings = _settings(options)
    accepted = inspect.signature(job).parameters
    try:
        parameters = {name: json.loads(value) for name, value in options.option}
    except json.JSONDecodeError as error:
        raise UsageError(f"an --option value is not JSON: {error.doc}") from error
    if settings != Settings():
        parameters["settings"] = settings
    if "target" in accepted:
        parameters["target"] = options.target
    if unknown := sorted(set(parameters) - set(accepted)):
        raise UsageError(f"{options.job} takes no {' or '.join(unknown)}")
    spark = _get_or_create_session()
    _show(
        TableStore(spark, options.target).write(
            f"{options.job}_result", job(spark, options.source, **parameters)
        )
    )
    return SUCCESS


def _stream(options: argparse.Namespace) -> int:
    """start or resume a streaming job on a folder of arriving files"""
    settings = _settings(options)
    spark = _get_or_create_session()
    job = _STREAM_JOBS_BY_NAME[options.job](
        TableStore(spark, options.target), Models.over(spark, options.source, settings)
    )
    job.start(
        read_feed(spark, options.feed, job.feed), options.interval
    ).awaitTermination()
    return SUCCESS


def _load(options: argparse.Namespace) -> int:
    """load a publisher's files into a source table"""
    store = TableStore(_get_or_create_session(), options.target)
    if options.table == STATIONS:
        _show(load_station_lines(store, options.files).groupBy("is_object").count())
    else:
        _show(
            load_csv(
                store, options.files, options.table, "\r\n" if options.crlf else "\n"
            )
            .groupBy()
            .count()
        )
    return SUCCESS
