"""The command line: run a job, keep a warehouse up to date, or serve a report from it."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fxspark import tables
from fxspark.jobs.catalog import all_jobs
from fxspark.jobs.defaults import YEAR_START
from fxspark.plans.incremental import backfill_silver, upsert_silver
from fxspark.plans.refresh import (
    full_refresh,
    incremental_run,
    pass_on_changes,
    refresh_from_service,
    refuse_losses,
)
from fxspark.plans.retractions import apply_verdicts
from fxspark.plans.serving import REPORTS, serve
from fxspark.schemas import EURO, MAJOR_QUOTES
from fxspark.session import build_session
from fxspark.sources.database import SETTINGS_PREFIX, Database, DatabaseError
from fxspark.sources.inputs import read_input, read_responses
from fxspark.sources.service import ExtractError, RateService, build_rate_requests
from fxspark.sources.warehouse import Warehouse

# Spark error conditions for a missing input path and an existing output path.
_PATH_ERROR_CONDITIONS = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")
_EXPECTED_ERRORS = (
    ExtractError,
    DatabaseError,
    FileNotFoundError,
    LookupError,
    AnalysisException,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status for a scheduler to check."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in all_jobs().items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if (
        options.command == "run"
        and options.warehouse
        and not _accepts_warehouse(options.job)
    ):
        parser.error(f"{options.job} doesn't take a warehouse")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fxspark").setLevel(logging.INFO)
    spark = build_session(settings=dict(options.conf))
    try:
        result = options.action(spark, options)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(truncate=False)
    except _EXPECTED_ERRORS as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() not in _PATH_ERROR_CONDITIONS
        ):
            raise
        print(f"fxspark: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_kwargs = (
        {"warehouse": _get_warehouse(spark, options)} if options.warehouse else {}
    )
    return all_jobs()[options.job](spark, options.data_dir, **job_kwargs)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = _get_warehouse(spark, options)
    run_time = options.run_time
    database = _get_database(spark)
    max_loss_pct = options.max_loss_pct
    loss_check = (
        None if max_loss_pct is None else refuse_losses(warehouse, max_loss_pct)
    )
    if options.data_dir:
        responses = read_responses(spark, options.data_dir)
        return full_refresh(warehouse, responses, run_time, database, loss_check)
    requests = build_rate_requests(spark, options.bases, options.quotes, options.since)
    service = RateService(options.service)
    return refresh_from_service(
        warehouse, requests, service, run_time, database, loss_check
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    responses = read_responses(spark, options.data_dir)
    return incremental_run(
        _get_warehouse(spark, options),
        responses,
        options.run_time,
        _get_database(spark),
    )


def _upsert(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = _get_warehouse(spark, options)
    batch = read_input(spark, options.data_dir, "rate_feed")
    upsert_silver(warehouse, batch, options.run_time)
    return pass_on_changes(warehouse, _get_database(spark))


def _retract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    reviews = read_input(spark, options.data_dir, "rate_reviews")
    feed = read_input(spark, options.data_dir, "rate_feed")
    warehouse = _get_warehouse(spark, options)
    return apply_verdicts(
        warehouse, reviews, options.run_time, _get_database(spark), deliveries=feed
    )


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return pass_on_changes(_get_warehouse(spark, options), _get_database(spark))


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = _get_warehouse(spark, options)
    feed = read_input(spark, options.data_dir, "rate_feed")
    backfill_silver(warehouse, feed, options.start, options.end, options.run_time)
    pass_on_changes(warehouse, _get_database(spark))
    return warehouse.table_row_counts([tables.SILVER, *tables.GOLD_TABLES])


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = _get_warehouse(spark, options)
    return serve(warehouse, options.report, options.start, options.end, options.quotes)


def _get_database(spark: SparkSession) -> Database | None:
    return (
        Database.from_session(spark)
        if spark.conf.get(f"{SETTINGS_PREFIX}url", None)
        else None
    )


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.namespace)


def _accepts_warehouse(job_name: str) -> bool:
    return "warehouse" in inspect.signature(all_jobs()[job_name]).parameters


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--conf", action="append", type=_parse_setting, default=[], metavar="NAME=VALUE"
    )
    common_parser.add_argument(
        "--namespace", default="fx", help="the catalog namespace of the tables"
    )
    common_parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )

    parser = argparse.ArgumentParser(prog="fxspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    run = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job with its defaults"
    )
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir", help="the folder of the input tables")
    run.add_argument(
        "--warehouse", help="the folder of the tables that the job keeps or reads"
    )
    run.set_defaults(action=_run_job)

    def add_warehouse_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, parents=[common_parser], help=help_text)
        command.add_argument(
            "--warehouse", required=True, help="the folder of the tables"
        )
        command.add_argument(
            "--run-time", type=_parse_timestamp, help="in UTC unless it has a zone"
        )
        command.set_defaults(action=action, run_time=datetime.now(timezone.utc))
        return command

    update = add_warehouse_command(
        "update", _update, "add new responses to all tables and their copies"
    )
    upsert = add_warehouse_command(
        "upsert", _upsert, "merge a batch of the feed into silver and gold"
    )
    backfill = add_warehouse_command(
        "backfill", _backfill, "reload a range of dates and update gold"
    )
    retract = add_warehouse_command(
        "retract", _retract, "take out the deliveries that were judged wrong"
    )
    add_warehouse_command(
        "catch-up", _catch_up, "finish what stopped runs or streams left for gold"
    )
    for command in (update, upsert, backfill, retract):
        command.add_argument("data_dir", help="the folder of the input tables")
    report = add_warehouse_command(
        "report", _report, "serve a dashboard report from the gold tables"
    )
    report.add_argument("report", choices=REPORTS)
    report.add_argument("--quotes", nargs="+")
    for flag in ("--start", "--end"):
        backfill.add_argument(flag, type=date.fromisoformat, required=True)
        report.add_argument(flag, type=date.fromisoformat)

    refresh = add_warehouse_command(
        "refresh", _refresh, "rebuild and publish all tables"
    )
    source_group = refresh.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data-dir", help="take the answers from the response log in this folder"
    )
    source_group.add_argument(
        "--service", metavar="URL", help="call the rate service at this address"
    )
    refresh.add_argument(
        "--max-loss-pct", type=float, help="fail if a table would shrink by more"
    )
    refresh.add_argument("--bases", nargs="+", default=[EURO])
    refresh.add_argument("--quotes", nargs="+", default=list(MAJOR_QUOTES))
    refresh.add_argument("--since", type=date.fromisoformat, default=YEAR_START)
    return parser
