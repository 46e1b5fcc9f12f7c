"""Command-line interface with a subcommand for each job and one for the built-in queries."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from odowatch.catalog import QUERIES, date_parameters
from odowatch.functions.flags import STANDARD_RULE, ExceptionRule
from odowatch.jobs import extracts, reruns
from odowatch.jobs.directory import UserDirectory, store_user_versions
from odowatch.jobs.incremental import BatchOrderError, LoadedLogs
from odowatch.jobs.nightly import run_nightly
from odowatch.jobs.publishing import (
    NIGHTLY_REPORTS,
    MissingReportError,
    get_delivery_paths,
    publish_from_counts,
)
from odowatch.jobs.validation import InvalidKeyError, require_unique_ids
from odowatch.plans.profiles import build_profiles
from odowatch.session import build_session
from odowatch.sources import schemas
from odowatch.sources.batch_tables import find_unused_folders
from odowatch.sources.database import DatabaseSource
from odowatch.sources.tables import ParquetSource, SchemaMismatchError, Source
from odowatch.streaming.counts import DailyReports, HourlyCounts, TrailingAccounts
from odowatch.streaming.devices import ExceptionBursts, OdometerStatus, UnclearedFaults
from odowatch.streaming.feeds import DistinctLogs, ExceptionFeed

STREAMS = {
    "daily-reports": DailyReports,
    "trailing-accounts": TrailingAccounts,
    "hourly-counts": HourlyCounts,
    "exception-feed": ExceptionFeed,
    "distinct-logs": DistinctLogs,
    "odometer-status": OdometerStatus,
    "exception-bursts": ExceptionBursts,
    "uncleared-faults": UnclearedFaults,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with an error message on invalid input or a missing report."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(), args)
    except (
        BatchOrderError,
        InvalidKeyError,
        MissingReportError,
        SchemaMismatchError,
    ) as error:
        raise SystemExit(f"odowatch: {error}") from error


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the inputs, publish both reports of a run date, and print their paths."""
    for report in run_nightly(
        _build_source(spark, args), args.run_date, args.output, _build_rule(args)
    ):
        print(report.path)


def _hand_over(spark: SparkSession, args: Namespace) -> None:
    """Print the paths of a run date's reports, or fail if one is missing."""
    print(*get_delivery_paths(spark, args.run_date, args.output), sep="\n")


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the trailing report for a range of run dates."""
    reruns.backfill(
        _build_source(spark, args),
        args.first_run,
        args.last_run,
        args.output,
        _build_rule(args),
    )


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Produce the daily reports of the run dates that never succeeded, and print those dates."""
    runs = spark.read.schema(schemas.REPORT_RUNS.schema).parquet(args.runs)
    for run_date in reruns.catch_up(
        _build_source(spark, args), runs, args.output, args.csv, rule=_build_rule(args)
    ):
        print(run_date)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Take the logs received since the last load into the log table and the daily counts."""
    history = ParquetSource(spark, args.data).history()
    LoadedLogs(spark, args.output).load(
        history, args.until, args.since, _build_rule(args)
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish both reports of a run date from the loaded counts, and print their paths."""
    source = _build_source(spark, args)
    loaded = LoadedLogs(spark, args.loaded)
    if loaded.counts.table.version().batch_no < max(
        1, loaded.store.table.version().batch_no
    ):
        raise SystemExit(f"odowatch: finish a load into {args.loaded} first")
    users = source.users()
    accounts = source.accounts()
    require_unique_ids(users, "users")
    require_unique_ids(accounts, "accounts")
    profiles = build_profiles(users, accounts)
    for report_type in NIGHTLY_REPORTS:
        print(
            publish_from_counts(
                report_type, loaded, profiles, args.run_date, args.output
            ).path
        )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of the loaded log's old days, and print those days."""
    for partition_date in LoadedLogs(spark, args.output).store.compact(args.run_date):
        print(partition_date)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that a table no longer uses, and that may be removed between runs."""
    for folder in find_unused_folders(spark, args.output):
        print(folder)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Ingest saved log snapshots, and merge them into the archive."""
    lines = ParquetSource(spark, args.data).read(schemas.EXTRACT_LINES)
    extracts.ingest(lines, f"{args.output}/lines")
    extracts.merge_into_archive(lines, f"{args.output}/archive")


def _directory(spark: SparkSession, args: Namespace) -> None:
    """Merge saved user snapshots into the directory, and rebuild the users' versions."""
    user_extracts = ParquetSource(spark, args.data).read(schemas.USER_EXTRACTS)
    UserDirectory(spark, f"{args.output}/directory").merge(user_extracts)
    store_user_versions(user_extracts, args.output)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAMS[args.name](
        ParquetSource(spark, args.data), args.output, _build_rule(args)
    )
    job.start(args.every).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Write the result of a ready-made query to a new Parquet folder."""
    query = QUERIES[args.name]
    params = date_parameters(args.name)
    if len(args.dates) > len(params):
        raise SystemExit(
            f"odowatch: {args.name} takes these dates: {', '.join(params) or 'none'}"
        )
    query(spark, args.data, **dict(zip(params, args.dates))).write.parquet(args.output)


def _build_source(spark: SparkSession, args: Namespace) -> Source:
    if args.database:
        return DatabaseSource(spark, **json.loads(args.database.read_text()))
    return ParquetSource(spark, args.data)


def _build_rule(args: Namespace) -> ExceptionRule:
    return ExceptionRule(tuple(args.excluded_types), args.threshold_km)


def _build_parser() -> ArgumentParser:
    data_help = "folder with the input tables as Parquet"
    parquet_options = ArgumentParser(add_help=False)
    parquet_options.add_argument("--data", required=True, help=data_help)

    source_options = ArgumentParser(add_help=False)
    group = source_options.add_mutually_exclusive_group(required=True)
    group.add_argument("--data", help=data_help)
    group.add_argument(
        "--database", type=Path, help="JSON file with DatabaseSource's settings"
    )

    rule_options = ArgumentParser(add_help=False)
    rule_options.add_argument(
        "--excluded-types", nargs="*", default=STANDARD_RULE.excluded_types
    )
    rule_options.add_argument(
        "--threshold-km", type=float, default=STANDARD_RULE.threshold_km
    )

    run_date_options = ArgumentParser(add_help=False)
    run_date_options.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )

    parser = ArgumentParser(
        prog="odowatch", description="Odometer exception reporting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.add_argument("--output", required=True, help="folder of the results")
        subparser.set_defaults(run=handler)
        return subparser

    add_command("nightly", _nightly, source_options, run_date_options, rule_options)
    add_command("hand-over", _hand_over, run_date_options)

    backfill = add_command("backfill", _backfill, source_options, rule_options)
    backfill.add_argument("--first-run", type=date.fromisoformat, required=True)
    backfill.add_argument("--last-run", type=date.fromisoformat, required=True)

    catch_up = add_command("catch-up", _catch_up, source_options, rule_options)
    catch_up.add_argument(
        "--runs", required=True, help="Parquet table of the nightly attempts"
    )
    catch_up.add_argument(
        "--csv", help="folder in which to also publish the reports as CSV"
    )

    load = add_command("load", _load, parquet_options, rule_options)
    load.add_argument(
        "--since", type=datetime.fromisoformat, help="where the first load begins"
    )
    load.add_argument("--until", type=datetime.fromisoformat, required=True)

    report = add_command("report", _report, source_options, run_date_options)
    report.add_argument("--loaded", required=True, help="the --output of load")

    add_command("compact", _compact, run_date_options)
    add_command("unused", _unused)
    add_command("archive", _archive, parquet_options)
    add_command("directory", _directory, parquet_options)

    stream = add_command("stream", _stream, parquet_options, rule_options)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="such as '10 minutes'; default: stop when caught up"
    )

    query = add_command("query", _query, parquet_options)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "dates", nargs="*", type=date.fromisoformat, help="its run date or cutoff"
    )
    return parser
