"""Entry points for running the jobs on a folder of Parquet tables.

Each query writes its job's output to a new folder under ``spark.checkpoint.dir`` and returns it.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odowatch import defaults
from odowatch.defaults import RUN_DATE
from odowatch.functions.periods import Period
from odowatch.jobs import extracts, reruns, snapshots
from odowatch.jobs.directory import UserDirectory, store_user_versions
from odowatch.jobs.incremental import DailyCounts, LogStore, split_into_arrival_batches
from odowatch.jobs.nightly import run_nightly
from odowatch.jobs.publishing import (
    NIGHTLY_REPORTS,
    TRAILING,
    publish_placeholder,
    publish_report,
    read_published,
)
from odowatch.jobs.validation import check_sources
from odowatch.plans import display
from odowatch.plans.logs import read_logs
from odowatch.plans.queries import user_profiles
from odowatch.session import run_concurrently
from odowatch.sources import schemas
from odowatch.sources.csv_files import read_records
from odowatch.sources.schemas import TableSpec
from odowatch.sources.tables import ParquetSource
from odowatch.workspace import new_folder_path


def report_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly job and read back both reports, excluding placeholders."""
    published = run_nightly(
        ParquetSource(spark, data_dir), run_date, new_folder_path(spark, "nightly")
    )
    reports = [report for report in published if not report.is_placeholder]
    return read_published(spark, reports, display.LABELS)


def report_csv(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the trailing report and return its raw CSV records."""
    logs = read_logs(spark, data_dir, TRAILING.period(run_date))
    profiles = user_profiles(spark, data_dir)
    folder = new_folder_path(spark, "report")
    return read_records(
        spark, publish_report(TRAILING, logs, profiles, run_date, folder).path
    )


def empty_report(
    spark: SparkSession, data_dir: str, run_date: date = defaults.QUIET_RUN_DATE
) -> DataFrame:
    """Publish and read back a placeholder for each report whose period has no logs."""
    source = ParquetSource(spark, data_dir)
    folder = new_folder_path(spark, "placeholders")
    placeholders = [
        publish_placeholder(spark, kind, run_date, folder)
        for kind in NIGHTLY_REPORTS
        if source.history(kind.period(run_date)).isEmpty()
    ]
    return read_published(spark, placeholders, display.PLACEHOLDER_ROW)


def snapshot_history_csv(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Save the trailing period's logs as a CSV snapshot and read it back."""
    history = ParquetSource(spark, data_dir).history(Period.trailing(run_date))
    return _round_trip_snapshot(
        history, snapshots.HISTORY, new_folder_path(spark, "snapshots")
    )


def snapshot_directory_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save users and accounts as CSV snapshots and read both back."""
    source = ParquetSource(spark, data_dir)
    folder = new_folder_path(spark, "snapshots")
    users, accounts = run_concurrently(
        spark,
        partial(_round_trip_snapshot, source.users(), snapshots.USERS, folder),
        partial(_round_trip_snapshot, source.accounts(), snapshots.ACCOUNTS, folder),
    )
    return _stack(
        [_with_snapshot_name("users", users), _with_snapshot_name("accounts", accounts)]
    )


def snapshot_csv(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Save all three snapshots for a run date and read them back."""
    directory, history = run_concurrently(
        spark,
        partial(snapshot_directory_csv, spark, data_dir),
        partial(snapshot_history_csv, spark, data_dir, run_date),
    )
    return _stack([directory, _with_snapshot_name("history", history)])


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    first_run: date = defaults.BACKFILL_FIRST_RUN,
    last_run: date = defaults.BACKFILL_LAST_RUN,
) -> DataFrame:
    """Backfill the trailing report for a range of run dates and return the stored rows."""
    path = new_folder_path(spark, "backfill")
    reruns.backfill(ParquetSource(spark, data_dir), first_run, last_run, path)
    return reruns.read_report_table(spark, path)


def report_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and return the daily reports for dates with no successful run."""
    source = ParquetSource(spark, data_dir)
    path = new_folder_path(spark, "catch-up")
    reruns.catch_up(source, source.read(schemas.REPORT_RUNS), path)
    return reruns.read_report_table(spark, path)


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the three source schemas and count invalid keys, references and values."""
    source = ParquetSource(spark, data_dir)
    tables = (schemas.HISTORY, schemas.USERS, schemas.ACCOUNTS)
    run_concurrently(
        spark, *(partial(source.require_schema, table) for table in tables)
    )
    return check_sources(*map(source.read, tables))


def history_incremental_load(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[date, ...] = defaults.LOAD_CUTOFFS,
) -> DataFrame:
    """Load logs in batches by arrival time and count the stored and quarantined rows."""
    store = LogStore(spark, new_folder_path(spark, "log-store"))
    history = ParquetSource(spark, data_dir).history()
    for batch_no, batch in split_into_arrival_batches(history, cutoffs).items():
        store.load(batch_no, batch)
    return store.summary()


def daily_counts_upsert(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Store counts for logs received before the run date, then upsert counts for later arrivals."""
    counts = DailyCounts(spark, new_folder_path(spark, "daily-counts"))
    for batch_no, batch in split_into_arrival_batches(
        read_logs(spark, data_dir), [run_date]
    ).items():
        counts.merge(batch_no, batch)
    return counts.read()


def extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved log snapshots and return the valid and quarantined lines."""
    path = new_folder_path(spark, "ingest")
    extracts.ingest(_read_extract_lines(spark, data_dir), path)
    return extracts.read_ingested(spark, path).drop("line_text")


def extract_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping log snapshots into one archive and return it."""
    path = new_folder_path(spark, "archive")
    extracts.merge_into_archive(_read_extract_lines(spark, data_dir), path)
    return extracts.read_archive(spark, path).drop("log_date")


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed logs per date between consecutive snapshots."""
    return extracts.reconcile_snapshots(_read_extract_lines(spark, data_dir))


def extract_report_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the per-user totals of past reports from their snapshots."""
    return extracts.replay_totals(_read_extract_lines(spark, data_dir))


def user_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user snapshots into a user directory and return it."""
    directory = UserDirectory(spark, new_folder_path(spark, "directory"))
    directory.merge(ParquetSource(spark, data_dir).read(schemas.USER_EXTRACTS))
    return directory.read()


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each user's version history (SCD Type 2)."""
    user_extracts = ParquetSource(spark, data_dir).read(schemas.USER_EXTRACTS)
    return store_user_versions(user_extracts, new_folder_path(spark, "user-versions"))


def _read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetSource(spark, data_dir).read(schemas.EXTRACT_LINES)


def _round_trip_snapshot(
    rows: DataFrame, snapshot: TableSpec, folder: str
) -> DataFrame:
    snapshots.save_snapshot(
        snapshots.extract_snapshot(rows, snapshot), snapshot, folder
    )
    return snapshots.read_snapshot(rows.sparkSession, snapshot, folder)


def _with_snapshot_name(name: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(name).alias("snapshot"), "*")


def _stack(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
