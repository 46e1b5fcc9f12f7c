"""Backfill reports for a range of past run dates and catch up on missed nightly runs.

Both jobs write typed reports to a Parquet table partitioned by ``run_date``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from odowatch.functions.flags import STANDARD_RULE, ExceptionRule
from odowatch.functions.periods import Period
from odowatch.jobs.publishing import DAILY, publish_report
from odowatch.plans.logs import flag_logs
from odowatch.plans.profiles import build_profiles
from odowatch.plans.report import build_daily_reports, build_trailing_reports
from odowatch.sources.schemas import SUCCESSFUL_OUTCOME
from odowatch.sources.stored import (
    CompletionLedger,
    read_parquet_or_empty,
    overwrite_partitions,
)
from odowatch.sources.tables import Source

_REPORT_TABLE_SCHEMA = (
    "run_date date, user_id bigint, email string, account_name string, first_name string, "
    "last_name string, logs bigint, exceptions bigint, under_zero bigint, event_type string, "
    "type_count bigint"
)


def read_report_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the reports written by `backfill` or `catch_up`."""
    return read_parquet_or_empty(spark, path, StructType.fromDDL(_REPORT_TABLE_SCHEMA))


def backfill(
    source: Source,
    first_run: date,
    last_run: date,
    path: str,
    rule: ExceptionRule = STANDARD_RULE,
) -> None:
    """Overwrite the trailing reports for a range of run dates, in one pass over their logs."""
    run_dates = Period(first_run, last_run)
    logs = source.history(Period.spanning([Period.trailing(first_run), run_dates]))
    profiles = build_profiles(source.users(), source.accounts())
    reports = build_trailing_reports(flag_logs(logs, rule), profiles, run_dates)
    _overwrite_run_dates(reports, run_dates.days(), path)


def find_missed_run_dates(runs: DataFrame) -> list[date]:
    """Return dates with no successful run, from the first through the last attempted run date."""
    outcomes = runs.groupBy("run_date").agg(
        F.bool_or(F.col("outcome") == SUCCESSFUL_OUTCOME)
    )
    success_by_date = dict(outcomes.collect())
    if not success_by_date:
        return []
    return [
        day
        for day in Period(min(success_by_date), max(success_by_date)).days()
        if not success_by_date.get(day)
    ]


def catch_up(
    source: Source,
    runs: DataFrame,
    path: str,
    csv_dir: str | None = None,
    dates_per_pass: int = 31,
    rule: ExceptionRule = STANDARD_RULE,
) -> list[date]:
    """Write daily reports for missed run dates not yet marked complete, and return those dates.

    If ``csv_dir`` is set, each report is also published there in the nightly job's format. Dates
    are batched to share one scan of the logs, and marked complete once their reports are written.
    """
    ledger = CompletionLedger(source.spark, path)
    pending_dates = [day for day in find_missed_run_dates(runs) if day not in ledger]
    if not pending_dates:
        return []
    profiles = build_profiles(source.users(), source.accounts())
    for start in range(0, len(pending_dates), dates_per_pass):
        run_dates = pending_dates[start : start + dates_per_pass]
        logs = flag_logs(source.history(*map(DAILY.period, run_dates)), rule)
        _overwrite_run_dates(build_daily_reports(logs, profiles), run_dates, path)
        for run_date in run_dates:
            if csv_dir:
                publish_report(DAILY, logs, profiles, run_date, csv_dir)
            ledger.record(run_date)
    return pending_dates


def _overwrite_run_dates(
    reports: DataFrame, run_dates: Sequence[date], path: str
) -> None:
    """Overwrite the partitions for ``run_dates``, clearing any that have no rows in ``reports``."""
    overwrite_partitions(
        reports, path, ["run_date"], (f"run_date={day}" for day in run_dates)
    )
