"""Entry points for building typed reports and their inputs from a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from odowatch.defaults import RUN_DATE
from odowatch.functions.periods import Period
from odowatch.plans.logs import read_logs
from odowatch.plans.profiles import build_profiles
from odowatch.plans.report import exception_details, build_exception_report
from odowatch.sources.tables import ParquetSource


def trailing_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report exceptions per active user and event type for the run date and the prior eight days."""
    logs = read_logs(spark, data_dir, Period.trailing(run_date))
    return build_exception_report(logs, user_profiles(spark, data_dir))


def daily_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report exceptions per active user and event type for the day before the run date."""
    logs = read_logs(spark, data_dir, Period.previous_day(run_date))
    return build_exception_report(logs, user_profiles(spark, data_dir))


def exception_rows(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the trailing report's exception logs, joined with per-user totals."""
    return exception_details(read_logs(spark, data_dir, Period.trailing(run_date)))


def flagged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logs with their eligibility, exception and under-zero flags."""
    return read_logs(spark, data_dir).select(
        "user_id",
        "event_type",
        "create_date",
        "log_date",
        "physical_odometer_km",
        "is_eligible",
        "is_exception",
        "is_under_zero",
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users, including inactive ones, with their account names."""
    source = ParquetSource(spark, data_dir)
    return build_profiles(source.users(), source.accounts())
