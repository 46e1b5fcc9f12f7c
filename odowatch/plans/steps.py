"""Standalone queries for each step of the trailing report, for tracing a metric back to its logs.

Steps are listed in the order the report applies them and reuse the report's implementation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odowatch.defaults import RUN_DATE
from odowatch.functions.formats import percent
from odowatch.functions.periods import LOOKBACK_DAYS, Period
from odowatch.plans import display
from odowatch.plans.logs import count_per_user, filter_with_user, read_logs
from odowatch.plans.profiles import with_contacts
from odowatch.plans.queries import trailing_report, user_profiles
from odowatch.plans.report import compute_metrics, count_by_exception_type
from odowatch.sources.schemas import LOG_COLUMNS
from odowatch.sources.tables import ParquetSource


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the users extract."""
    return ParquetSource(spark, data_dir).users()


def scan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accounts extract."""
    return ParquetSource(spark, data_dir).accounts()


def calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar date assigned to each log."""
    return read_logs(spark, data_dir).select("user_id", "create_date", "log_date")


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start dates of both report periods, using each log date as the run date."""
    run_dates_df = (
        read_logs(spark, data_dir).select(F.col("log_date").alias("run_date")).dropna()
    )
    return run_dates_df.distinct().withColumns(
        {
            "previous_day": F.date_sub("run_date", 1),
            "trailing_first_day": F.date_sub("run_date", LOOKBACK_DAYS),
        }
    )


def trailing_period(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Read the raw logs for the trailing period, including ``received_at``."""
    return ParquetSource(spark, data_dir).history(Period.trailing(run_date))


def previous_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Read the raw logs for the day before the run date, including ``received_at``."""
    return ParquetSource(spark, data_dir).history(Period.previous_day(run_date))


def scan_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Read the log extract: the five log columns for the trailing period."""
    return trailing_period(spark, data_dir, run_date).select(*LOG_COLUMNS)


def fill_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logs, with null event types replaced by the placeholder."""
    return read_logs(spark, data_dir).select(*LOG_COLUMNS)


def eligible_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logs, flagging those whose event type can count as an exception."""
    return read_logs(spark, data_dir).select(*LOG_COLUMNS, "is_eligible")


def exception_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logs, flagging exceptions."""
    return read_logs(spark, data_dir).select(*LOG_COLUMNS, "is_exception")


def under_zero_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logs, flagging exceptions with a negative reading."""
    return read_logs(spark, data_dir).select(*LOG_COLUMNS, "is_under_zero")


def user_counts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the totals for each active user."""
    return count_per_user(read_logs(spark, data_dir, Period.trailing(run_date)))


def user_type_counts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count exceptions by user and event type."""
    logs_df = filter_with_user(read_logs(spark, data_dir, Period.trailing(run_date)))
    counts_df = count_by_exception_type(logs_df, ["user_id"]).filter(
        F.isnotnull("event_type")
    )
    return counts_df.selectExpr(
        "user_id", "event_type", "under_zero + other_logs AS type_count"
    )


def join_counts_exceptions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Combine user totals with per-type counts, keeping one row for a user without exceptions."""
    logs_df = filter_with_user(read_logs(spark, data_dir, Period.trailing(run_date)))
    return compute_metrics(count_by_exception_type(logs_df, ["user_id"]), ["user_id"])


def join_user_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users with their account name, which is null if no account matches."""
    raw_name = F.when(F.col("has_account"), F.col("account_name"))
    return (
        user_profiles(spark, data_dir)
        .withColumn("account_name", raw_name)
        .drop("has_account")
    )


def fill_account_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's account name as displayed in the report."""
    return user_profiles(spark, data_dir).select(
        "user_id", "account_id", "account_name"
    )


def join_counts_profile(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Join each active user's totals to their contact details, keeping unmatched users."""
    return with_contacts(
        user_counts(spark, data_dir, run_date), user_profiles(spark, data_dir)
    )


def exception_percent(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each active user's exceptions as a percentage of their logs."""
    pct_col = percent(F.col("exceptions"), F.col("logs")).alias("exceptions_pct")
    return user_counts(spark, data_dir, run_date).select(
        "user_id", "logs", "exceptions", pct_col
    )


def under_zero_percent(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each active user's negative-reading exceptions as a percentage of their logs."""
    pct_col = percent(F.col("under_zero"), F.col("logs")).alias("under_zero_pct")
    return user_counts(spark, data_dir, run_date).select(
        "user_id", "logs", "under_zero", pct_col
    )


def carry_user_fields(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the report's display values by user, repeating user fields on each event type row."""
    report_df = display.with_display_values(trailing_report(spark, data_dir, run_date))
    return report_df.select("user_id", *display.LABELS)


def fill_no_exception(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each user's displayed event types, or the placeholder if they have no exceptions."""
    report_df = carry_user_fields(spark, data_dir, run_date)
    return report_df.select("user_id", "exceptions", "event_type")


def type_count_percent(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each event type's count and percentage of the user's logs, formatted for display."""
    report_df = carry_user_fields(spark, data_dir, run_date)
    return report_df.select("user_id", "logs", "event_type", "type_count", "type_pct")


def report_order(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the typed, unformatted report sorted in output order."""
    return display.sort_report(trailing_report(spark, data_dir, run_date))


def report_columns(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Select the twelve output columns."""
    return carry_user_fields(spark, data_dir, run_date).drop("user_id")


def row_ordinal(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the output columns with a zero-based row index in report order."""
    return display.build_display_report(trailing_report(spark, data_dir, run_date))


def report_labels(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the output columns renamed to their display labels."""
    return display.apply_column_labels(report_columns(spark, data_dir, run_date))
