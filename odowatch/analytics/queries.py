"""Entry points that run each analysis on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from odowatch.analytics import (
    accounts,
    activity,
    audit,
    effects,
    event_types,
    faults,
    identity,
    odometer,
    sketches,
)
from odowatch.defaults import RUN_DATE
from odowatch.functions.periods import Period
from odowatch.plans.logs import read_logs
from odowatch.sources.schemas import REPORT_RUNS, USER_EXTRACTS
from odowatch.sources.tables import ParquetSource
from odowatch.workspace import new_folder_path


def account_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Roll up the trailing-period report by account."""
    source = ParquetSource(spark, data_dir)
    logs = read_logs(spark, data_dir, Period.trailing(run_date))
    return accounts.aggregate_by_account(logs, source.users(), source.accounts())


def exception_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and subtotals by account, event type and week."""
    return accounts.build_exception_cube(*_read_logs_and_users(spark, data_dir))


def top_users_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top five users by exception count."""
    return accounts.get_top_users(*_read_logs_and_users(spark, data_dir))


def account_at_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logs by the user's account as of the log date."""
    user_extracts = ParquetSource(spark, data_dir).read(USER_EXTRACTS)
    return accounts.aggregate_by_account_at_log_time(
        *_read_logs_and_users(spark, data_dir), user_extracts
    )


def account_exception_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an account's exception rate spikes above its trailing baseline."""
    return accounts.detect_exception_spikes(*_read_logs_and_users(spark, data_dir))


def peer_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by exception rate within their account."""
    return accounts.rank_among_peers(*_read_logs_and_users(spark, data_dir))


def active_user_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and affected users per day and per trailing period."""
    return activity.compute_user_trend(read_logs(spark, data_dir))


def period_comparison(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each user's trailing period with the previous one and classify the trend."""
    period = Period.trailing(run_date)
    combined_period = Period.spanning([period.preceding(), period])
    return activity.compare_periods(read_logs(spark, data_dir, combined_period), period)


def exception_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all affected users to show how concentrated exceptions are across devices."""
    return activity.compute_exception_concentration(read_logs(spark, data_dir))


def inactive_users(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find registered users with no logs in the trailing report period."""
    return activity.find_inactive_users(
        *_read_logs_and_users(spark, data_dir), run_date
    )


def activity_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, split by whether a user's first week had exceptions."""
    return activity.compute_cohort_retention(read_logs(spark, data_dir))


def rule_variant_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's exceptions with the app's odometer as fallback or no types excluded."""
    return audit.compare_rule_variants(read_logs(spark, data_dir))


def duplicate_log_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and resent logs inflate each user's counts."""
    return audit.compute_duplicate_impact(ParquetSource(spark, data_dir).history())


def late_log_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published daily counts that are stale because of late-arriving logs."""
    runs = ParquetSource(spark, data_dir).read(REPORT_RUNS)
    periods = audit.get_reported_periods(runs)
    logs = read_logs(spark, data_dir, *periods)
    return audit.find_restatements(logs if periods else logs.filter("false"), runs)


def exception_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 20 exceptions per account."""
    return audit.sample_exceptions(*_read_logs_and_users(spark, data_dir))


def unknown_user_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the report's unmatched user ids in historical snapshots."""
    user_extracts = ParquetSource(spark, data_dir).read(USER_EXTRACTS)
    return identity.trace_unknown_users(
        *_read_logs_and_users(spark, data_dir), user_extracts
    )


def duplicate_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user records that belong to the same person."""
    return identity.group_duplicates(ParquetSource(spark, data_dir).users())


def exception_type_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of event types that frequently have exceptions on the same user-day."""
    return event_types.find_frequent_type_sets(read_logs(spark, data_dir))


def exception_onset_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exception onsets and recoveries for each transition between event types."""
    return event_types.count_onset_transitions(read_logs(spark, data_dir))


def user_type_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of user and event type on the exception rate."""
    return effects.fit_effects(read_logs(spark, data_dir))


def exception_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each odometer outage and its recovery timestamp."""
    return odometer.find_exception_streaks(read_logs(spark, data_dir))


def odometer_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positive readings that roll back or increase implausibly."""
    return odometer.detect_jumps(read_logs(spark, data_dir))


def odometer_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a replacement for each zero or negative reading."""
    return odometer.impute_readings(read_logs(spark, data_dir))


def daily_distance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's daily distance between the vehicle and app odometers."""
    return odometer.compute_daily_distances(read_logs(spark, data_dir))


def odometer_monotone_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing daily odometer curve for each user."""
    return odometer.fit_monotone_curves(read_logs(spark, data_dir))


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each device reported a fault."""
    return faults.build_fault_episodes(read_logs(spark, data_dir))


def unexplained_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's exceptions inside and outside reported fault episodes."""
    return faults.attribute_exceptions_to_faults(read_logs(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's daily and trailing active users from stored daily sketches."""
    path = new_folder_path(spark, "user-sketches")
    sketches.store_user_sketches(*_read_logs_and_users(spark, data_dir), path)
    return sketches.estimate_active_users(spark, path)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of log arrival delay."""
    return sketches.estimate_delay_quantiles(read_logs(spark, data_dir))


def approx_frequent_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative readings frequent enough to indicate error codes."""
    return sketches.find_frequent_negative_readings(read_logs(spark, data_dir))


def _read_logs_and_users(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_logs(spark, data_dir), ParquetSource(spark, data_dir).users()
