"""The typed exception report: one row per user and exception type, with per-user totals.

Logs are scanned once and pre-aggregated to counts before any shuffle or join. The counts are
additive, so the same transformations work for a single period, a range of run dates and a stream.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odowatch.functions.counts import COUNT_COLUMNS, sum_if, sum_columns
from odowatch.functions.periods import PERIOD_DAYS, Period
from odowatch.operators.skew import join_lookup
from odowatch.plans.logs import (
    count_per_user,
    filter_with_user_and_time,
    filter_with_user,
)
from odowatch.plans.profiles import CONTACT_COLUMNS, with_contacts

METRIC_COLUMNS = (*COUNT_COLUMNS, "event_type", "type_count")


def count_by_exception_type(logs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count logs per key and exception type. Non-exception logs are grouped under a null type.

    A group's log count is ``under_zero + other_logs``. Totals and per-type counts each need both
    columns, which lets Spark reuse a single scan and shuffle for them.
    """
    exception_type = F.when(F.col("is_exception"), F.col("event_type")).alias(
        "event_type"
    )
    return logs.groupBy(*keys, exception_type).agg(
        F.count_if("is_under_zero").alias("under_zero"),
        F.count_if(~F.col("is_under_zero")).alias("other_logs"),
    )


def merge_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum partial counts by ``keys`` and exception type."""
    return counts.groupBy(*keys, "event_type").agg(
        *sum_columns("under_zero", "other_logs")
    )


def compute_metrics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute metrics per key and exception type. Keys without exceptions get one null-type row."""
    log_count = F.col("under_zero") + F.col("other_logs")
    is_exception = F.isnotnull("event_type")
    totals = counts.groupBy(*keys).agg(
        F.sum(log_count).alias("logs"),
        sum_if(is_exception, log_count).alias("exceptions"),
        F.sum("under_zero").alias("under_zero"),
    )
    type_counts = counts.select(
        *keys, "event_type", F.when(is_exception, log_count).alias("type_count")
    )
    return (
        join_lookup(type_counts, totals, keys)
        .filter(is_exception | (F.col("exceptions") == 0))
        .select(*keys, *METRIC_COLUMNS)
    )


def build_exception_report(logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the exception report from the given logs, typically covering a single period."""
    return _build_report(
        count_by_exception_type(filter_with_user(logs), ["user_id"]),
        ["user_id"],
        profiles,
    )


def build_report_from_counts(counts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the report from ``counts`` aggregated by user, event type and any other dimensions."""
    partial_counts = counts.selectExpr(
        "user_id",
        "stack(2, event_type, under_zero, exceptions - under_zero, NULL, 0L, logs - exceptions)"
        " AS (event_type, under_zero, other_logs)",
    ).filter("under_zero + other_logs > 0")
    return _build_report(
        merge_counts(partial_counts, ["user_id"]), ["user_id"], profiles
    )


def build_trailing_reports(
    logs: DataFrame, profiles: DataFrame, run_dates: Period
) -> DataFrame:
    """Build the trailing report for every date in ``run_dates``.

    A day's counts are added when it enters the trailing window and subtracted when it leaves. Each
    running sum is forward-filled until the next delta, which avoids re-aggregating a day for every
    run date that covers it.
    """
    deltas = count_by_exception_type(
        filter_with_user_and_time(logs), ["log_date", "user_id"]
    ).selectExpr(
        "user_id",
        "event_type",
        f"stack(2, log_date, under_zero, other_logs, log_date + {PERIOD_DAYS}, -under_zero,"
        " -other_logs) AS (since, under_zero, other_logs)",
    )
    window = Window.partitionBy("user_id", "event_type").orderBy("since")
    running_sums = {
        name: F.sum(name).over(window) for name in ("under_zero", "other_logs")
    }
    days_to_next_delta = F.date_diff(F.lead("since").over(window), "since")
    counts_by_run_date = (
        deltas.withColumns({**running_sums, "days": days_to_next_delta})
        .filter("days > 0 AND under_zero + other_logs > 0")
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .withColumn("run_date", F.date_add("since", "days_later"))
        .filter(run_dates.covers_day("run_date"))
    )
    return _build_report(counts_by_run_date, ["run_date", "user_id"], profiles)


def build_daily_reports(logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the daily report for each log date, using the following day as its run date."""
    keys = ["run_date", "user_id"]
    logs_with_run_date = filter_with_user_and_time(logs).withColumn(
        "run_date", F.date_add("log_date", 1)
    )
    return _build_report(
        count_by_exception_type(logs_with_run_date, keys), keys, profiles
    )


def exception_details(logs: DataFrame) -> DataFrame:
    """Return each exception log joined with its user's totals.

    Users without exceptions get one row with null detail columns.
    """
    totals = count_per_user(logs)
    detail_cols = ("event_type", "create_date", "physical_odometer_km")
    exceptions = (
        filter_with_user(logs).filter("is_exception").select("user_id", *detail_cols)
    )
    return (
        join_lookup(exceptions, totals, ["user_id"])
        .select(*totals.columns, *detail_cols)
        .unionByName(totals.filter(F.col("exceptions") == 0), allowMissingColumns=True)
    )


def _build_report(
    counts: DataFrame, keys: Sequence[str], profiles: DataFrame
) -> DataFrame:
    report = with_contacts(compute_metrics(counts, keys), profiles)
    return report.select(*keys, *CONTACT_COLUMNS, *METRIC_COLUMNS)
