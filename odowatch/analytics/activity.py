"""Active and affected user metrics over time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odowatch.functions.clock import week_start
from odowatch.functions.counts import sum_if
from odowatch.functions.periods import LOOKBACK_DAYS, Period
from odowatch.operators.numbering import ROW_INDEX, with_running_total
from odowatch.plans.logs import (
    count_per_user_day,
    filter_with_user_and_time,
    filter_with_user,
)


def compute_user_trend(logs: DataFrame) -> DataFrame:
    """Compute exact daily and trailing counts of active and affected users for each day with logs.

    Each active user-day is forward-filled until the user's next active day or the end of the
    lookback period. This counts each user once per day without holding sets of users in memory.
    """
    user_window = Window.partitionBy("user_id").orderBy("active_on")
    is_affected = F.col("exceptions") > 0
    last_day = F.least(
        F.date_add("active_on", LOOKBACK_DAYS),
        F.date_sub(F.lead("active_on").over(user_window), 1),
    )
    filled_days = (
        count_per_user_day(logs)
        .withColumnRenamed("log_date", "active_on")
        .withColumns(
            {
                "last_day": last_day,
                "affected_on": F.max(F.when(is_affected, F.col("active_on"))).over(
                    user_window
                ),
            }
        )
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.date_diff("last_day", "active_on")))
        )
        .withColumn("log_date", F.date_add("active_on", "age"))
    )
    is_active_day = F.col("age") == 0
    was_affected = F.date_diff("log_date", "affected_on") <= LOOKBACK_DAYS
    return (
        filled_days.groupBy("log_date")
        .agg(
            sum_if(is_active_day, F.col("logs")).alias("logs"),
            sum_if(is_active_day, F.col("exceptions")).alias("exceptions"),
            F.count_if(is_active_day).alias("active_users"),
            F.count_if(is_active_day & is_affected).alias("affected_users"),
            F.count("*").alias("trailing_active_users"),
            F.count_if(was_affected).alias("trailing_affected_users"),
        )
        .filter(F.col("active_users") > 0)
    )


def compare_periods(logs: DataFrame, period: Period) -> DataFrame:
    """Compare each user's counts in ``period`` with the previous period and classify the trend."""
    in_current = period.covers_log()
    in_previous = period.preceding().covers_log()
    counts = (
        filter_with_user(logs)
        .filter(in_current | in_previous)
        .groupBy("user_id")
        .agg(
            F.count_if(in_current).alias("logs"),
            F.count_if(in_current & F.col("is_exception")).alias("exceptions"),
            F.count_if(in_previous).alias("previous_logs"),
            F.count_if(in_previous & F.col("is_exception")).alias(
                "previous_exceptions"
            ),
        )
    )
    has_exceptions = F.col("exceptions") > 0
    had_exceptions = F.col("previous_exceptions") > 0
    trend = (
        F.when(F.col("logs") == 0, "inactive")
        .when(has_exceptions & had_exceptions, "persistent")
        .when(has_exceptions, "new")
        .when(had_exceptions, "resolved")
        .otherwise("clean")
    )
    return counts.withColumn("trend", trend)


def compute_exception_concentration(logs: DataFrame) -> DataFrame:
    """Rank affected users by descending exception count, with the cumulative share of the total."""
    exceptions = filter_with_user(logs).filter("is_exception")
    per_user = exceptions.groupBy("user_id").agg(F.count("*").alias("exceptions"))
    ranked = with_running_total(
        per_user.orderBy(F.desc("exceptions"), "user_id"), "exceptions"
    )
    return ranked.select(
        "user_id",
        (F.col(ROW_INDEX) + 1).alias("place"),
        "exceptions",
        "running_exceptions",
        (F.col("running_exceptions") / F.col("total_exceptions")).alias(
            "running_share"
        ),
    )


def find_inactive_users(logs: DataFrame, users: DataFrame, run_date: date) -> DataFrame:
    """Return registered users with no logs in the trailing period and their last prior log time."""
    period = Period.trailing(run_date)
    last_logs = (
        filter_with_user(logs)
        .filter(F.col("create_date") < period.end())
        .groupBy("user_id")
        .agg(F.max("create_date").alias("last_log_at"))
    )
    idle_days = F.date_diff(F.lit(run_date), F.col("last_log_at").cast("date")).cast(
        "bigint"
    )
    return (
        users.select(F.col("id").alias("user_id"), "email", "account_id")
        .join(last_logs, "user_id", "left")
        .filter(F.isnull("last_log_at") | (F.col("last_log_at") < period.start()))
        .withColumn("idle_days", idle_days)
    )


def compute_cohort_retention(logs: DataFrame) -> DataFrame:
    """Count weekly active users per cohort, keyed by first week and whether it had an exception."""
    user_window = Window.partitionBy("user_id").orderBy("week")
    cohort_keys = ("cohort_week", "began_with_exception")
    user_weeks = (
        filter_with_user_and_time(logs)
        .groupBy("user_id", week_start(F.col("log_date")).alias("week"))
        .agg(F.bool_or("is_exception").alias("had_exception"))
        .select(
            F.first("week").over(user_window).alias("cohort_week"),
            F.first("had_exception").over(user_window).alias("began_with_exception"),
            "week",
        )
    )
    week_no = (F.date_diff("week", "cohort_week") / 7).cast("bigint").alias("week_no")
    weekly_counts = user_weeks.groupBy(*cohort_keys, week_no).agg(
        F.count("*").alias("active_users")
    )
    cohort_users = F.first("active_users").over(
        Window.partitionBy(*cohort_keys).orderBy("week_no")
    )
    return weekly_counts.select(
        *cohort_keys, "week_no", cohort_users.alias("cohort_users"), "active_users"
    )
