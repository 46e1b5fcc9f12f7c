"""Exceptions by carrier account. Logs are always pre-aggregated by user before the account join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odowatch.functions.clock import week_start
from odowatch.functions.counts import COUNT_COLUMNS, log_counts, sum_if, sum_columns
from odowatch.functions.periods import LOOKBACK_DAYS
from odowatch.operators.quantiles import quantile, rank_values
from odowatch.operators.skew import join_lookup
from odowatch.plans.logs import (
    count_per_user,
    count_per_user_day,
    filter_with_user_and_time,
    filter_with_user,
)
from odowatch.plans.profiles import get_account_memberships
from odowatch.workspace import checkpoint


def aggregate_by_account(
    logs: DataFrame, users: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return totals for all accounts, even without logs. Unmatched logs get a null account id."""
    account_names = accounts.select(
        F.col("id").alias("account_id"), F.col("name").alias("account_name")
    )
    memberships = get_account_memberships(users).join(
        account_names, "account_id", "semi"
    )
    totals = (
        count_per_user(logs)
        .join(memberships, "user_id", "left")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("active_users"),
            _count_affected_users(),
            *sum_columns(*COUNT_COLUMNS),
        )
    )
    return (
        account_names.join(totals, "account_id", "full")
        .fillna(0, totals.columns[1:])
        .withColumn("exception_rate", F.try_divide("exceptions", "logs"))
    )


def build_exception_cube(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube of totals by account, event type and week.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4 for account, 2 for event type and 1
    for week. Each user belongs to a single account, so pre-aggregating to one row per user and
    subtotal lets a plain count replace a distinct count.
    """
    user_col = "user_id"
    type_col = "event_type"
    week_col = "week_start"
    per_user = (
        filter_with_user_and_time(logs)
        .groupBy(user_col, type_col, week_start(F.col("log_date")).alias(week_col))
        .agg(*log_counts())
        .groupingSets(
            [
                [user_col, type_col, week_col],
                [user_col, type_col],
                [user_col, week_col],
                [user_col],
            ],
            user_col,
            type_col,
            week_col,
        )
        .agg(F.grouping_id().alias("level"), *sum_columns(*COUNT_COLUMNS))
    )
    subtotal_keys = ["level", type_col, week_col]
    total_level = (F.col("level") + 4 * F.grouping("account_id")).alias("total_level")
    return (
        per_user.join(get_account_memberships(users), user_col, "left")
        .groupingSets(
            [["account_id", *subtotal_keys], subtotal_keys],
            "account_id",
            *subtotal_keys,
        )
        .agg(total_level, *sum_columns(*COUNT_COLUMNS), _count_affected_users())
        .select(
            "total_level",
            "account_id",
            type_col,
            week_col,
            *COUNT_COLUMNS,
            "affected_users",
        )
    )


def get_top_users(logs: DataFrame, users: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each account's top users by exception count, with their most frequent exception type.

    Ties are broken by ascending user id and event type. Spark keeps only ``top_n`` rows per
    account in each task before the shuffle, which avoids a full sort of large accounts.
    """
    exception_type = F.when(F.col("is_exception"), F.col("event_type")).alias(
        "event_type"
    )
    most_frequent_type = F.min(F.struct(-F.col("exceptions"), "event_type"))[
        "event_type"
    ]
    per_user = (
        filter_with_user(logs)
        .groupBy("user_id", exception_type)
        .agg(*log_counts())
        .groupBy("user_id")
        .agg(*sum_columns("logs", "exceptions"), most_frequent_type.alias("main_type"))
        .filter(F.col("exceptions") > 0)
    )
    rank_window = Window.partitionBy("account_id").orderBy(
        F.desc("exceptions"), "user_id"
    )
    return (
        per_user.join(get_account_memberships(users, "email"), "user_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumn("place", F.col("place").cast("bigint"))
        .select(
            "account_id", "place", "user_id", "email", "logs", "exceptions", "main_type"
        )
    )


def aggregate_by_account_at_log_time(
    logs: DataFrame, users: DataFrame, user_extracts: DataFrame
) -> DataFrame:
    """Aggregate logs by the user's account in the latest snapshot on or before the log date.

    ``moved_logs`` counts logs whose user now has a different account. The as-of join unions
    snapshots and daily counts into one window partition per user, with at most two rows per day.
    """
    snapshots = user_extracts.select(
        F.col("id").alias("user_id"),
        F.col("extract_date").alias("log_date"),
        F.struct("account_id").alias("sighting"),
    ).distinct()
    as_of_window = Window.partitionBy("user_id").orderBy(
        "log_date", F.isnull("sighting")
    )
    daily_counts = (
        count_per_user_day(logs)
        .unionByName(snapshots, allowMissingColumns=True)
        .withColumn("then", F.last("sighting", ignorenulls=True).over(as_of_window))
        .filter(F.isnull("sighting"))
        .join(get_account_memberships(users), "user_id", "left")
    )
    account_changed = ~F.col("then.account_id").eqNullSafe(F.col("account_id"))
    return daily_counts.groupBy(F.col("then.account_id").alias("account_id")).agg(
        *sum_columns("logs", "exceptions"),
        sum_if(account_changed, F.col("logs")).alias("moved_logs"),
    )


def detect_exception_spikes(
    logs: DataFrame, users: DataFrame, factor: int = 3, min_exceptions: int = 5
) -> DataFrame:
    """Find account-days whose exception rate exceeds ``factor`` times the prior eight-day rate."""
    lookback_window = (
        Window.partitionBy("account_id")
        .orderBy(F.unix_date("log_date"))
        .rangeBetween(-LOOKBACK_DAYS, -1)
    )
    daily_counts = (
        count_per_user_day(logs)
        .join(get_account_memberships(users), "user_id")
        .groupBy("account_id", "log_date")
        .agg(*sum_columns("logs", "exceptions"))
        .withColumns(
            {
                f"prior_{c}": F.sum(c).over(lookback_window)
                for c in ("logs", "exceptions")
            }
        )
    )
    # Compare rates by cross-multiplying. Use decimals because the products can overflow 64 bits.
    scaled_rate = F.col("exceptions").cast("decimal(19,0)") * F.col("prior_logs")
    scaled_prior_rate = F.col("prior_exceptions").cast("decimal(19,0)") * F.col("logs")
    return daily_counts.filter(
        (F.col("exceptions") >= min_exceptions)
        & (scaled_rate > factor * scaled_prior_rate)
    )


def rank_among_peers(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Rank users by exception rate within their account and add the account's exact quantiles."""
    rate_col = "exception_rate"
    rates = checkpoint(
        count_per_user(logs)
        .join(get_account_memberships(users), "user_id")
        .select(
            "user_id",
            "account_id",
            (F.col("exceptions") / F.col("logs")).alias(rate_col),
        )
    )
    ranks = rank_values(rates, ["account_id"], rate_col)
    quantiles = ranks.groupBy("account_id").agg(
        quantile(rate_col, 0.5).alias("median_rate"),
        quantile(rate_col, 0.9).alias("p90_rate"),
    )
    ranks_with_quantiles = join_lookup(ranks, quantiles, ["account_id"])
    return join_lookup(rates, ranks_with_quantiles, ["account_id", rate_col]).select(
        *rates.columns,
        F.col("group_rows").alias("peers"),
        F.col("lower_rows").alias("lower_peers"),
        "median_rate",
        "p90_rate",
    )


def _count_affected_users() -> Column:
    """Count users with at least one exception. Assumes one row per user in each group."""
    return F.count_if(F.col("exceptions") > 0).alias("affected_users")
