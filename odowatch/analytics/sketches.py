"""Approximate aggregations using fixed-size sketches, to avoid shuffling the full log table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from odowatch.functions.clock import seconds_between
from odowatch.functions.periods import trailing_run_dates
from odowatch.plans.logs import filter_with_user_and_time
from odowatch.plans.profiles import get_account_memberships
from odowatch.sources.stored import read_parquet_or_empty, overwrite_partitions

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, with a standard error under 1%.
USER_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Number of items tracked by the top-k sketch. Count error is under 0.1% of all rows.
MAX_TRACKED_READINGS = 4_000

_USER_SKETCH_SCHEMA = "account_id bigint, log_date date, sketch binary"


def store_user_sketches(logs: DataFrame, users: DataFrame, path: str) -> None:
    """Write daily active-user HLL sketches per account, overwriting the dates in ``logs``."""
    sketches = (
        filter_with_user_and_time(logs)
        .select("user_id", "log_date")
        .distinct()
        .join(get_account_memberships(users), "user_id")
        .groupBy("account_id", "log_date")
        .agg(F.hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("sketch"))
    )
    overwrite_partitions(sketches, path, ["log_date"])


def estimate_active_users(spark: SparkSession, path: str) -> DataFrame:
    """Estimate daily and trailing active users per account and log date from stored sketches."""
    sketches = read_parquet_or_empty(
        spark, path, StructType.fromDDL(_USER_SKETCH_SCHEMA)
    )
    exploded_sketches = sketches.select(
        "account_id",
        "sketch",
        F.posexplode(trailing_run_dates(F.col("log_date"))).alias("age", "log_date"),
    )
    daily = F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch")))
    trailing = F.greatest(daily, F.hll_sketch_estimate(F.hll_union_agg("sketch")))
    return (
        exploded_sketches.groupBy("account_id", "log_date")
        .agg(daily.alias("daily_users"), trailing.alias("trailing_users"))
        .filter(F.isnotnull("daily_users"))
    )


def estimate_delay_quantiles(logs: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay in seconds for each log date."""
    percentiles = (50, 90, 99)
    delay = seconds_between(F.col("create_date"), F.col("received_at"))
    quantiles = F.percentile_approx(
        delay, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        logs.filter(F.isnotnull("create_date"))
        .groupBy("log_date")
        .agg(
            F.count("*").alias("logs"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
        )
    )


def find_frequent_negative_readings(
    logs: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Find readings that account for roughly ``min_share`` or more of the negative exceptions.

    The default returns every value with a share of at least 1% and none with a share under 0.5%.
    """
    k = int(2 / min_share)
    top_k = F.expr(
        f"approx_top_k(physical_odometer_km, {k}, {max(k, MAX_TRACKED_READINGS)})"
    )
    return (
        logs.filter("is_under_zero")
        .agg(top_k.alias("top"), F.count("*").alias("total"))
        .select("total", F.inline("top").alias("reading_km", "estimated_logs"))
        .filter(F.col("estimated_logs") >= min_share * F.col("total"))
        .drop("total")
    )
