"""Report audits: rule sensitivity, duplicate logs, late-arriving logs and sampling for review."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odowatch.functions.counts import log_counts, sum_if, sum_columns
from odowatch.functions.flags import STANDARD_RULE, ExceptionRule, is_missing
from odowatch.functions.periods import Period
from odowatch.plans.logs import filter_with_user_and_time, filter_with_user
from odowatch.plans.profiles import get_account_memberships
from odowatch.sources.schemas import LOG_COLUMNS, SUCCESSFUL_OUTCOME
from odowatch.sources.stored import collect_distinct_dates


def compare_rule_variants(logs: DataFrame) -> DataFrame:
    """Count each user's exceptions under two broader rules.

    The fallback rule checks the app's odometer when the physical reading is missing, regardless of
    event type. The any-type rule excludes no event types.
    """
    fallback_km = F.when(is_missing(), F.col("odometer_km"))
    any_type_rule = ExceptionRule(excluded_types=())
    return (
        filter_with_user(logs)
        .groupBy("user_id")
        .agg(
            *log_counts(),
            F.count_if(F.col("is_exception") | (fallback_km <= 0)).alias(
                "fallback_exceptions"
            ),
            F.count_if(F.col("is_under_zero") | (fallback_km < 0)).alias(
                "fallback_under_zero"
            ),
            F.count_if(any_type_rule.is_exception()).alias("any_type_exceptions"),
        )
    )


def compute_duplicate_impact(
    raw_logs: DataFrame, rule: ExceptionRule = STANDARD_RULE
) -> DataFrame:
    """Return counts before and after deduplication for each user with duplicate logs.

    Takes raw logs because a null event type and its placeholder must not count as duplicates.
    """
    distinct_logs = (
        filter_with_user(raw_logs)
        .groupBy(*LOG_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    return (
        distinct_logs.groupBy("user_id")
        .agg(
            F.sum("copies").alias("logs"),
            F.count("*").alias("distinct_logs"),
            sum_if(rule.is_exception(), F.col("copies")).alias("exceptions"),
            F.count_if(rule.is_exception()).alias("distinct_exceptions"),
            F.max("copies").alias("most_copies"),
        )
        .filter(F.col("most_copies") > 1)
    )


def get_reported_periods(runs: DataFrame) -> list[Period]:
    """Return the periods covered by successful daily reports. Only these can be restated."""
    run_dates = collect_distinct_dates(
        runs.filter(F.col("outcome") == SUCCESSFUL_OUTCOME), "run_date"
    )
    return Period.runs_of(
        Period.previous_day(day).first_day for day in run_dates if day > date.min
    )


def find_restatements(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Find daily counts changed by logs that arrived after the first successful run started."""
    cutoff_per_day = (
        runs.filter(F.col("outcome") == SUCCESSFUL_OUTCOME)
        .groupBy("run_date")
        .agg(F.min("started_at").alias("cutoff"))
    )
    is_on_time = F.col("received_at") <= F.col("cutoff")
    return (
        filter_with_user_and_time(logs)
        .withColumn("run_date", F.date_add("log_date", 1))
        .join(F.broadcast(cutoff_per_day), "run_date")
        .groupBy("run_date", "user_id")
        .agg(
            F.count_if(is_on_time).alias("reported_logs"),
            F.count_if(is_on_time & F.col("is_exception")).alias("reported_exceptions"),
            *log_counts(),
        )
        .filter(F.col("logs") > F.col("reported_logs"))
        .drop("under_zero")
    )


def sample_exceptions(
    logs: DataFrame, users: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` exceptions per account, weighted to the account total.

    Each row gets an exponential sort key from a hash of its values, and the smallest keys are
    selected. A given seed therefore yields the same sample regardless of partitioning or task
    retries.
    """
    log_cols = ("user_id", "event_type", "create_date", "physical_odometer_km")
    memberships = get_account_memberships(users)
    per_log = filter_with_user(logs).filter("is_exception").groupBy(*log_cols)
    exceptions = per_log.agg(F.count("*").alias("copies"))
    sort_keys = _exponential_order_statistics(
        F.xxhash64(F.lit(seed), *log_cols), F.col("copies"), sample_size
    )
    sample_window = Window.partitionBy("account_id").orderBy("wait", *log_cols)
    sampled = (
        exceptions.join(memberships, "user_id")
        .withColumn("wait", F.explode_outer(sort_keys))
        .withColumn("sample_no", F.row_number().over(sample_window))
        .filter(F.col("sample_no") <= sample_size)
    )
    population_size = F.sum("copies")
    weights = (
        exceptions.groupBy("user_id")
        .agg(*sum_columns("copies"))
        .join(memberships, "user_id")
        .groupBy("account_id")
        .agg(
            (population_size / F.least(population_size, F.lit(sample_size))).alias(
                "weight"
            )
        )
    )
    return sampled.join(weights, "account_id").select(
        "account_id", F.col("sample_no").cast("bigint"), *log_cols, "weight"
    )


def _exponential_order_statistics(
    row_hash: Column, num_draws: Column, limit: int
) -> Column:
    """Return the ``limit`` smallest of ``num_draws`` independent exponential draws, ascending.

    Spacings between exponential order statistics are also exponential, with a rate equal to the
    number of remaining draws. Duplicates of a log therefore get independent draws, at a cost
    bounded by ``limit`` rather than by the number of duplicates.
    """

    def spacing(rank: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(row_hash, rank), 11) + 1) / float(
            2**53
        )
        return -F.log(uniform) / (num_draws - rank + 1)

    def order_statistic(rank: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), rank), F.lit(0.0), lambda acc, i: acc + spacing(i)
        )

    return F.transform(
        F.sequence(F.lit(1), F.least(num_draws, F.lit(limit))), order_statistic
    )
