"""Exact ranks and quantiles within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odowatch.operators.numbering import with_running_total
from odowatch.operators.skew import find_hot_keys, join_lookup


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with ``lower_rows`` and ``group_rows`` counts.

    Rows are first aggregated to value counts. These are then sorted globally, which distributes a
    large group across multiple tasks.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("ties"))
    running_counts = with_running_total(value_counts.orderBy(*keys, value_col), "ties")
    preceding_count = F.col("running_ties") - F.col("ties")
    group_stats = running_counts.groupBy(*keys).agg(
        F.min(preceding_count).alias("group_start"), F.sum("ties").alias("group_rows")
    )
    return join_lookup(running_counts, group_stats, keys).select(
        *keys,
        value_col,
        (preceding_count - F.col("group_start")).alias("lower_rows"),
        "group_rows"
    )


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate for a group's linearly interpolated quantile over `rank_values` output."""
    position = probability * (F.col("group_rows") - 1)
    lower, upper = (
        F.max(F.when(F.col("lower_rows") <= rank, F.col(value_col)))
        for rank in (F.floor(position), F.ceil(position))
    )
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        (1 - weight) * lower + weight * upper
    )


def group_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's row count (``group_rows``) and exact ``median``.

    Spark's built-in median holds a group's values in memory, so hot keys use `rank_values` instead.
    """
    hot_keys = find_hot_keys(df, keys[0])
    is_hot = F.col(keys[0]).isin(*hot_keys)
    non_hot_groups = df.filter(~is_hot).groupBy(*keys)
    medians = non_hot_groups.agg(
        F.count("*").alias("group_rows"), F.median(value_col).alias("median")
    )
    if not hot_keys:
        return medians
    ranked_hot_groups = rank_values(df.filter(is_hot), keys, value_col).groupBy(
        *keys, "group_rows"
    )
    return medians.unionByName(
        ranked_hot_groups.agg(quantile(value_col, 0.5).alias("median"))
    )
