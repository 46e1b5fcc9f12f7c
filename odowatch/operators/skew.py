"""Hot key detection, skew-aware joins and row replication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if its row count exceeds both this session setting and 1 / HOT_KEY_SHARE_DIVISOR of
# all rows, so there are always fewer than HOT_KEY_SHARE_DIVISOR hot keys.
HOT_KEY_ROWS_SETTING = "spark.odowatch.hotKeyRows"
HOT_KEY_ROWS = 50_000
HOT_KEY_SHARE_DIVISOR = 10_000


def find_hot_keys(df: DataFrame, key: str) -> dict[int, int]:
    """Return the row count of each non-null ``key`` value that exceeds the hot key threshold."""
    row_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS))
    )
    key_counts = df.filter(F.isnotnull(key)).groupBy(key).count()
    total_rows = key_counts.agg(F.sum("count")).scalar()
    is_hot = F.col("count") > F.greatest(
        F.lit(row_threshold), total_rows / HOT_KEY_SHARE_DIVISOR
    )
    return dict(key_counts.filter(is_hot).collect())


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per join key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits skewed partitions. Splitting requires that both sides come directly from a shuffle and
    that nothing downstream relies on the join's partitioning. A plain equi-join adjacent to an
    aggregation on the same keys violates this. Null-safe equality hashes differently, so this join
    gets its own shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], share_col: str
) -> DataFrame:
    """Left join a materialized ``lookup`` whose ``share_col`` is each key's fraction of all rows.

    AQE only splits partitions far above the median size, so it misses skew from many hot keys at
    once. This broadcasts the lookup rows for hot keys (always fewer than `HOT_KEY_SHARE_DIVISOR`)
    and shuffles only the remaining keys. Keys match as in `join_lookup`. ``df`` is computed twice.
    """
    hot_lookup = F.broadcast(
        lookup.filter(F.col(share_col) > 1 / HOT_KEY_SHARE_DIVISOR)
    )
    non_hot_df = join_lookup(df, hot_lookup, keys, "anti")
    return join_lookup(df, hot_lookup, keys, "inner").union(
        join_lookup(non_hot_df, lookup, keys)
    )


def repeat_rows(df: DataFrame, count_col: str, chunk_rows: int = 10_000) -> DataFrame:
    """Replicate each row ``count_col`` times, distributing large counts across tasks in chunks."""
    count = F.col(count_col)
    chunks = df.withColumn(
        "_done", F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk_rows)))
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunk_size = F.least(count - F.col("_done"), F.lit(chunk_rows))
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop(count_col, "_done", "_copy")
    )
