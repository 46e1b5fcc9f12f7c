"""Global row numbers and running totals without shuffling all rows to a single partition.

Values are computed within each partition, then offset by the total of the preceding partitions.
The input is checkpointed first so that retried tasks see the partitions the offsets were based on.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odowatch.functions.literals import array_literal
from odowatch.workspace import checkpoint

ROW_INDEX = "row_index"


def with_row_index(df: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based ``row_index`` that preserves any existing sort order."""
    indexed_df = _with_partition_position(df)
    (partition_counts,) = _aggregate_per_partition(indexed_df, F.count("*"))
    return indexed_df.withColumn(
        ROW_INDEX, _partition_offset(partition_counts) + F.col("_row")
    ).drop("_part", "_row")


def with_running_total(sorted_df: DataFrame, value_col: str) -> DataFrame:
    """Add ``row_index``, ``running_<value_col>`` and ``total_<value_col>`` for an integer column."""
    indexed_df = _with_partition_position(sorted_df)
    partition_counts, partition_sums = _aggregate_per_partition(
        indexed_df, F.count("*"), F.sum(value_col)
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return indexed_df.withColumns(
        {
            ROW_INDEX: _partition_offset(partition_counts) + F.col("_row"),
            f"running_{value_col}": _partition_offset(partition_sums)
            + F.sum(value_col).over(running_window),
            f"total_{value_col}": F.lit(sum(partition_sums)).cast("bigint"),
        }
    ).drop("_part", "_row")


def _with_partition_position(df: DataFrame) -> DataFrame:
    """Add each row's partition ID and position, and checkpoint to keep them stable.

    The position within the partition is the low 33 bits of ``monotonically_increasing_id``.
    """
    position = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return checkpoint(
        df.withColumns({"_part": F.spark_partition_id(), "_row": position})
    )


def _aggregate_per_partition(
    indexed_df: DataFrame, *aggregates: Column
) -> list[tuple[int, ...]]:
    """Collect each aggregate's per-partition values, ordered by partition ID."""
    by_partition = dict(indexed_df.groupBy("_part").agg(F.array(*aggregates)).collect())
    zeros = [0] * len(aggregates)
    return list(
        zip(
            *(
                by_partition.get(partition_id, zeros)
                for partition_id in range(max(by_partition, default=0) + 1)
            )
        )
    )


def _partition_offset(partition_totals: Sequence[int]) -> Column:
    """Return the sum of ``partition_totals`` over the partitions preceding each row's partition."""
    return array_literal(accumulate(partition_totals, initial=0), "bigint")[
        F.col("_part")
    ]
