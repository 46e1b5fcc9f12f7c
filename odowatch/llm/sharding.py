"""Partition ordered groups of rows into shards, minimising the size of the largest shard.

A binary search finds the smallest capacity that passes a greedy feasibility check. This only needs
cumulative group sizes near the split points, so the search starts from a few known totals and
relaxes the problem to allow splits anywhere between them. It then fetches more totals from Spark
around the chosen splits, until every split falls on a group boundary. The relaxation can only lower
the capacity, so a solution that does not rely on it is optimal.

Rows and groups are processed using only DataFrame functions.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odowatch.functions.literals import array_literal
from odowatch.llm.columns import unique_column_name, with_struct_fields
from odowatch.operators.numbering import ROW_INDEX, with_row_index, with_running_total
from odowatch.workspace import scratch_tables

# Approximate number of running totals fetched around each split point per iteration.
PROBES = 1024


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column,
    group_key: Column,
    probes: int = PROBES,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    ``group_key`` is an integer sort key, such as an id or a text hash. Rows with the same key stay
    together, ordered by ``doc_id``; a null key is treated as the smallest value. A group that
    exceeds the capacity gets its own shard, so one huge group does not skew the other shards. A
    shard is empty only if there are fewer groups than shards. A ``size`` that is null or below 1
    is treated as 1. Duplicate rows each get their own slot.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key = F.coalesce(group_key.cast("long"), F.lit(-(2**63))).alias("key")
    groups = docs.groupBy(key).agg(
        F.sum(F.greatest(size.cast("long"), F.lit(1))).alias("size")
    )
    totals = with_running_total(groups.orderBy("key"), "size")
    boundary_keys = _find_shard_boundaries(totals, n_shards, probes)

    rows = docs.select(
        F.struct("*").alias("row"), key, F.spark_partition_id().alias("origin")
    )
    indexed = with_row_index(rows.orderBy("key", "row.doc_id", "origin"))
    indexed = indexed.withColumn(
        "shard", F.expr(_build_binary_search_sql(boundary_keys))
    )
    start_by_shard = dict(indexed.groupBy("shard").agg(F.min(ROW_INDEX)).collect())
    starts = array_literal(
        (start_by_shard.get(shard, 0) for shard in range(n_shards)), "bigint"
    )
    assignment_col = unique_column_name(docs, "place")
    slot = (F.col(ROW_INDEX) - starts[F.col("shard")]).alias("slot")
    unpacked = indexed.select("row.*", F.struct("shard", slot).alias(assignment_col))
    return with_struct_fields(unpacked, F.col(assignment_col)).drop(assignment_col)


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned into ``shard=N`` folders."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)


class _BoundaryStats:
    """Known group boundaries, with the count (rank) and total size (offset) of preceding groups."""

    def __init__(self, boundaries: Iterable[tuple[int, int]]):
        self.ranks, self.offsets = zip(*sorted(boundaries))

    def cuts(self, capacity: int, n_shards: int) -> list[int]:
        """Return greedy shard end offsets, assuming multi-group intervals can be split anywhere."""
        splits, start = [], 0
        for _ in range(n_shards):
            end = min(start + capacity, self.offsets[-1])
            index = bisect_right(self.offsets, end) - 1
            if (
                end > self.offsets[index]
                and self.ranks[index + 1] == self.ranks[index] + 1
            ):
                end = self.offsets[index if self.offsets[index] > start else index + 1]
            splits.append(start := end)
        return splits

    def tightest_cuts(self, n_shards: int) -> list[int]:
        """Return the `cuts` for the smallest capacity that covers all groups."""
        low, high = 1, self.offsets[-1]
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, n_shards)[-1] == self.offsets[-1]:
                high = middle
            else:
                low = middle + 1
        return self.cuts(low, n_shards)

    def ranks_near(self, split: int, count: int) -> range:
        """Return about ``count`` evenly spaced group ranks in the interval containing ``split``.

        The range extends beyond the interval if it has too few groups.
        """
        index = bisect_right(self.offsets, split) - 1
        first = self.ranks[index]
        last = self.ranks[index + 1]
        margin = max(0, count - (last - first)) // 2
        return range(first - margin, last + margin, max(1, (last - first) // count))


def _find_shard_boundaries(totals: DataFrame, n_shards: int, probes: int) -> list[int]:
    """Return the first group key of each shard after shard 0."""
    spark = totals.sparkSession
    with scratch_tables(spark) as materialize:
        groups = materialize(
            totals.select(F.col(ROW_INDEX).alias("rank"), "size", "running_size", "key")
        )

        def select_groups(ranks: Iterable[int]) -> DataFrame:
            ranks_df = spark.range(1).select(
                F.explode(array_literal(ranks, "bigint")).alias("rank")
            )
            return groups.join(F.broadcast(ranks_df), "rank", "left_semi")

        n_groups, total_size = groups.agg(F.count("*"), F.sum("size")).first()
        if n_groups == 0:
            return []
        rank_by_offset = {0: 0, total_size: n_groups}
        # Only the largest groups can exceed the capacity, and the search needs all of them.
        probed_groups = groups.orderBy(F.desc("size"), "rank").limit(n_shards)
        while True:
            for rank, size, end, _ in probed_groups.collect():
                rank_by_offset |= {end - size: rank, end: rank + 1}
            boundaries = _BoundaryStats(
                (rank, offset) for offset, rank in rank_by_offset.items()
            )
            splits = boundaries.tightest_cuts(n_shards)[:-1]
            if not (
                unresolved := [split for split in splits if split not in rank_by_offset]
            ):
                break
            probed_groups = select_groups(
                {
                    rank
                    for split in unresolved
                    for rank in boundaries.ranks_near(split, probes)
                }
            )
        # Reserve a group for each later shard. Only single groups move, so no shard gets too large.
        surplus = max(0, n_groups - n_shards)
        start_ranks = [
            min(rank_by_offset[split], surplus + shard)
            for shard, split in enumerate(splits, start=1)
        ]
        return sorted(group.key for group in select_groups(start_ranks).collect())


def _build_binary_search_sql(boundary_keys: Sequence[int], first_shard: int = 0) -> str:
    """Build a SQL expression that maps ``key`` to its shard by binary search."""
    if not boundary_keys:
        return str(first_shard)
    middle = len(boundary_keys) // 2
    left_sql = _build_binary_search_sql(boundary_keys[:middle], first_shard)
    right_sql = _build_binary_search_sql(
        boundary_keys[middle + 1 :], first_shard + middle + 1
    )
    return f"IF(key < {boundary_keys[middle]}, {left_sql}, {right_sql})"
