"""Tests for shard assignment against an optimal dynamic programming solution."""

from collections import Counter
from functools import cache
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from odowatch.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SIZED_DOCUMENT_SCHEMA = "doc_id long, size long, family long"


def run_sharding(df, num_shards, **kwargs):
    return assign_shards(df, num_shards, F.col("size"), F.col("family"), **kwargs)


def min_shard_capacity(sizes, num_shards):
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def min_capacity(end, num_parts):
        if num_parts == 1:
            return prefix_sums[end]
        return min(
            max(
                min_capacity(split, num_parts - 1),
                prefix_sums[end] - prefix_sums[split],
            )
            for split in range(end + 1)
        )

    return min_capacity(len(sizes), num_shards)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("groups", "shards"), [(300, 7), (60, 24), (25, 24), (3, 5), (9, 1)]
)
def test_minimizes_largest_shard_size(spark, groups, shards):
    rng = Random(groups)
    sizes = [int(rng.paretovariate(1.2) * 10) for _ in range(groups)]
    docs = table(
        spark, SIZED_DOCUMENT_SCHEMA, [(n, size, n - 5) for n, size in enumerate(sizes)]
    )
    actual = collect_sorted_rows(
        run_sharding(docs, shards, probes=8).select("doc_id", "size", "shard", "slot")
    )
    shard_sizes, row_counts = Counter(), Counter()
    for _, size, shard, slot in actual:
        assert slot == row_counts[shard] and shard >= max(shard_sizes, default=0)
        shard_sizes[shard] += size
        row_counts[shard] += 1
    assert max(shard_sizes.values()) == min_shard_capacity(sizes, shards)
    assert sorted(shard_sizes) == list(range(min(groups, shards)))


@pytest.mark.usefixtures("as_if_large")
def test_keeps_skewed_group_in_one_shard_and_balances_other_shards(spark, tmp_path):
    group_key_expr = "if(id % 3 = 0, 4500, id) AS family"
    docs = spark.range(9000).selectExpr("id AS doc_id", "10 AS size", group_key_expr)
    sharded_df = run_sharding(docs, 11)
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()
    write_shards(sharded_df, f"{tmp_path}/shards")
    counts = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards").groupBy("shard").count()
    )
    assert counts == [(shard, 3000 if shard == 5 else 600) for shard in range(11)]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    docs = table(
        spark,
        SIZED_DOCUMENT_SCHEMA,
        [(None, None, None), (1, -5, 7), (1, -5, 7), (2, 0, None)],
    )
    conflicting_columns = ("row", "key", "place", "row_index", "_part", "origin")
    result = run_sharding(
        with_conflicting_columns(docs, "shard", *conflicting_columns), 2
    )
    expected = [(None, 0, 0), (1, 1, 0), (1, 1, 1), (2, 0, 1)]
    assert collect_sorted_rows(result.select("doc_id", "shard", "slot")) == expected
    assert preserves_conflicting_columns(result, *conflicting_columns)
