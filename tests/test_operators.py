"""Tests comparing the DataFrame operators with brute-force reference results."""

import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from odowatch.operators.components import connected_components
from odowatch.operators.numbering import with_row_index, with_running_total
from odowatch.operators.quantiles import group_medians, quantile, rank_values
from odowatch.operators.skew import (
    find_hot_keys,
    join_skewed_lookup,
    join_lookup,
    repeat_rows,
)
from odowatch.operators.timeline import assign_slices, with_neighbours
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_row_index_has_no_gaps_across_empty_partitions(spark):
    df = spark.range(1000, numPartitions=10).filter(
        "id BETWEEN 150 AND 249 OR id >= 700"
    )
    ids = [*range(150, 250), *range(700, 1000)]
    assert collect_sorted_rows(with_row_index(df)) == [
        (value, n) for n, value in enumerate(ids)
    ]


def test_running_total_follows_sort_order(spark):
    df = spark.range(500).withColumn("amount", F.col("id") % 7).orderBy(F.desc("id"))
    amounts = [value % 7 for value in reversed(range(500))]
    totals = with_running_total(df, "amount")
    actual = collect_sorted_rows(
        totals.select("row_index", "running_amount", "total_amount")
    )
    assert actual == [
        (n, total, sum(amounts)) for n, total in enumerate(accumulate(amounts))
    ]


def test_find_hot_keys_returns_only_frequent_non_null_keys(spark):
    key = (
        F.when(F.col("id") < 100, -1).when(F.col("id") >= 200, F.col("id")).alias("key")
    )
    assert find_hot_keys(spark.range(300).select(key), "key") == {-1: 100}


def test_join_lookup_matches_null_keys(spark):
    df = spark.createDataFrame([(None,), (1,), (0,)], "key bigint")
    lookup = spark.createDataFrame(
        [(None, "none"), (1, "one")], "key bigint, name string"
    )
    assert collect_sorted_rows(join_lookup(df, lookup, ["key"])) == [
        (None, "none"),
        (0, None),
        (1, "one"),
    ]


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    df = spark.createDataFrame(
        [("few", 1), ("even", 20), ("many", 1003)], ["name", "n"]
    )
    repeated = repeat_rows(df, "n", chunk_rows=10).withColumn(
        "task", F.spark_partition_id()
    )
    actual = collect_sorted_rows(repeated)
    assert Counter(name for name, _ in actual) == {"few": 1, "even": 20, "many": 1003}
    assert len({partition_id for name, partition_id in actual if name == "many"}) > 1


def test_with_neighbours_spans_hot_key_slices(spark):
    rng = Random(5)
    rows = [
        (
            key,
            datetime(2024, 1, 1) + timedelta(hours=hour),
            rng.choice([hour, *[None] * 9]),
        )
        for key, size in ((1, 300), (2, 30), (3, 100))
        for hour in sorted(rng.sample(range(2000), size))
    ]
    expected = []
    for key, current_ts, _ in rows:
        non_null = [
            (ts, value)
            for other_key, ts, value in rows
            if other_key == key and value is not None
        ]
        earlier = [None, *(value for ts, value in non_null if ts < current_ts)]
        later = [*(value for ts, value in non_null if ts > current_ts), None]
        expected.append((key, current_ts, earlier[-1], later[0]))
    df = spark.createDataFrame(rows, "key bigint, moment timestamp_ntz, value bigint")
    actual = with_neighbours(df, ["key"], ["moment"], ["value"])
    assert (
        collect_sorted_rows(
            actual.select("key", "moment", "previous_value", "next_value")
        )
        == expected
    )


def test_with_neighbours_aggregates_hot_key_duplicates(spark):
    df = spark.range(1000).selectExpr(
        "1L AS key", "TIMESTAMP_NTZ '2024-01-01' AS moment"
    )
    actual = with_neighbours(df, ["key"], ["moment"], ["moment"])
    assert collect_sorted_rows(
        actual.select("copies", "previous_moment", "next_moment")
    ) == [(1000, None, None)]


def test_hot_key_with_identical_timestamps_is_sliced_evenly(spark):
    df = spark.range(9000).selectExpr(
        "1L AS key", "TIMESTAMP_NTZ '2024-01-01' AS moment", "id"
    )
    sizes = collect_sorted_rows(
        assign_slices(df, ["key"], ["moment", "id"]).groupBy("_slice").count()
    )
    assert len(sizes) == 3 and all(size < 4500 for _, size in sizes)
    actual = with_neighbours(df, ["key"], ["moment", "id"], ["id"])
    ids = [None, *range(9000), None]
    assert collect_sorted_rows(actual.select("id", "previous_id", "next_id")) == list(
        zip(ids[1:], ids, ids[2:])
    )


def test_quantiles_are_exact(spark):
    rng = Random(7)
    groups = {
        key: [rng.randrange(30) / 4 for _ in range(key)]
        for key in (1, 2, 3, 10, 41, 400)
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(pairs, "key bigint, value double")

    p90_by_key = (
        rank_values(df, ["key"], "value").groupBy("key").agg(quantile("value", 0.9))
    )
    expected = {key: np.quantile(values, 0.9) for key, values in groups.items()}
    assert dict(collect_sorted_rows(p90_by_key)) == pytest.approx(expected)
    medians = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert collect_sorted_rows(group_medians(df, ["key"], "value")) == medians


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = range(700)
    star = range(1000, 1400)
    ring = [-5, -6, -7, 2**63 - 1]
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        *pairwise([*ring, ring[0]]),
    ]
    df = spark.createDataFrame([*edges, (9000, 9000)], "node bigint, peer bigint")
    members = defaultdict(list)
    for node, component in collect_sorted_rows(connected_components(df)):
        members[component].append(node)
    assert sorted(members.values()) == [sorted(ring), list(chain), list(star)]


@pytest.mark.parametrize("null_share", [0.4, 1e-6])
def test_skew_join_returns_each_row_exactly_once(spark, null_share):
    df = spark.createDataFrame([(None,), (1,), (1,), (2,), (2,), (3,)], "key long")
    shares = [(None, null_share), (1, 0.5), (2, 1e-6)]
    lookup = spark.createDataFrame(shares, "key long, share double")
    expected = [(None, null_share), (1, 0.5), (1, 0.5), (2, 1e-6), (2, 1e-6), (3, None)]
    assert (
        collect_sorted_rows(join_skewed_lookup(df, lookup, ["key"], "share"))
        == expected
    )
