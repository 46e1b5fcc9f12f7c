"""Tests for source mixing: target sizes, sampling rate caps and copy counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from odowatch.llm.mixing import (
    explode_copies,
    named_weights,
    plan_mix,
    cyclic_weights,
    word_count,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


@pytest.mark.usefixtures("without_broadcasts")
def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    source_expr = "CASE WHEN id < 1000 THEN 'B' WHEN id < 5500 THEN 'a' WHEN id < 15500 THEN 'é' END"
    docs = spark.range(25_500).selectExpr("id AS doc_id", f"{source_expr} AS source")
    plan_df = plan_mix(
        docs, F.lit(2), cyclic_weights([5, 2, 1]), total_share=1.5, max_rate=2
    )
    targets = dict(collect_sorted_rows(plan_df.select("source", "target").distinct()))
    assert targets == pytest.approx({"B": 4000, "a": 18_000, "é": 14_500, None: 40_000})

    mixed_rows = collect_sorted_rows(
        explode_copies(plan_df).select("source", "doc_id", "copy")
    )
    sampled_sizes = {
        source: 2 * count
        for source, count in Counter(row[0] for row in mixed_rows).items()
    }
    assert sampled_sizes == pytest.approx(targets, rel=0.02)
    assert len(set(mixed_rows)) == len(mixed_rows) and {
        row[2] for row in mixed_rows
    } == {0, 1}


def test_sampling_is_deterministic_and_varies_by_seed(spark):
    docs = spark.range(500).selectExpr("id AS doc_id", "'s' AS source")

    def collect_copy_counts(df, seed):
        plan_df = plan_mix(
            df, F.lit(1), named_weights({"s": 1}), total_share=2.5, seed=seed
        )
        return collect_sorted_rows(plan_df.select("doc_id", "copies"))

    baseline = collect_copy_counts(docs, 1)
    assert (
        baseline
        == collect_copy_counts(docs.repartition(7), 1)
        != collect_copy_counts(docs, 2)
    )
    assert {count for _, count in baseline} == {2, 3}


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    word_counts = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", word_count()
    )
    assert collect_sorted_rows(word_counts) == [
        (n, len(split_words(text))) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]

    rows = [
        (1, None, None, "void"),
        (2, "a b", None, "unnamed"),
        (None, "a b"),
        *[(3, "a")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "target", "copies", "share", "weight", "size"
    )
    plan_df = plan_mix(
        docs, word_count(), named_weights({"void": 9, None: 1}), total_share=2
    )
    expected = [(None, 3), (1, 0), (2, 0), (3, 3), (3, 3)]
    assert collect_sorted_rows(plan_df.select("doc_id", "copies")) == expected
    assert preserves_conflicting_columns(
        explode_copies(plan_df), "share", "weight", "size"
    )
