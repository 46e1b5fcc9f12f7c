"""Tests for word hashing, sparse products and batching helpers against Python references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from odowatch.llm.arrays import SparseRows, expand_ranges
from odowatch.llm.columns import attach
from odowatch.llm.tasks import map_batches, batch_slices, sum_arrays, make_text_udf
from odowatch.llm.words import TextBuffer, normalize_texts
from tests.llm.corpus import table, split_words
from tests.support import collect_sorted_rows, session_settings

property_test_settings = settings(deadline=None, database=None)


@property_test_settings
@given(st.lists(st.text(" \n\t\0aAbé好\u00a0😀", max_size=90), min_size=1, max_size=5))
def test_splits_words_and_hashes_their_full_content(texts):
    words = TextBuffer(texts).words()
    expected = [word for text in texts for word in split_words(text)]
    assert words.as_arrow().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(TextBuffer([" ".join(variants)]).words().hashes)) == 100


def test_terms_ignore_case_and_punctuation_and_split_ideographs():
    terms = normalize_texts(["“STRAßE”—ﬁne, x2", "", "你好ok"]).terms()
    assert terms.as_arrow().to_pylist() == ["strasse", "fine", "x2", "你", "好", "ok"]
    assert terms.counts.tolist() == [3, 0, 3]


@pytest.mark.parametrize("entries", [0, 5, 2000])
def test_sparse_matmul_matches_dense(entries):
    rng = np.random.default_rng(entries)
    rows = rng.integers(1, 19, entries)
    columns = rng.integers(0, 70, entries)
    dense = np.zeros((20, 70))
    np.add.at(dense, (rows, columns), 1)
    sparse = SparseRows.unpack(SparseRows.counting(rows, columns, 20, 70).pack())
    right = rng.random((70, 3))
    left = rng.random((20, 3))
    assert np.allclose(sparse @ right, dense @ right)
    assert np.allclose(sparse.transposed(70) @ left, dense.T @ left)


def test_sparse_matmul_handles_varying_row_lengths():
    rows, columns = np.tril_indices(300, -1)
    right = np.random.default_rng(0).random((300, 600))
    product = SparseRows.counting(rows, columns, 300, 300) @ right
    assert np.allclose(product, np.tri(300, k=-1) @ right)


def test_expands_overlapping_and_empty_ranges():
    range_indices, positions = expand_ranges(np.array([5, 9, 6]), np.array([3, 0, 2]))
    assert (range_indices.tolist(), positions.tolist()) == (
        [0, 0, 0, 2, 2],
        [5, 6, 7, 6, 7],
    )


def test_batch_slices_are_bounded_and_cover_all_rows():
    actual = list(batch_slices(np.array([3, 3, 50, 4, 6, 1]), 10))
    assert actual == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]


def test_sums_arrays_across_partitions(spark):
    texts = spark.range(1000, numPartitions=7).selectExpr("string(id % 3)")
    counts = sum_arrays(
        texts, lambda batch: np.bincount(batch.cast("int64"), minlength=3), 3, int
    )
    assert counts.tolist() == [334, 333, 333]


@pytest.mark.parametrize(
    "own_settings, limit",
    [({}, 4 * 2**20), ({"spark.sql.execution.arrow.maxBytesPerBatch": "512k"}, 2**20)],
)
def test_limits_arrow_batch_size_for_long_texts(spark, own_settings, limit):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "size": [batch.nbytes]})

    texts = spark.range(300, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x')"
    )
    with session_settings(spark, own_settings):
        counts, sizes = zip(
            *collect_sorted_rows(
                map_batches(texts, measure_batches, "rows long, size long")
            )
        )
    assert sum(counts) == 300
    assert max(sizes) < limit


def test_replaces_invalid_utf8(spark):
    # The bytes are intentionally invalid UTF-8.
    invalid_df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    identity_udf = make_text_udf(spark, lambda texts: {"seen": texts}, "seen string")
    assert collect_sorted_rows(invalid_df.select(identity_udf("text")["seen"])) == [
        ("a\ufffdb",)
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_lookup_above_size_threshold_is_not_broadcast(spark):
    df = table(spark, "key long", [(None,), (1,), (2,)])
    lookup_df = table(spark, "key long, value string", [(None, "none"), (1, "one")])
    joined_df = attach(df, F.col("key"), lookup_df, "name")
    assert collect_sorted_rows(joined_df) == [(None, "none"), (1, "one"), (2, None)]
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
