"""Tests for the built-in corpus queries and the pipeline, on realistic and empty tables."""

import os
import re
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from odowatch.llm import queries, sql
from odowatch.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_tables_equal, collect_sorted_rows

QUERIES = [
    corpus_pipeline.run,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.page_texts,
    queries.quality_scores,
    queries.document_languages,
    queries.fertility_verdicts,
    queries.source_mix,
    queries.url_verdicts,
    queries.token_file_index,
    queries.document_shards,
]


def run_all_queries(spark, data_dir):
    """Run the queries concurrently, since a single query leaves cores idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in QUERIES
        }
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def result(spark, small_dir):
    return run_all_queries(spark, small_dir)


@pytest.fixture(scope="module")
def tables(small_dir):
    names = ("documents", "pages", "labels", "benchmark")
    return {name: pq.read_table(f"{small_dir}/{name}.parquet") for name in names}


def column_by_key(arrow_table, column_name):
    """Return a dict of the named column's values, keyed by the first column."""
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))


def find_contaminated_doc_ids(tables):
    items = [item.lower() for item in tables["benchmark"]["text"].to_pylist()]
    texts = column_by_key(tables["documents"], "text")
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text.lower() for item in items)
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.source_mix, sql.SOURCE_MIX),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["mix", "near duplicates"],
)
def test_matches_sql(result, tables, query, statement):
    with duckdb.connect() as connection:
        connection.register("documents", tables["documents"])
        assert_tables_equal(result(query), pa.table(connection.sql(statement)))


def test_extracted_page_text_matches_source_documents(result, tables):
    texts = column_by_key(tables["documents"], "text")
    pages = result(queries.page_texts).to_pylist()
    assert len(pages) == len(tables["pages"]) == len(result(queries.url_verdicts))
    for page in pages:
        lines = texts[int(re.search(r"/(\d+)", page["url"])[1])].split("\n")
        _title, *blocks = page["text"].split("\n")
        assert blocks == [" ".join(line.split()) for line in lines if line.strip()]
        assert page["n_chars"] == len(page["text"])


@pytest.mark.parametrize(
    ("query", "predicted", "table", "truth"),
    [
        (queries.quality_scores, "predicted", "labels", "quality"),
        (queries.document_languages, "lang_pred", "documents", "lang"),
    ],
    ids=["quality", "language"],
)
def test_held_out_accuracy(result, tables, query, predicted, table, truth):
    true_labels = column_by_key(tables[table], truth)
    rows = [
        row
        for row in result(query).to_pylist()
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert len(rows) > 50
    assert (
        np.mean([row[predicted] == true_labels[row["doc_id"]] for row in rows]) >= 0.97
    )


def test_fertility_rules_keep_high_quality_and_drop_low_quality_documents(
    result, tables
):
    labels = column_by_key(tables["labels"], "quality")
    kept_by_label = defaultdict(list)
    for row in result(queries.fertility_verdicts).to_pylist():
        if not row["base_failed"]:
            kept_by_label[labels.get(row["doc_id"])].append(row["kept"])
    assert np.mean(kept_by_label[1]) >= 0.99 and np.mean(kept_by_label[0]) <= 0.2


def test_flags_exactly_the_contaminated_documents(result, tables):
    flags = column_by_key(result(queries.benchmark_leaks), "contaminated")
    assert (
        {doc_id for doc_id, is_contaminated in flags.items() if is_contaminated}
        == find_contaminated_doc_ids(tables)
        != set()
    )


def test_token_index_matches_reference_tokenizer(result, tables):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected, offset = [], 0
    for doc_id, text in sorted(column_by_key(tables["documents"], "text").items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_rows(result(queries.token_file_index)) == expected


def test_shards_are_balanced_and_colocate_identical_texts(result, tables):
    texts = column_by_key(tables["documents"], "text")
    shard_sizes = Counter()
    assignments = set()
    for row in result(queries.document_shards).to_pylist():
        text_bytes = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        shard_sizes[row["shard"]] += row["size"]
        assignments.add((text_bytes, row["shard"]))
    assert len(assignments) == len(set(texts.values()))
    assert (
        sorted(shard_sizes) == list(range(24))
        and max(shard_sizes.values()) < 1.05 * shard_sizes.total() / 24
    )


def test_each_stage_transforms_previous_stage_output(spark, small_dir, tables):
    edge_case_docs = documents(
        spark,
        [(None, "no id"), *((-1 - n, text) for n, text in enumerate(EDGE_CASE_TEXTS))],
    )
    corpus_docs = queries.read_table(spark, small_dir, "documents")
    conflicting_columns = ("score", "row", "contaminated", "copies", "copy", "target")
    docs = with_conflicting_columns(
        corpus_docs.union(edge_case_docs).union(corpus_docs.filter("doc_id < 50")),
        *conflicting_columns,
    )
    *filters, (_, export) = corpus_pipeline.STAGES
    id_counts_by_stage, columns = [], docs.columns
    for _, stage in filters:
        docs = materialize(stage(spark, docs, small_dir))
        assert docs.columns == columns and preserves_conflicting_columns(
            docs, *conflicting_columns
        )
        id_counts_by_stage.append(
            Counter(docs.filter("doc_id >= 0").toArrow()["doc_id"].to_pylist())
        )
    quality_filtered, deduplicated, decontaminated, mixed = id_counts_by_stage

    texts = column_by_key(tables["documents"], "text")
    labels = column_by_key(tables["labels"], "quality")
    assert (
        np.mean(
            [(doc_id in quality_filtered) == label for doc_id, label in labels.items()]
        )
        >= 0.98
    )
    assert (
        deduplicated.total()
        == len({texts[doc_id] for doc_id in deduplicated})
        > 0.85 * len(quality_filtered)
    )
    assert (
        set(decontaminated)
        == set(deduplicated) - find_contaminated_doc_ids(tables)
        != set(deduplicated)
    )
    assert set(mixed) <= set(decontaminated) and set(mixed.values()) == {1, 2}
    exported_df = export(spark, docs, small_dir)
    assert collect_sorted_rows(exported_df.select("doc_id")) == collect_sorted_rows(
        docs.select("doc_id")
    )


def test_pipeline_writes_contiguous_token_stream(result, tables):
    rows = sorted(result(corpus_pipeline.run).to_pylist(), key=lambda row: row["start"])
    end_offsets = np.cumsum([row["n_tokens"] for row in rows]).tolist()
    assert [row["start"] for row in rows] == [0, *end_offsets[:-1]]
    texts = column_by_key(tables["documents"], "text")
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert (
        0.9
        < sum(word_counts[row["doc_id"]] for row in rows) / sum(word_counts.values())
        < 1.5
    )


def test_empty_tables_produce_empty_results_with_same_schema(
    spark, tmp_path, tables, result
):
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table[:0], tmp_path / f"{name}.parquet")
    empty_result = run_all_queries(spark, str(tmp_path))
    for query in QUERIES:
        assert_tables_equal(empty_result(query), result(query)[:0])
