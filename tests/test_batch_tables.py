"""Tests for batch tables: read consistency after a crash, compaction and file cleanup."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from odowatch.defaults import RUN_DATE
from odowatch.jobs.incremental import DailyCounts, LogStore
from odowatch.sources import batch_tables, files
from odowatch.sources.batch_tables import AppendTable, MergeTable, find_unused_folders
from odowatch.sources.schemas import HISTORY
from tests.support import (
    data_files,
    create_flagged_df,
    create_df,
    make_log,
    collect_sorted_rows,
    stop_before_record,
)

NUMBERS_SCHEMA = StructType().add("id", "long").add("log_date", "date")


def create_numbers_df(spark, *bounds):
    return spark.range(*bounds).withColumn("log_date", F.lit(date(2024, 1, 1)))


def count_files_per_day(table):
    grouped_by_day = table.read().groupBy(F.col("log_date").cast("string"))
    return dict(
        collect_sorted_rows(grouped_by_day.agg(F.count_distinct("_metadata.file_path")))
    )


def test_failed_or_partial_commit_preserves_previous_version(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "id bigint")
    table.merge(0, lambda: spark.range(5))
    with pytest.raises(Exception, match="disk full"):
        table.merge(
            1, lambda: spark.range(9).filter("assert_true(id < 8, 'disk full') IS NULL")
        )
    assert table.read().count() == 5
    with stop_before_record():
        table.merge(1, lambda: spark.range(9))
    assert table.read().count() == 5

    table.merge(1, lambda: spark.range(9))
    latest_manifest = tmp_path / "version-0.json"
    latest_manifest.write_bytes(latest_manifest.read_bytes()[:20])
    assert table.read().count() == 5
    reopened_table = MergeTable(spark, str(tmp_path), "id bigint")
    reopened_table.merge(1, lambda: spark.range(9))
    assert reopened_table.read().count() == 9


def test_merge_keeps_previous_version_readable_and_removes_older_versions(
    spark, tmp_path
):
    table = MergeTable(spark, str(tmp_path), "id bigint")
    for batch_no in range(5):
        previous_df = table.read()
        table.merge(batch_no, lambda: table.read().union(spark.range(1)))
        assert previous_df.count() == batch_no
    assert len(list((tmp_path / "data").iterdir())) == 2
    assert len(list(tmp_path.glob("version-*"))) == 2


def test_unused_folders_from_previous_run_are_listed_but_not_deleted(spark, tmp_path):
    MergeTable(spark, str(tmp_path), "id bigint").merge(0, lambda: spark.range(1))
    previous_files = data_files(tmp_path)
    table = MergeTable(spark, str(tmp_path), "id bigint")
    table.merge(1, lambda: spark.range(2))
    table.sweep()
    (unused_folder,) = find_unused_folders(spark, str(tmp_path))
    assert previous_files and data_files(unused_folder) == previous_files


def test_tiered_compaction_limits_files_per_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "WRITES_PER_TIER", 3)
    table = AppendTable(spark, str(tmp_path), NUMBERS_SCHEMA, day="log_date")
    file_counts = []
    for batch_no in range(9):
        table.append(batch_no, create_numbers_df(spark, batch_no, batch_no + 1))
        table.merge_small_writes()
        with patch.object(
            files, "names", side_effect=AssertionError("no listing is needed")
        ):
            file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1]
    assert collect_sorted_rows(table.read().select("id", "batch_no")) == [
        (n, n) for n in range(9)
    ]
    assert collect_sorted_rows(table.read_after(6).select("id")) == [(7,), (8,)]


def test_daily_counts_support_min_and_max_dates(spark, tmp_path):
    counts = DailyCounts(spark, str(tmp_path))
    for batch_no in (1, 2):
        counts.merge(
            batch_no,
            create_flagged_df(
                spark, [make_log(1, "0001-01-01", 0), make_log(1, "9999-12-31", 0)]
            ),
        )
    assert collect_sorted_rows(counts.read().select("log_date", "logs")) == [
        (date.min, 2),
        (date.max, 2),
    ]


def test_compaction_rewrites_only_old_partitions_and_preserves_rows(spark, tmp_path):
    store = LogStore(spark, str(tmp_path))
    days = ("2000-01-01", "2024-01-11", "2024-01-12", None)
    batch_df = create_df(
        spark,
        HISTORY,
        [*(make_log(1, day, 5) for day in days), make_log(None, days[0], 5)],
    )
    for batch_no in (1, 2, 3):
        store.load(batch_no, batch_df)
    expected_rows = collect_sorted_rows(store.table.read())
    recent_files = set(store.table.read(days[2:]).inputFiles())

    with stop_before_record():
        store.compact(RUN_DATE)
    assert collect_sorted_rows(store.table.read()) == expected_rows
    pre_compaction_df = store.table.read()
    assert store.compact(RUN_DATE) == list(days[:2])
    assert (
        collect_sorted_rows(pre_compaction_df)
        == collect_sorted_rows(store.table.read())
        == expected_rows
    )
    assert count_files_per_day(store.table) == dict(zip(days, (2, 1, 3, 3)))
    assert set(store.table.read(days[2:]).inputFiles()) == recent_files

    store.table.sweep()
    active_files = {
        Path(file.removeprefix("file://")) for file in store.table.read().inputFiles()
    }
    assert store.compact(RUN_DATE) == [] and data_files(tmp_path) == active_files
    for batch_no in (3, 4):
        store.load(batch_no, batch_df)
    assert store.table.read(["2024-01-11"]).count() == 4


@pytest.mark.usefixtures("as_if_large")
def test_compaction_splits_large_partition_of_duplicates_across_tasks(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), NUMBERS_SCHEMA, day="log_date")
    df = create_numbers_df(spark, 1000).selectExpr(
        "id % 20 AS night", "7L AS id", "log_date"
    )
    table.append(1, df, apart=F.col("night"))
    table.compact(date(2024, 1, 2), rows_per_file=100)
    assert 1 < count_files_per_day(table)["2024-01-01"] <= 10
    assert table.read().count() == 1000
