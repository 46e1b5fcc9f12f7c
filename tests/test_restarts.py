"""Tests that jobs write the same tables when rerun, run incrementally or restarted after failure."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from odowatch.defaults import LOAD_CUTOFFS, RUN_DATE
from odowatch.jobs import extracts, reruns
from odowatch.jobs.directory import UserDirectory
from odowatch.jobs.incremental import (
    DailyCounts,
    LoadedLogs,
    LogStore,
    split_into_arrival_batches,
)
from odowatch.plans.logs import flag_logs, read_logs
from odowatch.sources.schemas import EXTRACT_LINES, HISTORY, REPORT_RUNS, USER_EXTRACTS
from odowatch.sources.stored import collect_distinct_dates
from odowatch.sources.tables import ParquetSource
from tests import fleet
from tests.support import (
    SQL_STATEMENTS,
    assert_tables_equal,
    parse_timestamp,
    with_read_counter,
    read_csv_text,
    data_files,
    create_flagged_df,
    create_df,
    make_log,
    collect_sorted_rows,
    run_sql,
    stop_before_record,
    write_tables,
)


def january_dates(*days):
    return [date(2024, 1, day) for day in days]


def create_report_runs_df(spark, statuses):
    rows = [
        (day, *january_dates(day), parse_timestamp("2024-01-01"), None, status)
        for day, status in statuses.items()
    ]
    return create_df(spark, REPORT_RUNS, rows)


def test_backfill_overwrites_only_partitions_in_range(spark, fleet_dir, tmp_path):
    table_path = tmp_path / "reports"
    reruns.backfill(
        ParquetSource(spark, fleet_dir), *january_dates(18, 21), str(table_path)
    )
    out_of_range_files = data_files(table_path / "run_date=2024-01-18") | data_files(
        table_path / "run_date=2024-01-21"
    )

    corrected_dir = write_tables(
        tmp_path / "corrected", history=[make_log(7, "2024-01-20", 0)]
    )
    reruns.backfill(
        ParquetSource(spark, corrected_dir), *january_dates(19, 20), str(table_path)
    )
    backfilled = reruns.read_report_table(spark, str(table_path)).filter(
        "day(run_date) IN (19, 20)"
    )
    assert collect_sorted_rows(backfilled.select("run_date", "user_id")) == [
        (*january_dates(20), 7)
    ]
    assert len(out_of_range_files) == 2 and out_of_range_files <= data_files(table_path)


def test_catch_up_resumes_with_unprocessed_dates(spark, fleet_dir, tmp_path):
    source = ParquetSource(spark, fleet_dir)
    table_path = str(tmp_path / "t")
    csv_dir = tmp_path / "csv"
    runs = create_report_runs_df(
        spark, {14: None, 15: "ok", 16: "ok", 18: "ok", 19: "ok", 20: "failed"}
    )
    assert reruns.find_missed_run_dates(runs) == january_dates(14, 17, 20)

    with stop_before_record(skip=2):
        reruns.catch_up(source, runs, table_path, str(csv_dir), dates_per_pass=2)
    completed_files = data_files(f"{table_path}/run_date=2024-01-17")
    assert reruns.catch_up(source, runs, table_path, str(csv_dir)) == january_dates(20)
    assert reruns.catch_up(source, runs, table_path, str(csv_dir)) == []

    assert data_files(f"{table_path}/run_date=2024-01-17") == completed_files
    counts_by_date = (
        reruns.read_report_table(spark, table_path).groupBy("run_date").count()
    )
    assert collect_sorted_rows(counts_by_date) == [
        (*january_dates(17), 1),
        (*january_dates(20), 4),
    ]
    assert read_csv_text(csv_dir / "2024-01-20 activity users.csv") == fleet.DAILY_CSV
    assert (
        read_csv_text(csv_dir / "2024-01-14 activity users.csv")
        == fleet.PLACEHOLDER_CSV
    )


def test_log_store_loads_each_row_exactly_once(spark, awkward_dir, tmp_path):
    history = ParquetSource(spark, awkward_dir).history()
    store = LogStore(spark, str(tmp_path))

    def load_all():
        for batch_no, batch in split_into_arrival_batches(
            history, LOAD_CUTOFFS
        ).items():
            store.load(batch_no, batch)

    with stop_before_record(skip=1):
        load_all()
    assert collect_sorted_rows(store.summary().select("batch_no").distinct()) == [(1,)]
    load_all()
    written_files = data_files(tmp_path)
    load_all()

    assert data_files(tmp_path) == written_files
    columns = HISTORY.schema.names
    quarantine = store.quarantine()
    assert_tables_equal(
        store.logs().select(*columns).union(quarantine.select(*columns)), history
    )
    assert {
        reason for (reason,) in collect_sorted_rows(quarantine.select("reason"))
    } == {
        "missing_user_id",
        "missing_create_date",
        "missing_user_id,missing_create_date",
    }


@pytest.mark.parametrize("records", range(2), ids=["first batch", "second batch"])
def test_daily_counts_recover_from_interrupted_merge(
    spark, awkward_dir, tmp_path, records
):
    def merge_all():
        for batch_no, batch in split_into_arrival_batches(
            read_logs(spark, awkward_dir), [RUN_DATE]
        ).items():
            DailyCounts(spark, str(tmp_path)).merge(batch_no, batch)

    with stop_before_record(records):
        merge_all()
    merge_all()
    merge_all()
    expected = run_sql(SQL_STATEMENTS["daily_counts_upsert"], awkward_dir)
    assert_tables_equal(DailyCounts(spark, str(tmp_path)).read(), expected)


def test_uncommitted_batch_does_not_affect_next_batch(spark, tmp_path):
    with stop_before_record():
        DailyCounts(spark, str(tmp_path)).merge(
            1, create_flagged_df(spark, [make_log(1, "2024-01-01", 5)])
        )
    counts = DailyCounts(spark, str(tmp_path))
    counts.merge(2, create_flagged_df(spark, [make_log(1, "2024-01-02", 5)]))
    assert collect_sorted_rows(counts.read().select("log_date", "logs")) == [
        (*january_dates(2), 1)
    ]


def test_retried_merge_applies_once_and_preserves_other_partitions(spark, tmp_path):
    counts = DailyCounts(spark, str(tmp_path))
    counts.merge(
        1,
        create_flagged_df(
            spark, [make_log(1, "2024-01-01", 5), make_log(1, "2024-01-02", 5)]
        ),
    )
    unaffected_files = counts.table.read(january_dates(1)).inputFiles()
    with stop_before_record():
        counts.merge(2, create_flagged_df(spark, [make_log(1, "2024-01-02", 0)]))

    counts.merge(2, create_flagged_df(spark, [make_log(1, "2024-01-02", 0)]))
    counts.merge(3, create_flagged_df(spark, [make_log(1, "2024-01-02", -1)]))
    assert collect_sorted_rows(counts.read().drop("user_id", "event_type")) == [
        (*january_dates(1), 1, 0, 0, "kept"),
        (*january_dates(2), 3, 2, 1, "updated"),
    ]
    assert (
        unaffected_files
        and counts.table.read(january_dates(1)).inputFiles() == unaffected_files
    )


def test_load_and_merge_each_read_source_once(spark, fleet_dir, tmp_path):
    history, read_counter = with_read_counter(ParquetSource(spark, fleet_dir).history())
    loaded_logs = LoadedLogs(spark, str(tmp_path))
    row_count = len(fleet.TABLES["history"])
    for cutoff in ("2024-01-18", "2024-02-01"):
        loaded_logs.load(history, parse_timestamp(cutoff))
    assert read_counter.value == 2 * row_count
    loaded_logs.counts.merge(3, flag_logs(history))
    assert read_counter.value == 3 * row_count


def test_counts_catch_up_after_interrupted_load(spark, awkward_dir, tmp_path):
    history = ParquetSource(spark, awkward_dir).history()
    loaded_logs = LoadedLogs(spark, str(tmp_path))
    with stop_before_record(skip=1):
        loaded_logs.load(history, parse_timestamp("2024-01-10"))
    loaded_logs.load(history, parse_timestamp("9999-01-01"))
    expected = run_sql(SQL_STATEMENTS["daily_counts_upsert"], awkward_dir).drop(
        "merge_action"
    )
    assert_tables_equal(loaded_logs.counts.read().drop("merge_action"), expected)


def test_log_snapshot_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    lines = ParquetSource(spark, awkward_dir).read(EXTRACT_LINES)
    dates = collect_distinct_dates(lines, "extract_date")
    archive_path = f"{tmp_path}/a"
    ingest_path = f"{tmp_path}/i"
    for index in (2, 3, 0, 4, 1, 2):
        snapshot = lines.filter(F.col("extract_date") == dates[index])
        extracts.merge_into_archive(snapshot, archive_path)
        extracts.ingest(snapshot, ingest_path)

    actual = extracts.read_archive(spark, archive_path).drop("log_date")
    assert_tables_equal(
        actual, run_sql(SQL_STATEMENTS["extract_consolidation"], awkward_dir)
    )
    actual = extracts.read_ingested(spark, ingest_path)
    assert_tables_equal(
        actual.drop("line_text"), run_sql(SQL_STATEMENTS["extract_ingest"], awkward_dir)
    )
    quarantined = collect_sorted_rows(
        actual.filter(F.isnotnull("reject_reason")).select(*lines.columns)
    )
    assert quarantined and set(quarantined) <= set(collect_sorted_rows(lines))


def test_reingesting_corrected_snapshot_clears_quarantine(spark, tmp_path):
    # The first line is intentionally malformed.
    for text in ("0,seven,Drive,,,", "0,7,Drive,,,"):
        extracts.ingest(
            create_df(spark, EXTRACT_LINES, [("a.csv", 2, RUN_DATE, text)]),
            str(tmp_path),
        )
    ingested = extracts.read_ingested(spark, str(tmp_path))
    assert collect_sorted_rows(ingested.select("user_id", "reject_reason")) == [
        (7, None)
    ]


def test_incremental_user_snapshot_merge_is_idempotent(spark, awkward_dir, tmp_path):
    snapshots = ParquetSource(spark, awkward_dir).read(USER_EXTRACTS)
    dates = collect_distinct_dates(snapshots, "extract_date")
    directory = UserDirectory(spark, str(tmp_path))
    for day in [*dates, dates[-1], dates[0]]:
        directory.merge(snapshots.filter(F.col("extract_date") == day))
    assert_tables_equal(
        directory.read(), run_sql(SQL_STATEMENTS["user_directory_upsert"], awkward_dir)
    )
