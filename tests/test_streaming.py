"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import os
import time

import pytest

from odowatch.sources.tables import ParquetSource
from odowatch.streaming.counts import DailyReports, HourlyCounts, TrailingAccounts
from odowatch.streaming.devices import ExceptionBursts, OdometerStatus, UnclearedFaults
from odowatch.streaming.feeds import DistinctLogs, ExceptionFeed
from odowatch.streaming.job import TableJob
from tests import awkward
from tests.support import (
    SQL_STATEMENTS,
    add_file,
    assert_tables_equal,
    parse_timestamp,
    make_log,
    collect_sorted_rows,
    run_sql,
    stop_before_record,
    write_tables,
)

JOBS = {
    "stream_daily_report": DailyReports,
    "stream_trailing_accounts": TrailingAccounts,
    "stream_hourly_on_time": HourlyCounts,
    "stream_exception_feed": ExceptionFeed,
    "stream_dedup_logs": DistinctLogs,
    "stream_odometer_state": OdometerStatus,
    "stream_exception_bursts": ExceptionBursts,
    "stream_uncleared_faults": UnclearedFaults,
}


class StreamHarness:
    """Test harness that appends files to a log table and restarts the job after each one."""

    def __init__(self, spark, kind, base_dir, **tables):
        self.data_dir = write_tables(base_dir / "in", **tables)
        self.job = lambda: kind(
            ParquetSource(spark, self.data_dir), str(base_dir / "out")
        )
        self.deliveries = 0

    def deliver(self, *logs):
        """Append the logs as a new file, run the job and return its sorted output rows.

        Each file's mtime is a month older than the previous one's, as can happen when a
        backup is restored.
        """
        self.deliveries += 1
        path = add_file(self.data_dir, "history", logs, f"delivery-{self.deliveries}")
        mtime = time.time() - self.deliveries * 30 * 86_400
        os.utime(path, (mtime, mtime))
        self.job().start().awaitTermination()
        return collect_sorted_rows(self.job().read())


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_after_out_of_order_batches_and_restarts(spark, tmp_path, name):
    tables = awkward.tables(seed=2)
    logs = [
        row
        for row in tables.pop("history")
        if not row[2] or row[2] < parse_timestamp("2024-01-09")
    ]
    harness = StreamHarness(spark, JOBS[name], tmp_path, **tables)

    harness.deliver(*logs[0::3])
    # Delete the checkpoint commit so Spark treats the batch as incomplete and replays it.
    for commit in (tmp_path / "out/checkpoint/commits").iterdir():
        commit.unlink()
    if issubclass(JOBS[name], TableJob):
        with stop_before_record():
            harness.deliver(*logs[1::3])
    else:
        harness.deliver(*logs[1::3])
    assert harness.deliver(*logs[2::3])
    assert_tables_equal(
        harness.job().read(), run_sql(SQL_STATEMENTS[name], harness.data_dir)
    )


@pytest.mark.parametrize("name", JOBS)
def test_handles_min_and_max_dates_in_later_batch(spark, tmp_path, name):
    def run_batches(base_dir, *batches):
        data_dir = write_tables(base_dir / "in", users=[(1, None, None, None, 10)])
        job = JOBS[name](ParquetSource(spark, data_dir), str(base_dir / "out"))
        for batch_no, logs in enumerate(batches):
            add_file(data_dir, "history", logs, f"delivery-{batch_no}")
            job.start().awaitTermination()
        return collect_sorted_rows(job.read().selectExpr("string(struct(*))"))

    days = ("0001-01-01", "2024-01-05", "9999-12-31")
    logs = [
        make_log(1, f"{day} 10:0{n}", 0, "MalSync") for n in range(3) for day in days
    ]
    single_batch_rows = run_batches(tmp_path / "once", logs)
    assert (
        single_batch_rows
        and run_batches(tmp_path / "twice", logs[:3], logs[3:]) == single_batch_rows
    )


def test_late_exception_replaces_exception_free_daily_row(spark, tmp_path):
    harness = StreamHarness(spark, DailyReports, tmp_path)
    day = parse_timestamp("2024-01-05").date()
    assert harness.deliver(make_log(1, "2024-01-05 10:00", 50)) == [
        (day, 1, 1, 0, 0, None, None)
    ]
    assert harness.deliver(make_log(1, "2024-01-05 09:00", -1)) == [
        (day, 1, 2, 1, 1, "Drive", 1)
    ]


def test_late_exception_merges_sessions_across_midnight(spark, tmp_path):
    harness = StreamHarness(spark, ExceptionBursts, tmp_path)
    start = "2024-01-05 23:00"
    end = "2024-01-06 01:00"
    after_gap = "2024-01-06 02:00:00.000001"
    assert (
        harness.deliver(
            make_log(1, start, 0), make_log(1, end, -1), make_log(1, after_gap, 0)
        )
        == []
    )
    assert harness.deliver(make_log(1, "2024-01-06 00:00", 0)) == [
        (1, parse_timestamp(start), parse_timestamp(end), 3, 1)
    ]


def test_clear_event_matches_fault_regardless_of_arrival_order(spark, tmp_path):
    harness = StreamHarness(spark, UnclearedFaults, tmp_path)
    raised_at = "2024-01-05 10:00"
    deadline = "2024-01-06 10:00"
    past_deadline = "2024-01-06 10:00:00.000001"
    first_batch = [
        make_log(1, raised_at, 0, "MalSync"),
        make_log(2, deadline, 0, "MalSyncClear"),
    ]
    assert harness.deliver(*first_batch) == [(1, "MalSync", parse_timestamp(raised_at))]
    clear_events = [
        make_log(1, deadline, 0, "MalSyncClear"),
        make_log(3, past_deadline, 0, "MalSyncClear"),
    ]
    assert harness.deliver(*clear_events) == []
    fault_events = [
        make_log(2, raised_at, 0, "MalSync"),
        make_log(3, raised_at, 0, "MalSync"),
    ]
    assert harness.deliver(*fault_events) == [
        (3, "MalSync", parse_timestamp(raised_at))
    ]


def test_late_logs_are_routed_to_side_table_unchanged(spark, tmp_path):
    harness = StreamHarness(spark, HourlyCounts, tmp_path)
    on_time = make_log(1, "2024-01-05 10:30", 0, received="2024-01-06 10:30")
    late = make_log(
        1, "2024-01-05 10:30", 7, None, received="2024-01-06 10:30:00.000001"
    )
    assert harness.deliver(on_time, late) == [
        (parse_timestamp("2024-01-05 10:00"), 1, 1, 1, 0)
    ]
    assert collect_sorted_rows(harness.job().read_late_logs().drop("batch_no")) == [
        late
    ]


def test_running_job_picks_up_new_files_and_account_mappings(spark, tmp_path):
    harness = StreamHarness(
        spark, TrailingAccounts, tmp_path, users=[(1, None, None, None, 10)]
    )
    job = harness.job()
    query = job.start(every="100 milliseconds", files_per_batch=1)
    try:
        for user_id in (1, 2):
            # Write under a hidden name, then rename, so the job never reads a partial file.
            hidden_file = add_file(
                harness.data_dir,
                "history",
                [make_log(user_id, "2024-01-05", 0)],
                "_new",
            )
            hidden_file.rename(hidden_file.with_stem(f"user-{user_id}"))
            query.processAllAvailable()
            new_user = (user_id + 1, None, None, None, 10)
            add_file(harness.data_dir, "users", [new_user], f"user-{user_id + 1}")
    finally:
        query.stop()
    assert collect_sorted_rows(job.read().drop("run_date")) == [(10, 2, 2, 0)] * 9
