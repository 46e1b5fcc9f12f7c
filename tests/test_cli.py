"""End-to-end tests for every CLI command."""

import pytest

from odowatch.cli import main
from odowatch.jobs.directory import UserDirectory
from odowatch.sources.tables import ParquetSource
from odowatch.streaming.devices import OdometerStatus
from tests import fleet
from tests.support import (
    read_csv_text,
    data_files,
    make_log,
    collect_sorted_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(command, data_dir, output_dir):
    main(
        [
            *command.split(),
            *(["--data", data_dir] if data_dir else []),
            "--output",
            str(output_dir),
        ]
    )


def test_hand_over_succeeds_only_after_nightly_run(fleet_dir, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2024-01-20 activity users.csv"):
        run("hand-over --run-date 2024-01-20", None, tmp_path)
    run("nightly --run-date 2024-01-20", fleet_dir, tmp_path)
    paths = capsys.readouterr().out
    assert [read_csv_text(path) for path in paths.splitlines()] == [
        fleet.TRAILING_CSV,
        fleet.DAILY_CSV,
    ]
    run("hand-over --run-date 2024-01-20", None, tmp_path)
    assert capsys.readouterr().out == paths


def test_backfill_with_custom_exception_rule(spark, fleet_dir, tmp_path):
    command = "backfill --first-run 2024-01-20 --last-run 2024-01-20 --excluded-types"
    run(command, fleet_dir, tmp_path)
    event_types_df = (
        spark.read.parquet(str(tmp_path)).filter("user_id = 2").select("event_type")
    )
    assert collect_sorted_rows(event_types_df) == [
        ("DiagMissingClear",),
        ("MalSyncClear",),
    ]


def test_query_applies_and_validates_date_arguments(spark, fleet_dir, tmp_path):
    run("query daily_report 2024-01-18", fleet_dir, tmp_path / "result")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result").select("user_id", "logs")
    ) == [(9, 1)]
    with pytest.raises(SystemExit, match="takes these dates: none"):
        run("query user_profiles 2024-01-18", fleet_dir, tmp_path / "other")


@pytest.mark.parametrize(
    ("words", "tables"),
    [
        ("catch-up --runs {data}/report_runs.parquet", ["."]),
        ("archive", ["lines", "archive"]),
        ("directory", ["versions"]),
    ],
)
def test_output_tables_are_plain_parquet(spark, awkward_dir, tmp_path, words, tables):
    run(words.format(data=awkward_dir), awkward_dir, tmp_path)
    assert all(spark.read.parquet(str(tmp_path / table)).count() for table in tables)


def test_incremental_tables_are_readable_through_job_classes(
    spark, awkward_dir, tmp_path
):
    run("directory", awkward_dir, tmp_path)
    run("stream odometer-status", awkward_dir, tmp_path)
    assert UserDirectory(spark, f"{tmp_path}/directory").read().count()
    assert (
        OdometerStatus(ParquetSource(spark, awkward_dir), str(tmp_path)).read().count()
    )


def test_report_uses_loaded_counts_without_reading_raw_logs(
    fleet_dir, tmp_path, capsys
):
    loaded_dir = tmp_path / "loaded"
    report_command = f"report --loaded {tmp_path}/loaded --run-date"
    empty_history_dir = write_tables(tmp_path / "in", **{**fleet.TABLES, "history": []})
    with pytest.raises(SystemExit, match="finish a load"):
        run(f"{report_command} 2024-01-20", empty_history_dir, tmp_path)
    for until in ("2024-01-18", "2024-02-01", "2024-02-01", "2024-01-19", "2024-03-01"):
        run(f"load --until {until}", fleet_dir, loaded_dir)
    with pytest.raises(SystemExit, match="must begin at 2024-03-01"):
        run("load --since 2024-01-01 --until 2024-04-01", fleet_dir, loaded_dir)
    for file in data_files(loaded_dir / "logs"):
        file.write_bytes(b"")

    for run_date in ("2024-01-20", "2024-03-01"):
        run(f"{report_command} {run_date}", empty_history_dir, tmp_path)
    reports = [read_csv_text(path) for path in capsys.readouterr().out.splitlines()]
    assert reports == [
        fleet.TRAILING_CSV,
        fleet.DAILY_CSV,
        *[fleet.PLACEHOLDER_CSV] * 2,
    ]


def test_unused_lists_folders_replaced_by_compaction(tmp_path, capsys):
    late_logs = [
        make_log(1, "2024-01-01", 5, received=day)
        for day in ("2024-01-02", "2024-01-05")
    ]
    data_dir = write_tables(tmp_path / "in", history=late_logs)
    loaded_dir = tmp_path / "loaded"
    for until in ("2024-01-03", "2024-01-06"):
        run(f"load --until {until}", data_dir, loaded_dir)
    small_files = data_files(loaded_dir / "logs")
    run("compact --run-date 2024-01-20", None, loaded_dir)
    run("unused", None, loaded_dir / "logs")
    compacted_day, *unused_folders = capsys.readouterr().out.splitlines()
    assert compacted_day == "2024-01-01"
    assert set().union(*map(data_files, unused_folders)) == small_files
