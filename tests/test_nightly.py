"""Tests for the nightly job's output files, reruns and validation errors."""

from datetime import date

import pytest

from odowatch.jobs.nightly import run_nightly
from odowatch.jobs.publishing import DAILY, MissingReportError, get_delivery_paths
from odowatch.jobs.validation import InvalidKeyError
from odowatch.sources.tables import ParquetSource
from tests import fleet
from tests.support import read_csv_text, data_files, make_log, write_tables


def run(spark, data_dir, output_dir, run_date=fleet.RUN_DATE, **options):
    return run_nightly(
        ParquetSource(spark, data_dir), run_date, str(output_dir), **options
    )


def test_publishes_both_reports_and_three_snapshots(spark, fleet_dir, tmp_path):
    run(spark, fleet_dir, tmp_path)
    assert (
        read_csv_text(tmp_path / "2024-01-20 Last 7 days activity users.csv")
        == fleet.TRAILING_CSV
    )
    assert read_csv_text(tmp_path / "2024-01-20 activity users.csv") == fleet.DAILY_CSV
    header, *accounts = read_csv_text(tmp_path / "account.csv").splitlines()
    indexes, records = zip(*(line.split(",", 1) for line in accounts))
    assert (header, indexes) == (",id,name", ("0", "1", "2"))
    assert sorted(records) == ["10,Acme", '20,"Borealis, Inc."', "30,"]
    assert read_csv_text(tmp_path / "vt_user.csv").count("\n") == 1 + 5
    history = read_csv_text(tmp_path / "history.csv").splitlines()
    assert (
        history[0] == ",user_id,event_type,create_date,physical_odometer_km,odometer_km"
    )
    assert sorted(int(line.split(",")[0]) for line in history[1:]) == list(range(14))


def test_rerun_overwrites_only_its_run_date(spark, fleet_dir, tmp_path):
    output_dir = tmp_path / "out"
    single_log_dir = write_tables(
        tmp_path / "before", history=[make_log(7, "2024-01-19", 0)]
    )
    run(spark, single_log_dir, output_dir)
    run(spark, fleet_dir, output_dir, date(2024, 1, 14))
    other_date_files = data_files(output_dir / "2024-01-14 activity users.csv")

    run(spark, fleet_dir, output_dir)
    assert (
        read_csv_text(output_dir / "2024-01-20 activity users.csv") == fleet.DAILY_CSV
    )
    assert read_csv_text(output_dir / "history.csv").count("\n") == 1 + 14
    assert data_files(output_dir / "2024-01-14 activity users.csv") == other_date_files
    assert (
        read_csv_text(output_dir / "2024-01-14 activity users.csv")
        == fleet.PLACEHOLDER_CSV
    )


def test_null_user_logs_produce_header_only_csv_instead_of_placeholder(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", history=[make_log(None, "2024-01-19", 0)])
    reports = run(spark, data_dir, tmp_path / "out")
    assert [read_csv_text(report.path) for report in reports] == [fleet.HEADER] * 2


@pytest.mark.parametrize(
    ("table", "extra_row"),
    [
        ("users", fleet.USERS[0]),
        ("users", (None,) * 5),
        ("accounts", (10, "Another Acme")),
    ],
)
def test_duplicate_or_null_key_fails_before_writing(spark, tmp_path, table, extra_row):
    tables = {**fleet.TABLES, table: [*fleet.TABLES[table], extra_row]}
    with pytest.raises(InvalidKeyError, match=table):
        run(spark, write_tables(tmp_path / "in", **tables), tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_get_delivery_paths_raises_for_incomplete_report(spark, fleet_dir, tmp_path):
    run(spark, fleet_dir, tmp_path, kinds=(DAILY,))
    (tmp_path / "2024-01-20 Last 7 days activity users.csv").mkdir()
    with pytest.raises(MissingReportError, match="Last 7 days activity users.csv$"):
        get_delivery_paths(spark, fleet.RUN_DATE, str(tmp_path))
