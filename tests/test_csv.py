"""Tests that CSV output round-trips through our own readers and other tools."""

import csv
import io
import struct
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from odowatch.jobs import snapshots
from odowatch.operators.numbering import with_row_index
from odowatch.sources import csv_files
from odowatch.sources.extract_lines import parse_lines, get_valid_logs
from odowatch.sources.schemas import EXTRACT_LINES, LOG_COLUMNS
from tests.support import parse_timestamp, read_csv_text, create_df, collect_sorted_rows


def random_logs(alphabet: str, any_double: bool) -> list[tuple]:
    """Generate logs with random text from ``alphabet`` to exercise CSV special characters."""
    rng = Random(11)

    def random_reading() -> float:
        if not any_double:
            return rng.choice([-1, 1]) * 10 ** rng.uniform(-4, 17)
        (value,) = struct.unpack("d", rng.randbytes(8))
        return value if value == value else 0.0

    return [
        (
            rng.randrange(-(2**63), 2**63),
            "".join(rng.choices(alphabet, k=rng.randint(1, 5))),
            datetime(1, 1, 1) + timedelta(microseconds=rng.randrange(3 * 10**17)),
            random_reading(),
            random_reading(),
        )
        for _ in range(5000)
    ]


def save_history_snapshot(spark, rows, output_dir):
    snapshot = snapshots.extract_snapshot(
        create_df(spark, snapshots.HISTORY, rows), snapshots.HISTORY
    )
    snapshots.save_snapshot(snapshot, snapshots.HISTORY, str(output_dir))


def test_snapshot_round_trip_is_lossless(spark, tmp_path):
    rows = random_logs("a,\"'\\\r\n\t #é🚚\ufeff\x00\x85", any_double=True)
    save_history_snapshot(spark, rows, tmp_path)
    assert collect_sorted_rows(
        snapshots.read_snapshot(spark, snapshots.HISTORY, str(tmp_path))
    ) == sorted(rows)
    records = list(
        csv.reader(io.StringIO(read_csv_text(tmp_path / "history.csv"), newline=""))
    )[1:]
    assert sorted((int(record[1]), record[2]) for record in records) == sorted(
        r[:2] for r in rows
    )


def test_snapshot_can_be_ingested(spark, tmp_path):
    rows = random_logs('a,"\\ é', any_double=False)
    save_history_snapshot(spark, rows, tmp_path)
    raw_lines = read_csv_text(tmp_path / "history.csv").splitlines()
    line_rows = [
        ("history.csv", n, date(2024, 1, 20), text)
        for n, text in enumerate(raw_lines, start=1)
    ]
    logs_df = get_valid_logs(create_df(spark, EXTRACT_LINES, line_rows))
    assert collect_sorted_rows(logs_df.select(*LOG_COLUMNS)) == sorted(rows)


@pytest.mark.usefixtures("as_if_large")
def test_part_files_respect_record_limit_and_row_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PART", 10)
    path = tmp_path / "numbers.csv"
    csv_files.write_csv(
        with_row_index(spark.range(95).orderBy(F.desc("id"))), str(path)
    )
    expected_records = [",id", *(f"{n},{94 - n}" for n in range(95))]
    assert len(list(path.glob("part-*"))) >= 10
    assert read_csv_text(path).splitlines() == expected_records
    assert collect_sorted_rows(csv_files.read_records(spark, str(path))) == list(
        enumerate(expected_records)
    )


def test_part_files_with_long_records_respect_byte_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "BYTES_PER_PART", 5000)
    df = with_row_index(
        spark.range(40, numPartitions=1).selectExpr("repeat('é\"', 200) AS text")
    )
    path = tmp_path / "long.csv"
    csv_files.write_csv(df, str(path), csv_files.max_records_per_part(df))
    assert all(part.stat().st_size <= 5000 for part in path.glob("part-*"))
    assert len(read_csv_text(path).splitlines()) == 41


def test_lines_are_parsed_and_validated_independently(spark):
    # Synthetic lines, most of them intentionally malformed.
    created_at = parse_timestamp("2023-11-16 11:46:16.057")
    valid_cases = {
        "7,2337.0,Drive,2023-11-16 11:46:16.057000,0.0,-12": (
            2337,
            "Drive",
            created_at,
            0.0,
            -12.0,
        ),
        'x,"9007199254740993"," a,""b"" ",,,""': (
            2**53 + 1,
            ' a,"b" ',
            None,
            None,
            None,
        ),
        ",,,,,": (None,) * 5,
    }
    bad_field_count_lines = [
        "",
        "1,2,Drive",
        "1,2,Drive,,,,",
        '1,2,"Drive,,,',
        '1,2,Drive,,,"5',
    ]
    bad_value_lines = [
        *(
            "1,17.5,,,,",
            "1,9223372036854775808,,,,",
            "1, 2,,,,",
            "1,,,2023-02-29 00:00:00,,",
        ),
        *("1,,,2023-02-01,,", "1,,,,1e3,", "1,,,,,NaN", '1,,,,"1204,5",', "1,,,,,5\r"),
    ]
    expected = [
        *((text, *values, None) for text, values in valid_cases.items()),
        *((text, *[None] * 5, "field_count") for text in bad_field_count_lines),
        *((text, *[None] * 5, "bad_value") for text in bad_value_lines),
    ]
    raw_lines = ["1,2,Header,,,", *(row[0] for row in expected)]
    line_rows = [
        ("a.csv", n, date(2023, 11, 20), text)
        for n, text in enumerate(raw_lines, start=1)
    ]
    parsed_df = parse_lines(create_df(spark, EXTRACT_LINES, line_rows))
    assert collect_sorted_rows(
        parsed_df.select("line_text", *LOG_COLUMNS, "reject_reason")
    ) == sorted(expected)
