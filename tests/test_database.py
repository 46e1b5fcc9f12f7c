"""Tests for JDBC extraction, using an in-memory Derby database embedded in the test JVM."""

import json
import uuid
from contextlib import closing

import pytest

from odowatch.cli import main
from odowatch.functions.periods import Period
from tests import fleet
from tests.support import read_csv_text

PERIOD = Period.trailing(fleet.RUN_DATE)

# Identifiers are stored in upper case, IDs are 32-bit integers and readings are decimals. Reading
# a row whose divisor is 0 raises an error in the database.
DDL_STATEMENTS = [
    "CREATE TABLE account (id INT, name VARCHAR(50))",
    "CREATE TABLE vt_user (id INT, first_name VARCHAR(50), last_name VARCHAR(50),"
    " email VARCHAR(50), account_id INT)",
    "CREATE TABLE logs (user_id INT, event_type VARCHAR(50), create_date TIMESTAMP,"
    " km DECIMAL(9, 1), odometer_km DECIMAL(9, 1), divisor INT)",
    "CREATE VIEW driver_history AS SELECT user_id, event_type, create_date, odometer_km,"
    " km / divisor AS physical_odometer_km, divisor FROM logs",
]


def execute(spark, url, *statements):
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)


def literal(value):
    if value is None:
        return "NULL"
    return str(value) if isinstance(value, int | float) else f"'{value}'"


def build_insert_statements(table, rows):
    return [
        f"INSERT INTO {table} VALUES ({', '.join(map(literal, row))})" for row in rows
    ]


@pytest.fixture
def url(spark):
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    execute(
        spark,
        f"{url};create=true",
        *DDL_STATEMENTS,
        *build_insert_statements("account", fleet.ACCOUNTS),
        *build_insert_statements("vt_user", fleet.USERS),
        *build_insert_statements("logs", [(*row[:5], 1) for row in fleet.HISTORY]),
    )
    return url


def test_nightly_job_reads_from_jdbc_source(url, tmp_path, capsys):
    config_path = tmp_path / "database.json"
    config_path.write_text(json.dumps({"url": url, "connections": 3}))
    main(
        [
            "nightly",
            f"--database={config_path}",
            "--run-date=2024-01-20",
            f"--output={tmp_path}",
        ]
    )
    paths = capsys.readouterr().out.splitlines()
    assert [read_csv_text(path) for path in paths] == [
        fleet.TRAILING_CSV,
        fleet.DAILY_CSV,
    ]
