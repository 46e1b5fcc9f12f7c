"""Helpers for building small test tables and comparing results."""

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

import odowatch.analytics.sql
import odowatch.jobs.sql
import odowatch.plans.sql
import odowatch.streaming.sql
from odowatch.catalog import QUERIES
from odowatch.operators.skew import HOT_KEY_ROWS_SETTING
from odowatch.plans.logs import flag_logs
from odowatch.sources import schemas
from odowatch.sources.batch_tables import BatchTable
from odowatch.sources.schemas import TableSpec
from odowatch.sources.stored import CompletionLedger

TABLES = {
    "history": schemas.HISTORY,
    "users": schemas.USERS,
    "accounts": schemas.ACCOUNTS,
    "extract_lines": schemas.EXTRACT_LINES,
    "user_extracts": schemas.USER_EXTRACTS,
    "runs": schemas.REPORT_RUNS,
}

# Forces the large-data code paths on small tables, in a time zone with daylight saving time.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_SETTING: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        odowatch.plans.sql,
        odowatch.jobs.sql,
        odowatch.analytics.sql,
        odowatch.streaming.sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


def parse_timestamp(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def make_log(
    user_id, created, km, event_type="Drive", app_km=None, received=None
) -> tuple:
    """Build a history row. The received time defaults to the creation time."""
    return (
        user_id,
        event_type,
        parse_timestamp(created),
        km,
        app_km,
        parse_timestamp(received or created or "2024-01-20"),
    )


def as_arrow(table: TableSpec, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(table.schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def create_df(
    spark: SparkSession, table: TableSpec, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(as_arrow(table, rows), table.schema)


def create_flagged_df(spark: SparkSession, history: Iterable[tuple]) -> DataFrame:
    return flag_logs(create_df(spark, schemas.HISTORY, history))


def write_tables(folder: Path, **rows: Sequence[tuple]) -> str:
    """Write each input table as a single-file Parquet directory, empty unless rows are given."""
    for name in TABLES:
        add_file(folder, name, rows.get(name, []), "first")
    return str(folder)


def add_file(
    folder: Path | str, table_key: str, rows: Sequence[tuple], file_name: str
) -> Path:
    path = Path(folder, f"{TABLES[table_key].name}.parquet", f"{file_name}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(TABLES[table_key], rows), path)
    return path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES.values():
            connection.register(
                table.name, pq.read_table(f"{data_dir}/{table.name}.parquet")
            )
        return pa.table(connection.sql(statement))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically with nulls first."""
    return sorted(
        zip(*(column.to_pylist() for column in _to_arrow(result).columns)),
        key=_sort_key,
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual_table = _to_arrow(actual)
    expected_table = _to_arrow(expected)
    assert _column_types(actual_table) == _column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual_table), collect_sorted_rows(expected_table)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def read_csv_text(folder: Path | str) -> str:
    """Concatenate CSV part files into one string with a single header."""
    parts = [part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))]
    return parts[0] + "".join(part.partition("\n")[2] for part in parts[1:])


def data_files(folder: Path | str) -> set[Path]:
    """Return all part files under ``folder``. A rewritten file always gets a new name."""
    return set(Path(folder).rglob("part-*"))


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_before_record(skip: int = 0) -> Iterator[None]:
    """Allow ``skip`` commits, inject a crash before the next, and assert that the job fails."""
    call_counter = itertools.count()

    def patch_commit(target_class: type, method_name: str):
        original_commit = getattr(target_class, method_name)

        def commit_or_crash(*args: object) -> None:
            if next(call_counter) >= skip:
                raise SimulatedCrash("stopped by the test")
            original_commit(*args)

        return patch.object(target_class, method_name, commit_or_crash)

    with patch_commit(CompletionLedger, "record"), patch_commit(BatchTable, "_record"):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield


def with_read_counter(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the rows unchanged, plus an accumulator counting how many Spark has computed."""
    counter = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), counter


def shuffle_partition_sizes(df: DataFrame) -> Iterator[list[int]]:
    """Execute ``df`` and yield the partition sizes, in bytes, of each shuffle stage."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "ShuffleQueryStage":
            yield list(node.mapStats().get().bytesByPartitionId())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(node.children().apply, range(node.children().size()))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-11)
    return found == wanted
