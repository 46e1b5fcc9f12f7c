"""Explicit schemas for the input tables. Schemas are never inferred from data."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# Fields reported by a device. Rows that match on all five columns are duplicates.
LOG_SCHEMA = _build_schema(
    user_id=LongType(),
    event_type=StringType(),
    create_date=TimestampNTZType(),
    physical_odometer_km=DoubleType(),
    odometer_km=DoubleType(),
)
LOG_COLUMNS = tuple(LOG_SCHEMA.names)


@dataclass(frozen=True)
class TableSpec:
    """An input table's name and schema."""

    name: str
    schema: StructType


HISTORY = TableSpec(
    "driver_history", _build_schema(*LOG_SCHEMA, received_at=TimestampNTZType())
)
USERS = TableSpec(
    "fleet_users",
    _build_schema(
        id=LongType(),
        first_name=StringType(),
        last_name=StringType(),
        email=StringType(),
        account_id=LongType(),
    ),
)
ACCOUNTS = TableSpec("fleet_accounts", _build_schema(id=LongType(), name=StringType()))
USER_EXTRACTS = TableSpec(
    "user_extracts", _build_schema(*USERS.schema, extract_date=DateType())
)
EXTRACT_LINES = TableSpec(
    "history_extract_lines",
    _build_schema(
        file_name=StringType(),
        line_no=LongType(),
        extract_date=DateType(),
        line_text=StringType(),
    ),
)
REPORT_RUNS = TableSpec(
    "report_runs",
    _build_schema(
        run_id=LongType(),
        run_date=DateType(),
        started_at=TimestampNTZType(),
        finished_at=TimestampNTZType(),
        outcome=StringType(),
    ),
)
SUCCESSFUL_OUTCOME = "ok"
