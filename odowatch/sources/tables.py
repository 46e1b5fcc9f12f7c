"""Readers for input tables stored in a folder of Parquet data."""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from odowatch.functions.periods import Period
from odowatch.sources import files, schemas
from odowatch.sources.schemas import TableSpec

# Optional partition column of the log table, holding the date part of create_date.
DAY_PARTITION = "log_date"


class Source(Protocol):
    """Interface for reading the three input tables required by the report jobs."""

    spark: SparkSession

    def users(self) -> DataFrame:
        """Read all users."""

    def accounts(self) -> DataFrame:
        """Read all accounts."""

    def history(self, *periods: Period) -> DataFrame:
        """Read the logs created in any of ``periods``, which must not overlap."""


class SchemaMismatchError(ValueError):
    """Raised when a stored table's columns or types differ from its declared schema."""


@dataclass(frozen=True)
class ParquetSource:
    """Reads each table from ``<folder>/<name>.parquet``, either a file or a folder of files."""

    spark: SparkSession
    folder: str

    def read(self, table: TableSpec) -> DataFrame:
        """Read an entire table using its declared schema."""
        return self._scan(table).select(*table.schema.names)

    def users(self) -> DataFrame:
        """Read all users."""
        return self.read(schemas.USERS)

    def accounts(self) -> DataFrame:
        """Read all accounts."""
        return self.read(schemas.ACCOUNTS)

    def history(self, *periods: Period) -> DataFrame:
        """Read all logs, or only those created in ``periods``, pruning other day partitions."""
        logs_df = self._scan(schemas.HISTORY)
        if periods:
            logs_df = logs_df.filter(
                reduce(or_, (period.covers_log() for period in periods))
            )
        if periods and DAY_PARTITION in logs_df.columns:
            logs_df = logs_df.filter(
                reduce(or_, (period.covers_day(DAY_PARTITION) for period in periods))
            )
        return logs_df.select(*schemas.HISTORY.schema.names)

    def history_stream(self, files_per_batch: int) -> DataFrame:
        """Read the log table as a stream of existing and newly added files."""
        path = self._path(schemas.HISTORY)
        if files.is_file(self.spark, path):
            # The file stream source rejects a single file path but accepts a glob that matches it.
            path = f"{self.folder}/{{{schemas.HISTORY.name}.parquet}}"
        # With the default maxFileAge, Spark skips new files whose modification time is a week old.
        return (
            self.spark.readStream.schema(schemas.HISTORY.schema)
            .options(maxFilesPerTrigger=files_per_batch, maxFileAge="3650d")
            .parquet(path, recursiveFileLookup=True)
        )

    def require_schema(self, table: TableSpec) -> None:
        """Raise `SchemaMismatchError` if stored columns or types differ from those declared."""
        stored_schema = self.spark.read.parquet(
            self._path(table), mergeSchema=True
        ).schema
        actual_fields = {field.simpleString() for field in stored_schema}
        if table is schemas.HISTORY:
            actual_fields.discard(f"{DAY_PARTITION}:date")
        expected_fields = {field.simpleString() for field in table.schema}
        if actual_fields != expected_fields:
            raise SchemaMismatchError(
                f"{table.name} lacks {sorted(expected_fields - actual_fields)} "
                f"and has undeclared {sorted(actual_fields - expected_fields)}"
            )

    def _path(self, table: TableSpec) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def _scan(self, table: TableSpec) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self._path(table))
