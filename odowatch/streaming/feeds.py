"""Downstream feeds: enriched exceptions for the support team, and deduplicated logs."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from odowatch.operators.skew import join_lookup
from odowatch.plans.logs import flag_logs, filter_with_user
from odowatch.plans.profiles import build_profiles, with_contacts
from odowatch.sources.batch_tables import AppendTable
from odowatch.sources.schemas import LOG_COLUMNS, LOG_SCHEMA
from odowatch.sources.stored import read_parquet_or_empty
from odowatch.streaming.job import StreamJob, TableJob
from odowatch.workspace import scratch_tables


class ExceptionFeed(StreamJob):
    """Enriches users' exceptions with contact details. The file sink writes each exactly once."""

    _SCHEMA = (
        "user_id bigint, event_type string, create_date timestamp_ntz, "
        "physical_odometer_km double, received_at timestamp_ntz, "
        "email string, account_name string, first_name string, last_name string"
    )

    def read(self) -> DataFrame:
        """Return one row per exception."""
        return read_parquet_or_empty(
            self.spark, f"{self.folder}/feed", StructType.fromDDL(self._SCHEMA)
        )

    def _writer(self, history_df: DataFrame) -> DataStreamWriter:
        exceptions_df = filter_with_user(flag_logs(history_df, self.rule)).filter(
            "is_exception"
        )
        profiles_df = build_profiles(self.source.users(), self.source.accounts())
        feed_df = with_contacts(exceptions_df, profiles_df).select(
            *StructType.fromDDL(self._SCHEMA).names
        )
        return feed_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/feed"
        )


class DistinctLogs(TableJob):
    """Deduplicates repeated and resent logs, no matter how late a duplicate arrives.

    Duplicates share a log date, so each batch is only compared with stored logs for the same dates.
    """

    @cached_property
    def _table(self) -> AppendTable:
        schema = StructType([*LOG_SCHEMA]).add("log_date", "date")
        return AppendTable(self.spark, f"{self.folder}/logs", schema, day="log_date")

    def read(self) -> DataFrame:
        """Return one row per distinct log."""
        return self._table.read().select(*LOG_COLUMNS)

    def _narrow(self, history_df: DataFrame) -> DataFrame:
        return history_df.select(
            *LOG_COLUMNS, F.col("create_date").cast("date").alias("log_date")
        )

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct()
        with scratch_tables(self.spark) as materialize:
            if not self._table.is_empty():
                # With size statistics, Spark broadcasts a small batch and only scans stored logs.
                new_df = materialize(new_df)
                existing_df = self._table.read_days_of(new_df).select(*LOG_COLUMNS)
                duplicates_df = join_lookup(
                    existing_df, new_df.select(*LOG_COLUMNS), LOG_COLUMNS, "semi"
                )
                new_df = join_lookup(new_df, duplicates_df, LOG_COLUMNS, "anti")
            self._table.append(batch_id, new_df)
        self._table.merge_small_writes()
