"""Incrementally updated counts: per user and day, per account and period, and per hour."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odowatch.functions.clock import interval_literal, hour_start
from odowatch.functions.counts import COUNT_COLUMNS, log_counts, sum_columns
from odowatch.functions.periods import trailing_run_dates
from odowatch.plans.logs import filter_with_user_and_time
from odowatch.plans.profiles import get_account_memberships
from odowatch.plans.report import merge_counts, compute_metrics, count_by_exception_type
from odowatch.session import run_concurrently
from odowatch.sources.batch_tables import AppendTable, MergeTable
from odowatch.sources.schemas import HISTORY
from odowatch.streaming.job import TableJob
from odowatch.workspace import scratch_tables

LATENESS_THRESHOLD = timedelta(hours=24)


class DailyReports(TableJob):
    """Maintains the daily exception reports, updating past days as late logs arrive."""

    _KEYS = ("log_date", "user_id")
    _SCHEMA = (
        "log_date date, user_id bigint, logs bigint, exceptions bigint, under_zero bigint, "
        "event_type string, type_count bigint"
    )

    @cached_property
    def _table(self) -> MergeTable:
        return MergeTable(
            self.spark, f"{self.folder}/report", self._SCHEMA, day="log_date"
        )

    def read(self) -> DataFrame:
        """Return one row per day, user and exception type (null if there were no exceptions)."""
        return self._table.read()

    def _narrow(self, history_df: DataFrame) -> DataFrame:
        logs_df = self._dated_logs(history_df)
        return logs_df.select(
            *self._KEYS, "event_type", "is_exception", "is_under_zero"
        )

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def build_updated_report() -> DataFrame:
            counts_df = count_by_exception_type(batch_df, self._KEYS)
            if not self._table.is_empty():
                counts_df = materialize(counts_df)
                existing_df = self._as_tallies(self._table.read_days_of(counts_df))
                counts_df = merge_counts(counts_df.unionByName(existing_df), self._KEYS)
            return compute_metrics(counts_df, self._KEYS)

        with scratch_tables(self.spark) as materialize:
            self._table.merge(batch_id, build_updated_report)

    def _as_tallies(self, report_df: DataFrame) -> DataFrame:
        """Convert a report back to mergeable counts. Null-type rows hold the under-zero totals."""
        typed_df = report_df.filter(F.isnotnull("event_type")).select(
            *self._KEYS,
            "event_type",
            F.lit(0).alias("under_zero"),
            F.col("type_count").alias("other_logs"),
        )
        other_logs = (F.col("logs") - F.col("exceptions") - F.col("under_zero")).alias(
            "other_logs"
        )
        untyped_df = report_df.select(*self._KEYS, "under_zero", other_logs).distinct()
        return typed_df.unionByName(untyped_df, allowMissingColumns=True)


class TrailingAccounts(TableJob):
    """Maintains per-account counts over the trailing period of each run date."""

    _KEYS = ("account_id", "run_date")
    _SCHEMA = "account_id bigint, run_date date, logs bigint, exceptions bigint, under_zero bigint"

    @cached_property
    def _table(self) -> MergeTable:
        return MergeTable(
            self.spark, f"{self.folder}/accounts", self._SCHEMA, day="run_date"
        )

    def read(self) -> DataFrame:
        """Return one row per account and run date with logs in its trailing period."""
        return self._table.read()

    def _narrow(self, history_df: DataFrame) -> DataFrame:
        logs_df = self._dated_logs(history_df)
        return logs_df.select("user_id", "log_date", "is_exception", "is_under_zero")

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = (
            batch_df.groupBy("user_id", "log_date")
            .agg(*log_counts())
            .join(get_account_memberships(self.source.users()), "user_id")
            .groupBy("account_id", "log_date")
            .agg(*sum_columns(*COUNT_COLUMNS))
            .withColumn("run_date", F.explode(trailing_run_dates(F.col("log_date"))))
            .drop("log_date")
        )
        self._table.upsert(
            batch_id,
            updates_df,
            lambda df: df.groupBy(*self._KEYS).agg(*sum_columns(*COUNT_COLUMNS)),
        )


class HourlyCounts(TableJob):
    """Maintains hourly counts. Logs arriving over a day late are counted and stored separately.

    Lateness compares each log's event time and arrival time, so it is independent of batching.
    """

    _COUNTS = ("logs", "exceptions", "late_logs", "late_exceptions")
    _SCHEMA = "hour_start timestamp_ntz, " + ", ".join(
        f"{name} bigint" for name in _COUNTS
    )

    @cached_property
    def _hours(self) -> MergeTable:
        return MergeTable(self.spark, f"{self.folder}/hours", self._SCHEMA)

    @cached_property
    def _late(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/late_logs", HISTORY.schema)

    def read(self) -> DataFrame:
        """Return one row per hour that has logs."""
        return self._hours.read()

    def read_late_logs(self) -> DataFrame:
        """Return the late-arriving logs, unmodified."""
        return self._late.read()

    def _narrow(self, history_df: DataFrame) -> DataFrame:
        deadline = F.col("create_date") + interval_literal(LATENESS_THRESHOLD)
        return filter_with_user_and_time(history_df).withColumn(
            "is_late", F.col("received_at") > deadline
        )

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.col("is_late")
        is_exception = self.rule.is_exception()
        updates_df = batch_df.groupBy(
            hour_start(F.col("create_date")).alias("hour_start")
        ).agg(
            F.count_if(~is_late).alias("logs"),
            F.count_if(~is_late & is_exception).alias("exceptions"),
            F.count_if(is_late).alias("late_logs"),
            F.count_if(is_late & is_exception).alias("late_exceptions"),
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._late.append(batch_id, batch_df.filter(is_late)),
            lambda: self._hours.upsert(batch_id, updates_df, self._add_up),
        )
        self._late.merge_small_writes()

    def _add_up(self, hourly_df: DataFrame) -> DataFrame:
        return hourly_df.groupBy("hour_start").agg(*sum_columns(*self._COUNTS))
