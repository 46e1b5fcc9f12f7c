"""Streaming jobs for per-user device status and alerts."""

from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odowatch.functions.clock import interval_literal, time_bucket
from odowatch.functions.counts import sum_columns
from odowatch.functions.faults import fault_name, is_fault_log, is_fault_raise
from odowatch.functions.flags import is_valid_reading
from odowatch.operators.skew import join_lookup
from odowatch.sources.batch_tables import MergeTable
from odowatch.streaming.job import TableJob
from odowatch.workspace import checkpoint

BURST_GAP = timedelta(hours=1)
BURST_MIN_EXCEPTIONS = 3


class OdometerStatus(TableJob):
    """Tracks each user's latest valid reading and whether an exception has occurred since."""

    _SCHEMA = (
        "user_id bigint, last_log_at timestamp_ntz, last_exception_at timestamp_ntz, "
        "last_good_at timestamp_ntz, last_good_km double, is_failing boolean"
    )

    @cached_property
    def _table(self) -> MergeTable:
        return MergeTable(self.spark, f"{self.folder}/status", self._SCHEMA)

    def read(self) -> DataFrame:
        """Return one row per user."""
        return self._table.read()

    def _narrow(self, history_df: DataFrame) -> DataFrame:
        """Map each log to a status row based on that log alone."""
        event_time = F.col("create_date")
        return self._dated_logs(history_df).select(
            "user_id",
            event_time.alias("last_log_at"),
            F.when(F.col("is_exception"), event_time).alias("last_exception_at"),
            F.when(is_valid_reading(), event_time).alias("last_good_at"),
            F.when(is_valid_reading(), F.col("physical_odometer_km")).alias(
                "last_good_km"
            ),
        )

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_id, batch_df, _get_latest_status)


def _get_latest_status(statuses: DataFrame) -> DataFrame:
    latest_df = statuses.groupBy("user_id").agg(
        F.max("last_log_at").alias("last_log_at"),
        F.max("last_exception_at").alias("last_exception_at"),
        F.max(F.struct("last_good_at", "last_good_km")).alias("good"),
    )
    failed_at = F.col("last_exception_at")
    good_at = F.col("good.last_good_at")
    is_failing = F.coalesce(failed_at >= good_at, failed_at.isNotNull()).alias(
        "is_failing"
    )
    return latest_df.select(
        "user_id", "last_log_at", "last_exception_at", "good.*", is_failing
    )


class ExceptionBursts(TableJob):
    """Sessionizes each user's exceptions with a one-hour gap and reports one alert per burst.

    Runs of any size are stored, since a late exception can extend or merge them. Stored runs are
    split at midnight so that a batch only touches its own dates, and are merged again on read.
    """

    _SCHEMA = (
        "user_id bigint, log_date date, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "exceptions bigint, under_zero bigint"
    )

    @cached_property
    def _table(self) -> MergeTable:
        return MergeTable(
            self.spark, f"{self.folder}/bursts", self._SCHEMA, day="log_date"
        )

    def read(self) -> DataFrame:
        """Return one row per burst of at least three exceptions, including ongoing bursts."""
        bursts_df = _merge_adjacent_runs(self._table.read(), ["user_id"])
        return bursts_df.filter(F.col("exceptions") >= BURST_MIN_EXCEPTIONS)

    def _narrow(self, history_df: DataFrame) -> DataFrame:
        exceptions_df = self._dated_logs(history_df).filter("is_exception")
        return exceptions_df.select(
            "user_id", "log_date", "create_date", "is_under_zero"
        )

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # A gap-sized bucket cannot span two runs, so pre-aggregate by bucket to reduce hot keys.
        keys = ("user_id", "log_date")
        bucket = time_bucket(
            F.col("create_date"), int(BURST_GAP.total_seconds())
        ).alias("slice")
        runs_df = batch_df.groupBy(*keys, bucket).agg(
            F.min("create_date").alias("started_at"),
            F.max("create_date").alias("ended_at"),
            F.count("*").alias("exceptions"),
            F.count_if("is_under_zero").alias("under_zero"),
        )
        self._table.upsert(
            batch_id, runs_df.drop("slice"), lambda df: _merge_adjacent_runs(df, keys)
        )


def _merge_adjacent_runs(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge runs with the same key that overlap or are at most ``BURST_GAP`` apart."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs_df.withColumn(
            "follows_gap",
            F.col("started_at") > max_prior_end + interval_literal(BURST_GAP),
        )
        .withColumn("burst", F.count_if("follows_gap").over(window))
        .groupBy(*keys, "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_columns("exceptions", "under_zero"),
        )
        .drop("burst")
    )


class UnclearedFaults(TableJob):
    """Tracks raised faults that have no matching clear event within 24 hours.

    Clear events are stored too, since they can arrive before the matching raise event.
    """

    _MARK = ("user_id", "fault", "log_date", "create_date", "is_raise")
    _SCHEMA = (
        "user_id bigint, fault string, log_date date, create_date timestamp_ntz, "
        "is_raise boolean, is_open boolean"
    )

    @cached_property
    def _table(self) -> MergeTable:
        return MergeTable(
            self.spark, f"{self.folder}/faults", self._SCHEMA, day="log_date"
        )

    def read(self) -> DataFrame:
        """Return one row per uncleared raise event, including those less than 24 hours old."""
        open_faults_df = self._table.read().filter("is_open")
        return open_faults_df.select(
            "user_id", "fault", F.col("create_date").alias("raised_at")
        )

    def _narrow(self, history_df: DataFrame) -> DataFrame:
        fault_logs_df = self._dated_logs(history_df).filter(is_fault_log())
        events_df = fault_logs_df.withColumns(
            {"fault": fault_name(), "is_raise": is_fault_raise()}
        )
        return events_df.select(*self._MARK)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def build_updated_faults() -> DataFrame:
            incoming_df = checkpoint(batch_df.distinct())
            # A clear event can resolve faults raised on the same day or the previous day.
            affected_days_df = _get_days_with_offset(incoming_df, -1)
            existing_df = self._table.read_days_of(
                _get_days_with_offset(affected_days_df, 1)
            )
            events_df = incoming_df.unionByName(
                existing_df.select(*self._MARK)
            ).distinct()
            return _with_is_open(events_df).join(
                F.broadcast(affected_days_df), "log_date", "semi"
            )

        self._table.merge(batch_id, build_updated_faults)


def _get_days_with_offset(df: DataFrame, offset_days: int) -> DataFrame:
    """Return the distinct log dates in ``df`` plus those dates shifted by ``offset_days``."""
    dates = F.array("log_date", F.date_add("log_date", offset_days))
    return df.select(F.explode(dates).alias("log_date")).distinct()


def _with_is_open(events_df: DataFrame) -> DataFrame:
    """Add an ``is_open`` column that flags uncleared raise events.

    Only two clear events matter for a given day: that day's last, which resolves all its earlier
    raises, and the next day's first, which resolves raises in the preceding 24 hours.
    """
    join_keys = ("user_id", "fault", "log_date")
    event_time = F.col("create_date")
    is_same_day = F.col("days_later") == 0
    clear_bounds_df = (
        events_df.filter(~F.col("is_raise"))
        .withColumn("days_later", F.explode(F.lit([0, 1])))
        .withColumn("log_date", F.date_sub("log_date", "days_later"))
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(is_same_day, event_time)).alias("answered_until"),
            F.min(
                F.when(~is_same_day, event_time - interval_literal(timedelta(1)))
            ).alias("answered_from"),
        )
    )
    is_cleared = (event_time <= F.col("answered_until")) | (
        event_time >= F.col("answered_from")
    )
    is_open = F.col("is_raise") & ~F.coalesce(is_cleared, F.lit(False))
    return join_lookup(events_df, clear_bounds_df, join_keys).withColumn(
        "is_open", is_open
    )
