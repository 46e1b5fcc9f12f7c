"""Incremental loads into tables partitioned by log date, including late-arriving logs."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from odowatch.functions.clock import timestamp_literal
from odowatch.functions.counts import COUNT_COLUMNS, sum_columns
from odowatch.functions.flags import STANDARD_RULE, ExceptionRule
from odowatch.functions.periods import Period
from odowatch.plans.logs import filter_with_user_and_time, flag_logs
from odowatch.plans.report import build_report_from_counts
from odowatch.sources.batch_tables import AppendTable, MergeTable
from odowatch.sources.schemas import HISTORY


def split_into_arrival_batches(
    history: DataFrame, cutoffs: Sequence[date | datetime]
) -> dict[int, DataFrame]:
    """Split logs by ``received_at`` into batches numbered from 1, each ending before a cutoff.

    The last batch is unbounded. If the source is still receiving logs, use
    `filter_received_between` with an upper bound instead.
    """
    intervals = enumerate(pairwise([None, *cutoffs, None]), start=1)
    return {
        batch_no: filter_received_between(history, *bounds)
        for batch_no, bounds in intervals
    }


def filter_received_between(
    history: DataFrame, since: date | datetime | None, until: date | datetime | None
) -> DataFrame:
    """Return logs with ``received_at`` in ``[since, until)``. Pass None to omit either bound."""
    if since:
        history = history.filter(F.col("received_at") >= timestamp_literal(since))
    if until:
        history = history.filter(F.col("received_at") < timestamp_literal(until))
    return history


class BatchOrderError(ValueError):
    """Raised when a batch would overlap previously loaded logs or leave a gap."""


class LogStore:
    """Logs partitioned by date, with a quarantine for rows missing a user ID or timestamp."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            StructType([*HISTORY.schema])
            .add("log_date", "date")
            .add("reason", "string")
        )
        self.table = AppendTable(spark, folder, schema, day="log_date")

    def load(
        self, batch_no: int, history: DataFrame, until: datetime | None = None
    ) -> None:
        """Append a batch of raw logs unchanged, in one pass. Skip batches already loaded."""
        reasons = (
            F.when(F.isnull(name), f"missing_{name}")
            for name in ("user_id", "create_date")
        )
        batch = history.withColumns(
            {
                "log_date": F.col("create_date").cast("date"),
                "reason": F.nullif(F.concat_ws(",", *reasons), F.lit("")),
            }
        )
        self.table.append(batch_no, batch, _status(), note=until and until.isoformat())

    def logs(self, after_batch: int = -1) -> DataFrame:
        """Read valid logs from batches after ``after_batch`` (all batches by default)."""
        return (
            self.table.read_after(after_batch).filter(F.isnull("reason")).drop("reason")
        )

    def quarantine(self) -> DataFrame:
        """Read quarantined logs with their rejection ``reason``."""
        return self.table.read().filter(F.isnotnull("reason"))

    def summary(self) -> DataFrame:
        """Count stored and quarantined logs per batch and log date."""
        grouped = self.table.read().groupBy("batch_no", "log_date")
        return grouped.agg(
            F.count_if(F.isnull("reason")).alias("stored_logs"),
            F.count("reason").alias("quarantined_logs"),
        )

    def compact(self, run_date: date) -> list[str]:
        """Run `compact_history`, keeping quarantined logs in separate files."""
        return compact_history(self.table, run_date, _status())


def compact_history(
    table: AppendTable, run_date: date, split_by: Column | None = None
) -> list[str]:
    """Compact small files left by loads and late-arriving logs, and return the compacted dates.

    Skip undated logs and partitions in the trailing period, which still change every night.
    """
    return table.compact(Period.trailing(run_date).first_day, split_by)


def _status() -> Column:
    return F.when(F.isnull("reason"), "stored").otherwise("quarantined")


class DailyCounts:
    """Pre-aggregated counts per user, date and event type, for reporting on any period."""

    KEYS = ("user_id", "log_date", "event_type")
    SCHEMA = (
        "user_id bigint, log_date date, event_type string, logs bigint, exceptions bigint, "
        "under_zero bigint, first_batch bigint, last_batch bigint"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = MergeTable(spark, folder, self.SCHEMA, day="log_date")

    def merge(self, batch_no: int, logs: DataFrame) -> None:
        """Upsert counts from a batch of flagged logs. Skip batches already merged."""
        increments = filter_with_user_and_time(logs).selectExpr(
            *self.KEYS,
            "1L AS logs",
            "bigint(is_exception) AS exceptions",
            "bigint(is_under_zero) AS under_zero",
            f"{batch_no:d}L AS first_batch",
            f"{batch_no:d}L AS last_batch",
        )
        self.table.upsert(batch_no, increments, self._add_up)

    def read(self) -> DataFrame:
        """Read the counts, marking each row as inserted, updated or kept by the latest batch."""
        latest_batch_no = self.table.version().batch_no
        action = (
            F.when(F.col("first_batch") == latest_batch_no, "inserted")
            .when(F.col("last_batch") == latest_batch_no, "updated")
            .otherwise("kept")
        )
        return self.table.read().select(
            *self.KEYS, *COUNT_COLUMNS, action.alias("merge_action")
        )

    def report(self, period: Period, profiles: DataFrame) -> DataFrame:
        """Build the typed report for ``period`` from stored counts, without scanning raw logs."""
        return build_report_from_counts(self.table.read(period.days()), profiles)

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self.KEYS).agg(
            *sum_columns(*COUNT_COLUMNS),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )


class LoadedLogs:
    """The log store and daily counts maintained in ``folder`` by nightly loads."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = LogStore(spark, f"{folder}/logs")
        self.counts = DailyCounts(spark, f"{folder}/daily_counts")

    def load(
        self,
        history: DataFrame,
        until: datetime,
        since: datetime | None = None,
        rule: ExceptionRule = STANDARD_RULE,
    ) -> None:
        """Incrementally load new logs received before ``until``.

        Each batch starts at the previous batch's watermark, so ``since`` only sets the start of the
        initial load. The source is read once; counts are computed from the stored batch.
        """
        version = self.store.table.version()
        watermark = version.note and datetime.fromisoformat(version.note)
        if not watermark or until > watermark:
            if watermark and since not in (None, watermark):
                raise BatchOrderError(
                    f"the next batch must begin at {watermark}, not {since}"
                )
            batch = filter_received_between(history, watermark or since, until)
            self.store.load(max(1, version.batch_no + 1), batch, until)
        pending_logs = self.store.logs(after_batch=self.counts.table.version().batch_no)
        self.counts.merge(
            self.store.table.version().batch_no, flag_logs(pending_logs, rule)
        )
