"""Base classes for streaming jobs: output folder, checkpointing and query startup.

Logs arrive up to weeks late and none may be dropped, so no watermark could safely evict entries
from Spark's state store. Jobs keep their state in their own Parquet tables instead. Each
micro-batch is reduced first, touches only the affected dates, and is committed under its batch ID,
which makes replays idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from odowatch.functions.flags import STANDARD_RULE, ExceptionRule
from odowatch.plans.logs import filter_with_user_and_time, flag_logs
from odowatch.sources.tables import ParquetSource


class StreamJob(ABC):
    """A job that streams logs from ``source``, with its checkpoint and output in ``folder``."""

    def __init__(
        self, source: ParquetSource, folder: str, rule: ExceptionRule = STANDARD_RULE
    ) -> None:
        self.source = source
        self.spark = source.spark
        self.folder = folder
        self.rule = rule

    def start(
        self, every: str | None = None, files_per_batch: int = 10_000
    ) -> StreamingQuery:
        """Start the query, resuming from the folder's checkpoint if there is one.

        ``every`` is the processing-time trigger interval, such as ``"10 minutes"``. If omitted,
        the query processes the currently available files and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(self.source.history_stream(files_per_batch)).trigger(
            **trigger
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all logs processed so far."""

    @abstractmethod
    def _writer(self, history_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


class TableJob(StreamJob):
    """A streaming job that writes each micro-batch to its tables using ``foreachBatch``."""

    def _writer(self, history_df: DataFrame) -> DataStreamWriter:
        return self._narrow(history_df).writeStream.foreachBatch(self._absorb)

    def _dated_logs(self, history_df: DataFrame) -> DataFrame:
        return filter_with_user_and_time(flag_logs(history_df, self.rule))

    @abstractmethod
    def _narrow(self, history_df: DataFrame) -> DataFrame:
        """Filter and project the input. Only operations here can be pushed down to the scan."""

    @abstractmethod
    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one filtered and projected micro-batch to the job's tables."""
