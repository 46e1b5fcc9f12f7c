"""Entry points that run the streaming jobs on a folder of Parquet tables.

Each query streams all available data from the log table, writes its checkpoint and tables to a
new folder under ``spark.checkpoint.dir``, and returns the job's result.
"""

from pyspark.sql import DataFrame, SparkSession

from odowatch.sources.tables import ParquetSource
from odowatch.streaming.counts import DailyReports, HourlyCounts, TrailingAccounts
from odowatch.streaming.devices import ExceptionBursts, OdometerStatus, UnclearedFaults
from odowatch.streaming.feeds import DistinctLogs, ExceptionFeed
from odowatch.streaming.job import StreamJob
from odowatch.workspace import new_folder_path


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exception report for each day, including late-arriving logs."""
    return _run_to_completion(DailyReports, spark, data_dir)


def stream_trailing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-account counts over the trailing period of each run date."""
    return _run_to_completion(TrailingAccounts, spark, data_dir)


def stream_hourly_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of on-time logs (received within 24 hours) and late logs."""
    return _run_to_completion(HourlyCounts, spark, data_dir)


def stream_exception_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the support feed of exceptions enriched with user contact details."""
    return _run_to_completion(ExceptionFeed, spark, data_dir)


def stream_dedup_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logs with repeated and resent rows deduplicated."""
    return _run_to_completion(DistinctLogs, spark, data_dir)


def stream_odometer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest valid reading and whether the device is currently failing."""
    return _run_to_completion(OdometerStatus, spark, data_dir)


def stream_exception_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each burst of a user's closely spaced exceptions."""
    return _run_to_completion(ExceptionBursts, spark, data_dir)


def stream_uncleared_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each fault that was not cleared within 24 hours."""
    return _run_to_completion(UnclearedFaults, spark, data_dir)


def _run_to_completion(
    kind: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = kind(ParquetSource(spark, data_dir), new_folder_path(spark, "stream"))
    job.start().awaitTermination()
    return job.read()
