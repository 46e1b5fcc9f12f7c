"""Read, flag, filter and count the logs used by every report and analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odowatch.functions.counts import log_counts
from odowatch.functions.flags import STANDARD_RULE, ExceptionRule, filled_event_type
from odowatch.functions.periods import Period
from odowatch.sources.tables import ParquetSource


def flag_logs(history: DataFrame, rule: ExceptionRule = STANDARD_RULE) -> DataFrame:
    """Fill null event types, and add ``log_date`` and the rule's three flags. No row is dropped."""
    return history.withColumns(
        {
            "event_type": filled_event_type(),
            "log_date": F.col("create_date").cast("date"),
            "is_eligible": rule.is_eligible(),
            "is_exception": rule.is_exception(),
            "is_under_zero": rule.is_under_zero(),
        }
    )


def read_logs(spark: SparkSession, data_dir: str, *periods: Period) -> DataFrame:
    """Read Parquet logs for ``periods`` (all logs if omitted), flagged with the standard rule."""
    return flag_logs(ParquetSource(spark, data_dir).history(*periods))


def filter_with_user(logs: DataFrame) -> DataFrame:
    """Return logs with a non-null ``user_id``."""
    return logs.filter(F.isnotnull("user_id"))


def filter_with_user_and_time(logs: DataFrame) -> DataFrame:
    """Return logs with a non-null ``user_id`` and ``create_date``."""
    return logs.filter(F.isnotnull("user_id") & F.isnotnull("create_date"))


def count_per_user(logs: DataFrame) -> DataFrame:
    """Count ``logs``, ``exceptions`` and ``under_zero`` per user."""
    return filter_with_user(logs).groupBy("user_id").agg(*log_counts())


def count_per_user_day(logs: DataFrame) -> DataFrame:
    """Count ``logs``, ``exceptions`` and ``under_zero`` per user and ``log_date``."""
    return (
        filter_with_user_and_time(logs)
        .groupBy("user_id", "log_date")
        .agg(*log_counts())
    )
