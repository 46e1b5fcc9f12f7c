"""Jobs that ingest, archive, reconcile and replay log snapshots from past nightly runs."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from odowatch.functions.counts import log_counts
from odowatch.functions.flags import STANDARD_RULE, ExceptionRule
from odowatch.functions.literals import look_up_day
from odowatch.functions.periods import LOOKBACK_DAYS
from odowatch.plans.logs import flag_logs, filter_with_user
from odowatch.sources.extract_lines import parse_lines, get_valid_logs
from odowatch.sources.schemas import EXTRACT_LINES, LOG_COLUMNS, LOG_SCHEMA
from odowatch.sources.stored import (
    collect_distinct_dates,
    read_parquet_or_empty,
    overwrite_partitions,
)
from odowatch.workspace import materialize

VALID, QUARANTINED = "valid", "quarantined"

_INGESTED_SCHEMA = StructType([*EXTRACT_LINES.schema, *LOG_SCHEMA]).add(
    "reject_reason", "string"
)
_ARCHIVE_SCHEMA = (
    StructType([*LOG_SCHEMA]).add("extract_date", "date").add("log_date", "date")
)


def ingest(lines: DataFrame, path: str) -> None:
    """Parse snapshot lines into two tables, ``status=valid`` and ``status=quarantined``.

    Both are written under ``path`` in one pass, partitioned by ``extract_date``. Only quarantined
    rows retain the raw line text. Re-ingesting a snapshot overwrites its partitions.
    """
    is_valid = F.isnull("reject_reason")
    parsed_lines = parse_lines(lines).withColumns(
        {
            "status": F.when(is_valid, VALID).otherwise(QUARANTINED),
            "line_text": F.when(~is_valid, F.col("line_text")),
        }
    )
    partitions = [
        f"status={status}/extract_date={day}"
        for day in collect_distinct_dates(lines, "extract_date")
        for status in (VALID, QUARANTINED)
    ]
    overwrite_partitions(parsed_lines, path, ["status", "extract_date"], partitions)


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid and quarantined lines written by `ingest`."""
    return read_parquet_or_empty(spark, path, _INGESTED_SCHEMA)


def merge_into_archive(lines: DataFrame, path: str) -> None:
    """Merge complete snapshots into the archive at ``path``, partitioned by ``log_date``.

    The latest snapshot containing a date overwrites that partition; other partitions are unchanged.
    The merge is idempotent, and snapshots can be merged in any order, together or separately.
    """
    logs = get_valid_logs(lines).withColumn(
        "log_date", F.col("create_date").cast("date")
    )
    incoming = materialize(logs.filter(F.isnotnull("log_date")))
    partitions = (f"log_date={day}" for day in collect_distinct_dates(incoming))
    combined = incoming.unionByName(
        read_parquet_or_empty(lines.sparkSession, path, _ARCHIVE_SCHEMA, partitions)
    )
    latest_extracts = combined.groupBy("log_date").agg(
        F.max("extract_date").alias("extract_date")
    )
    latest_logs = incoming.join(
        F.broadcast(latest_extracts), ["log_date", "extract_date"], "semi"
    )
    overwrite_partitions(latest_logs, path, ["log_date"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the logs written by `merge_into_archive`."""
    return read_parquet_or_empty(spark, path, _ARCHIVE_SCHEMA)


def reconcile_snapshots(lines: DataFrame) -> DataFrame:
    """Count unchanged, added and removed logs per overlapping date of consecutive snapshots.

    Comparing each log's occurrence counts avoids a many-to-many join between duplicates.
    """
    next_dates = dict(pairwise(collect_distinct_dates(lines, "extract_date")))
    prev_dates = {later: earlier for earlier, later in next_dates.items()}
    extract_date = F.col("extract_date")
    is_later = F.col("is_later")
    overlapping_logs = (
        get_valid_logs(lines)
        .withColumn("is_later", F.explode(F.lit([True, False])))
        .withColumns(
            {
                "previous_date": F.when(
                    is_later, look_up_day(prev_dates, extract_date)
                ).otherwise(extract_date),
                "extract_date": F.when(is_later, extract_date).otherwise(
                    look_up_day(next_dates, extract_date)
                ),
                "log_date": F.col("create_date").cast("date"),
            }
        )
        .filter(F.col("log_date").between(_first_day(), F.col("previous_date")))
    )
    keys = ("extract_date", "log_date", "previous_date")
    occurrence_counts = overlapping_logs.groupBy(*keys, *LOG_COLUMNS).agg(
        F.count_if(~is_later).alias("before"), F.count_if(is_later).alias("after")
    )
    unchanged = F.least("before", "after")
    return occurrence_counts.groupBy(*keys).agg(
        F.sum(unchanged).alias("unchanged"),
        F.sum(F.col("after") - unchanged).alias("added"),
        F.sum(F.col("before") - unchanged).alias("removed"),
    )


def replay_totals(lines: DataFrame, rule: ExceptionRule = STANDARD_RULE) -> DataFrame:
    """Recompute the trailing report's per-user totals for each snapshot."""
    logs = filter_with_user(flag_logs(get_valid_logs(lines), rule))
    period_logs = logs.filter(
        F.col("log_date").between(_first_day(), F.col("extract_date"))
    )
    return period_logs.groupBy("extract_date", "user_id").agg(*log_counts())


def _first_day() -> Column:
    """Return the start date of the lookback window for ``extract_date``."""
    return F.date_sub("extract_date", LOOKBACK_DAYS)
