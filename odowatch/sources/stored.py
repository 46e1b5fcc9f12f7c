"""Plain partitioned Parquet tables. Writes overwrite whole partitions, so they are idempotent."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from odowatch.sources import files

# Parquet readers skip names that begin with an underscore.
_DONE_MARKER_PREFIX = "_done-"


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    target_partitions: Iterable[str] = (),
) -> None:
    """Overwrite the partitions present in ``df``, leaving the others unchanged.

    Any ``target_partitions``, such as ``run_date=2024-01-20``, that receive no rows are truncated.
    Rebalancing spreads a large partition over many tasks and keeps a small one in a single file.
    """
    if not partition_cols:
        raise ValueError(f"{path} must be partitioned, or all of it would be replaced")
    spark = df.sparkSession
    list_files = partial(files.part_files, spark)
    files_before = {
        folder: list_files(folder)
        for folder in (f"{path}/{name}" for name in target_partitions)
    }

    writer = df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")

    for folder, old_files in files_before.items():
        if old_files and list_files(folder) == old_files:
            create_empty_df(spark, df.drop(*partition_cols).schema).write.parquet(
                folder, mode="overwrite"
            )


def read_parquet_or_empty(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partitions: Iterable[str] | None = None,
) -> DataFrame:
    """Read a Parquet table or selected ``partitions``. Return an empty DataFrame if none exist."""
    requested_paths = (
        [path] if partitions is None else [f"{path}/{name}" for name in partitions]
    )
    existing_paths = [
        folder for folder in requested_paths if files.exists(spark, folder)
    ]
    if not existing_paths:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*existing_paths).select(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def collect_distinct_dates(
    df: DataFrame, date_col: str = "log_date"
) -> list[date | None]:
    """Collect a column's distinct dates, sorted. Low date cardinality keeps the result small."""
    days = (row[0] for row in df.select(date_col).distinct().collect())
    return sorted(days, key=lambda day: day or date.min)


@dataclass(frozen=True)
class CompletionLedger:
    """Tracks completed units of work with one marker file each."""

    spark: SparkSession
    folder: str

    def record(self, work_unit: object) -> None:
        """Mark ``work_unit`` as complete."""
        files.touch(self.spark, f"{self.folder}/{_DONE_MARKER_PREFIX}{work_unit}")

    def __contains__(self, work_unit: object) -> bool:
        return files.exists(
            self.spark, f"{self.folder}/{_DONE_MARKER_PREFIX}{work_unit}"
        )
