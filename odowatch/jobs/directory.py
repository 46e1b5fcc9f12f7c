"""Build the user directory and user version history (SCD Type 2) from saved snapshots."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odowatch.functions.literals import look_up_day
from odowatch.sources.batch_tables import MergeTable
from odowatch.sources.stored import collect_distinct_dates, read_parquet_or_empty

USER_DETAILS = ("first_name", "last_name", "email", "account_id")


class UserDirectory:
    """The latest record per user. Users are soft-deleted so old logs still resolve to a name."""

    SCHEMA = (
        "user_id bigint, first_name string, last_name string, email string, account_id bigint, "
        "first_seen date, last_seen date, is_deleted boolean"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(spark, path, self.SCHEMA)

    def merge(self, user_extracts: DataFrame) -> None:
        """Upsert users from full snapshots and soft-delete those missing from the latest one.

        The latest record per user is kept, so any number of snapshots can be merged in one pass,
        and the merge is idempotent and order-independent.
        """
        user_records = user_extracts.select(
            F.col("id").alias("user_id"),
            *USER_DETAILS,
            F.col("extract_date").alias("first_seen"),
            F.col("extract_date").alias("last_seen"),
        )
        self.table.upsert(
            self.table.version().batch_no + 1, user_records, _get_latest_user_records
        )

    def read(self) -> DataFrame:
        """Read the user directory table."""
        return self.table.read()


def _get_latest_user_records(sightings: DataFrame) -> DataFrame:
    latest_snapshot_date = sightings.agg(F.max("last_seen")).scalar()
    users = sightings.groupBy("user_id").agg(
        F.max_by(F.struct(*USER_DETAILS), "last_seen").alias("details"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    is_deleted = (F.col("last_seen") < latest_snapshot_date).alias("is_deleted")
    return users.select("user_id", "details.*", "first_seen", "last_seen", is_deleted)


def build_user_versions(user_extracts: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows by collapsing consecutive snapshots with unchanged user details.

    A version is valid from its first snapshot until the one after its last, so absence from a
    snapshot closes it. Rows are deduplicated first, leaving at most one per user and snapshot.
    """
    next_snapshot_dates = dict(
        pairwise(collect_distinct_dates(user_extracts, "extract_date"))
    )
    user_records = user_extracts.distinct().select(
        F.col("id").alias("user_id"),
        F.struct(*USER_DETAILS).alias("details"),
        F.col("extract_date").alias("valid_from"),
        look_up_day(next_snapshot_dates, F.col("extract_date")).alias("valid_to"),
    )
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    is_same_version = F.lag("details").over(user_window).eqNullSafe(
        F.col("details")
    ) & (F.lag("valid_to").over(user_window).eqNullSafe(F.col("valid_from")))
    return (
        user_records.withColumn("is_change", ~is_same_version)
        .withColumn("version_no", F.count_if("is_change").over(user_window))
        .groupBy("user_id", "version_no", *(f"details.{name}" for name in USER_DETAILS))
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )


def store_user_versions(user_extracts: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``versions`` table in ``output_dir`` and return it."""
    versions = build_user_versions(user_extracts)
    path = f"{output_dir}/versions"
    versions.write.parquet(path, mode="overwrite")
    return read_parquet_or_empty(versions.sparkSession, path, versions.schema)
