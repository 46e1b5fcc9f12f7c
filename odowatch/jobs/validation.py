"""Data quality checks to run on the source tables before building reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odowatch.functions.counts import sum_if
from odowatch.functions.flags import is_missing


class InvalidKeyError(ValueError):
    """Raised when a join key is null or duplicated, which would drop or duplicate rows."""


def require_unique_ids(rows: DataFrame, table: str) -> None:
    """Raise `InvalidKeyError` unless every row has a unique, non-null ``id``."""
    invalid_ids = (
        rows.groupBy("id").agg(F.count("*").alias("rows")).filter(_is_invalid_id())
    )
    count, example = invalid_ids.agg(F.sum("rows"), F.min("id")).first()
    if count:
        raise InvalidKeyError(
            f"{table}: {count} rows have a null or repeated id, such as {example}"
        )


def check_sources(
    history: DataFrame, users: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row per data quality check, with ``checked`` and ``failed`` row counts.

    Rows are aggregated by key before referential integrity checks, so a hot key is looked up once.
    """
    logs_by_user = _count_by(
        history,
        "user_id",
        null_user=F.isnull("user_id"),
        null_type=F.isnull("event_type"),
        null_date=F.isnull("create_date"),
        missing_reading=is_missing(),
        future_date=F.col("create_date") > F.col("received_at"),
    )
    users_by_id = _count_by(users, "id", missing_email=_is_blank("email"))
    accounts_by_id = _count_by(accounts, "id", missing_name=_is_blank("name"))
    results = [
        _check_references(logs_by_user, users, "unknown_user"),
        _check_references(_count_by(users, "account_id"), accounts, "unknown_account"),
        _summarize_checks(users_by_id, "bad_user_id", _is_invalid_id()),
        _summarize_checks(accounts_by_id, "bad_account_id", _is_invalid_id()),
    ]
    return reduce(DataFrame.unionByName, results)


def _is_blank(column: str) -> Column:
    return F.isnull(column) | (F.col(column) == "")


def _is_invalid_id() -> Column:
    return F.isnull("id") | (F.col("rows") > 1)


def _count_by(df: DataFrame, key: str, **checks: Column) -> DataFrame:
    """Group by ``key`` (aliased to ``id``) and count total ``rows`` and failures per check."""
    failure_counts = (
        F.count_if(condition).alias(name) for name, condition in checks.items()
    )
    return df.groupBy(F.col(key).alias("id")).agg(
        F.count("*").alias("rows"), *failure_counts
    )


def _check_references(
    counts: DataFrame, parent_df: DataFrame, check_name: str
) -> DataFrame:
    parent_ids = parent_df.select("id").distinct().withColumn("is_known", F.lit(True))
    is_orphan = F.isnotnull("id") & F.isnull("is_known")
    return _summarize_checks(
        counts.join(parent_ids, "id", "left"), check_name, is_orphan
    )


def _summarize_checks(
    counts: DataFrame, key_check_name: str, is_invalid_key: Column
) -> DataFrame:
    """Return one summary row per row-level check in ``counts``, plus one for the key-level check."""
    row_checks = [
        name for name in counts.columns if name not in ("id", "rows", "is_known")
    ]
    totals = counts.agg(
        F.sum("rows").alias("checked"),
        sum_if(is_invalid_key, F.col("rows")).alias(key_check_name),
        *(F.sum(name).alias(name) for name in row_checks),
    )
    return (
        totals.fillna(0)
        .unpivot("checked", None, "check_name", "failed")
        .select("check_name", "checked", "failed")
    )
