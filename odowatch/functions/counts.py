"""Aggregate expressions for the three counts used in every report."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_COLUMNS = ("logs", "exceptions", "under_zero")


def log_counts() -> list[Column]:
    """Return the total, exception and negative-exception count aggregates for flagged logs."""
    return [
        F.expr("count(*) AS logs"),
        F.expr("count_if(is_exception) AS exceptions"),
        F.expr("count_if(is_under_zero) AS under_zero"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
