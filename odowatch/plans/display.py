"""Report formatting for display: sorting, row numbers, column labels and percentages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odowatch.functions.flags import PLACEHOLDER, filled_event_type
from odowatch.functions.formats import percent
from odowatch.operators.numbering import ROW_INDEX, with_row_index

# Published report columns in output order, mapped to their header labels.
LABELS = {
    "email": "Email",
    "account_name": "Account name",
    "first_name": "First name",
    "last_name": "Last name",
    "logs": "Logs",
    "exceptions": "Exceptions",
    "exceptions_pct": "Exceptions/Logs",
    "under_zero": "Exceptions under zero",
    "under_zero_pct": "Except UnZero/Logs",
    "event_type": "Exceptions type",
    "type_count": "Exceptions type num",
    "type_pct": "Exceptions Type/Logs",
}

# The only row published for a period without logs. It has no account or under-zero columns.
PLACEHOLDER_ROW = {
    "email": "-",
    "first_name": "-",
    "last_name": "-",
    "logs": 0,
    "exceptions": 0,
    "exceptions_pct": "-",
    "event_type": "-",
    "type_count": "0",
    "type_pct": "-",
}


def sort_report(report: DataFrame) -> DataFrame:
    """Sort a typed report by user, then by event type in code point order."""
    return report.orderBy("user_id", "event_type")


def with_display_values(report: DataFrame) -> DataFrame:
    """Add the three percentage columns and format the event type and its count as strings.

    All percentages are relative to the user's log count. The placeholder type shows no count,
    whether it represents a user without exceptions or exceptions without a type.
    """
    log_count = F.col("logs")
    type_count = F.col("type_count")
    has_type = filled_event_type() != PLACEHOLDER
    return report.withColumns(
        {
            "exceptions_pct": percent(F.col("exceptions"), log_count),
            "under_zero_pct": percent(F.col("under_zero"), log_count),
            "event_type": filled_event_type(),
            "type_count": F.when(has_type, type_count.cast("string")).otherwise(
                PLACEHOLDER
            ),
            "type_pct": F.when(has_type, percent(type_count, log_count)).otherwise(
                PLACEHOLDER
            ),
        }
    )


def build_display_report(report: DataFrame) -> DataFrame:
    """Format a typed report for publishing, with a row index and the twelve display columns."""
    indexed_report = with_row_index(sort_report(report))
    return with_display_values(indexed_report).select(ROW_INDEX, *LABELS)


def build_placeholder_report(spark: SparkSession) -> DataFrame:
    """Build the single-row report published for a period without logs."""
    literal_cols = (
        F.lit(value).cast("bigint" if isinstance(value, int) else "string").alias(name)
        for name, value in PLACEHOLDER_ROW.items()
    )
    return spark.range(1, numPartitions=1).select(
        F.col("id").alias(ROW_INDEX), *literal_cols
    )


def apply_column_labels(display_report: DataFrame) -> DataFrame:
    """Rename the display columns to their header labels."""
    return display_report.withColumnsRenamed(LABELS)
