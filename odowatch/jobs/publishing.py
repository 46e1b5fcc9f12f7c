"""Publish reports as formatted CSV and verify that they are ready for delivery."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from odowatch.functions.counts import COUNT_COLUMNS
from odowatch.functions.periods import Period
from odowatch.jobs.incremental import LoadedLogs
from odowatch.operators.numbering import ROW_INDEX
from odowatch.plans import display
from odowatch.plans.report import build_exception_report
from odowatch.sources.csv_files import (
    is_complete,
    read_csv,
    max_records_per_part,
    write_csv,
)
from odowatch.sources.stored import create_empty_df


@dataclass(frozen=True)
class ReportKind:
    """A report definition: its name, the title used in its file name, and its reporting period."""

    name: str
    title: str
    period: Callable[[date], Period]

    def path(self, folder: str, run_date: date) -> str:
        """Return the output path, named for the run date regardless of the reporting period."""
        return f"{folder}/{run_date} {self.title}.csv"


TRAILING = ReportKind("trailing", "Last 7 days activity users", Period.trailing)
DAILY = ReportKind("daily", "activity users", Period.previous_day)
NIGHTLY_REPORTS = (TRAILING, DAILY)


@dataclass(frozen=True)
class PublishedReport:
    """Metadata for a published report."""

    kind: ReportKind
    path: str
    is_placeholder: bool


class MissingReportError(RuntimeError):
    """Raised when a report due for delivery is missing or incomplete."""


def publish_report(
    kind: ReportKind, logs: DataFrame, profiles: DataFrame, run_date: date, folder: str
) -> PublishedReport:
    """Publish a report from flagged logs, overwriting any previous version for the run date.

    If the period has no logs, write a placeholder so that recipients still receive a file.
    """
    period_logs = logs.filter(kind.period(run_date).covers_log())
    if period_logs.isEmpty():
        return publish_placeholder(logs.sparkSession, kind, run_date, folder)
    return publish_typed(
        kind, build_exception_report(period_logs, profiles), run_date, folder
    )


def publish_from_counts(
    kind: ReportKind,
    loaded_logs: LoadedLogs,
    profiles: DataFrame,
    run_date: date,
    folder: str,
) -> PublishedReport:
    """Write the same output as `publish_report` from stored counts, without scanning raw logs."""
    period = kind.period(run_date)
    if loaded_logs.store.table.is_empty(period.days()):
        return publish_placeholder(profiles.sparkSession, kind, run_date, folder)
    return publish_typed(
        kind, loaded_logs.counts.report(period, profiles), run_date, folder
    )


def publish_typed(
    kind: ReportKind, report: DataFrame, run_date: date, folder: str
) -> PublishedReport:
    """Format a typed report for display and write it as CSV."""
    path = kind.path(folder, run_date)
    display_df = display.build_display_report(report)
    write_csv(
        display.apply_column_labels(display_df), path, max_records_per_part(display_df)
    )
    return PublishedReport(kind, path, is_placeholder=False)


def publish_placeholder(
    spark: SparkSession, kind: ReportKind, run_date: date, folder: str
) -> PublishedReport:
    """Write a placeholder report for a period with no logs."""
    path = kind.path(folder, run_date)
    write_csv(
        display.apply_column_labels(display.build_placeholder_report(spark)), path
    )
    return PublishedReport(kind, path, is_placeholder=True)


def get_delivery_paths(
    spark: SparkSession,
    run_date: date,
    folder: str,
    kinds: Iterable[ReportKind] = NIGHTLY_REPORTS,
) -> list[str]:
    """Return the report paths for a run date. Raise `MissingReportError` unless all are complete."""
    paths = [kind.path(folder, run_date) for kind in kinds]
    missing = [path for path in paths if not is_complete(spark, path)]
    if missing:
        raise MissingReportError(f"report not generated: {', '.join(missing)}")
    return paths


def read_published(
    spark: SparkSession, reports: Iterable[PublishedReport], columns: Iterable[str]
) -> DataFrame:
    """Read and union published reports that have the display ``columns``, tagged by report name."""
    schema = StructType()
    for name in columns:
        schema.add(name, "long" if name in COUNT_COLUMNS else "string")
    metadata_schema = StructType().add("report", "string").add(ROW_INDEX, "long")
    combined = create_empty_df(spark, StructType([*metadata_schema, *schema]))
    for report in reports:
        report_df = read_csv(spark, report.path, schema, display.LABELS)
        combined = combined.unionByName(
            report_df.withColumn("report", F.lit(report.kind.name))
        )
    # A published event_type is never null, so an empty CSV field represents an empty string.
    return combined.fillna("", "event_type")
