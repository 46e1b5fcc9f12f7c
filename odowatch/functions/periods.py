"""Reporting periods: calendar date ranges derived from a run date."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from odowatch.functions.clock import timestamp_literal

# The report titled "Last 7 days" covers the run date and the eight days before it.
LOOKBACK_DAYS = 8
PERIOD_DAYS = LOOKBACK_DAYS + 1


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first_day`` to ``last_day``."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"period ends on {self.last_day}, before its start {self.first_day}"
            )

    @classmethod
    def trailing(cls, run_date: date, lookback_days: int = LOOKBACK_DAYS) -> Period:
        """Return the trailing report's period, ending on ``run_date``."""
        return cls(run_date - timedelta(lookback_days), run_date)

    @classmethod
    def previous_day(cls, run_date: date) -> Period:
        """Return the daily report's period: the day before ``run_date``."""
        day = run_date - timedelta(1)
        return cls(day, day)

    @classmethod
    def spanning(cls, periods: Iterable[Period]) -> Period:
        """Return the shortest period that covers all ``periods``."""
        bounds = [
            day for period in periods for day in (period.first_day, period.last_day)
        ]
        return cls(min(bounds), max(bounds))

    @classmethod
    def runs_of(cls, days: Iterable[date]) -> list[Period]:
        """Group ``days`` into the fewest periods of consecutive dates."""
        periods = []
        for day in sorted(set(days)):
            is_consecutive = periods and (day - periods[-1].last_day).days == 1
            periods.append(cls(periods.pop().first_day if is_consecutive else day, day))
        return periods

    def days(self) -> list[date]:
        """Return every date in the period, in ascending order."""
        num_days = (self.last_day - self.first_day).days + 1
        return [self.first_day + timedelta(offset) for offset in range(num_days)]

    def preceding(self) -> Period:
        """Return the period of the same length immediately before this one."""
        duration = timedelta(len(self.days()))
        return Period(self.first_day - duration, self.last_day - duration)

    def start(self) -> Column:
        """Return the inclusive start timestamp."""
        return timestamp_literal(self.first_day)

    def end(self) -> Column:
        """Return the exclusive end timestamp."""
        return timestamp_literal(self.last_day + timedelta(1))

    def covers_day(self, column: str) -> Column:
        """Return whether the date in ``column`` is in the period."""
        return F.col(column).between(self.first_day, self.last_day)

    def covers_log(self) -> Column:
        """Return whether a log is in the period. Uses the raw column for predicate pushdown."""
        create_date = F.col("create_date")
        return (create_date >= self.start()) & (create_date < self.end())


def trailing_run_dates(day: Column) -> Column:
    """Return an array of the run dates whose trailing period covers ``day``."""
    return F.array(*(F.date_add(day, offset) for offset in range(PERIOD_DAYS)))
