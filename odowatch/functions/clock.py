"""Arithmetic on timezone-naive timestamps (TIMESTAMP_NTZ).

Log timestamps have no time zone. Spark's ``date_trunc`` and ``unix_micros`` would interpret them
in the session time zone and shift values that fall in a DST gap; these expressions do not.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
EPOCH = date(1970, 1, 1)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def interval_literal(duration: timedelta) -> Column:
    """Return ``duration`` as an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def micros_between(start: Column, end: Column) -> Column:
    """Return the whole microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def hours_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional hours."""
    return micros_between(start, end) / (SECONDS_PER_HOUR * MICROS_PER_SECOND)


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket for ``timestamp``, counted from the epoch."""
    micros = micros_between(timestamp_literal(EPOCH), timestamp)
    return F.call_function("div", micros, F.lit(bucket_seconds * MICROS_PER_SECOND))


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))
