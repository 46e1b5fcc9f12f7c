"""Predicates for flagging exceptions and validating odometer readings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display value for a missing event type, account or ratio.
PLACEHOLDER = "-"

# Event types that clear a fault. They count as logs but never as exceptions.
EXCLUDED_TYPES = ("DiagSyncClear", "DiagMissingClear", "MalSyncClear")


def filled_event_type() -> Column:
    """Return the event type, with nulls replaced by the placeholder."""
    return F.coalesce("event_type", F.lit(PLACEHOLDER))


def is_valid_reading(column: str = "physical_odometer_km") -> Column:
    """Return whether a reading is finite and positive. Spark orders NaN above infinity."""
    return F.expr(
        f"{column} IS NOT NULL AND {column} > 0 AND {column} < double('infinity')"
    )


def is_missing(column: str = "physical_odometer_km") -> Column:
    """Return whether a reading is null or NaN."""
    return F.isnull(column) | F.isnan(column)


@dataclass(frozen=True)
class ExceptionRule:
    """Flags logs with an eligible event type and a physical reading at or below the threshold.

    Event types are matched exactly. Missing readings are not exceptions, and flags are never null.
    """

    excluded_types: tuple[str, ...] = EXCLUDED_TYPES
    threshold_km: float = 0.0

    def is_eligible(self) -> Column:
        """Return whether the log's event type is not excluded."""
        return ~filled_event_type().isin(*self.excluded_types)

    def is_exception(self) -> Column:
        """Return whether the log is an exception."""
        return self._eligible_with(f"physical_odometer_km <= {self.threshold_km}D")

    def is_under_zero(self) -> Column:
        """Return whether the log is an exception with a negative reading. -0.0 counts as zero."""
        if self.threshold_km < 0:
            return self.is_exception()
        return self._eligible_with("physical_odometer_km < 0")

    def _eligible_with(self, predicate: str) -> Column:
        return (
            F.expr(f"physical_odometer_km IS NOT NULL AND {predicate}")
            & self.is_eligible()
        )


STANDARD_RULE = ExceptionRule()
