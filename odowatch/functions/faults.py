"""Column expressions for the events that raise and clear device faults."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each event type that raises an odometer link fault to the event type that clears it.
CLEARING_TYPES = {
    "DiagSync": "DiagSyncClear",
    "DiagMissing": "DiagMissingClear",
    "MalSync": "MalSyncClear",
}


def is_fault_raise() -> Column:
    """Return whether the log raises a fault."""
    return F.col("event_type").isin(*CLEARING_TYPES)


def is_fault_log() -> Column:
    """Return whether the log raises or clears a fault."""
    return F.col("event_type").isin(*CLEARING_TYPES, *CLEARING_TYPES.values())


def fault_name() -> Column:
    """Return a fault log's event type without the ``Clear`` suffix."""
    return F.substring_index("event_type", "Clear", 1)
