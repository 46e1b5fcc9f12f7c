"""Device-reported fault episodes and attribution of exceptions to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odowatch.functions.counts import sum_if
from odowatch.functions.faults import (
    CLEARING_TYPES,
    fault_name,
    is_fault_log,
    is_fault_raise,
)
from odowatch.operators.timeline import with_neighbours
from odowatch.plans.logs import filter_with_user_and_time


def build_fault_episodes(logs: DataFrame) -> DataFrame:
    """Build fault episodes from raise and clear events. Open episodes have a null ``cleared_at``.

    Raise events sort first on timestamp ties. Those that share the same next clear event form one
    episode, and clear events with no matching raise are ignored.
    """
    fault_events = (
        filter_with_user_and_time(logs)
        .filter(is_fault_log())
        .select(
            "user_id",
            fault_name().alias("fault"),
            "create_date",
            (~is_fault_raise()).alias("is_clear"),
            F.when(~is_fault_raise(), F.col("create_date")).alias("clear_at"),
        )
    )
    return (
        with_neighbours(
            fault_events,
            ["user_id", "fault"],
            ["create_date", "is_clear"],
            ["clear_at"],
        )
        .filter(~F.col("is_clear"))
        .groupBy("user_id", "fault", F.col("next_clear_at").alias("cleared_at"))
        .agg(F.min("create_date").alias("opened_at"), F.sum("copies").alias("raises"))
        .select("user_id", "fault", "opened_at", "cleared_at", "raises")
    )


def attribute_exceptions_to_faults(logs: DataFrame) -> DataFrame:
    """Count each affected user's exceptions inside and outside reported fault episodes.

    An exception is explained if the latest event for any fault is a raise. On timestamp ties,
    raises sort before exceptions and clears after them, so both episode bounds are inclusive.
    """
    event_type = F.col("event_type")
    fault_flags = [
        F.when(event_type == fault, True)
        .when(event_type == clear_type, False)
        .alias(fault)
        for fault, clear_type in CLEARING_TYPES.items()
    ]
    tiebreaker = (
        F.when(is_fault_raise(), 0).when(is_fault_log(), 2).otherwise(1).alias("turn")
    )
    events = (
        filter_with_user_and_time(logs)
        .filter(F.col("is_exception") | is_fault_log())
        .select("user_id", "create_date", tiebreaker, "is_exception", *fault_flags)
    )
    timeline = with_neighbours(
        events, ["user_id"], ["create_date", "turn"], list(CLEARING_TYPES)
    )
    has_active_fault = F.greatest(
        F.col("turn") == 0, *(f"previous_{fault}" for fault in CLEARING_TYPES)
    )
    return (
        timeline.filter("is_exception")
        .groupBy("user_id")
        .agg(
            F.sum("copies").alias("exceptions"),
            sum_if(has_active_fault, F.col("copies")).alias("explained"),
            sum_if(~has_active_fault, F.col("copies")).alias("unexplained"),
        )
    )
