"""Exception analysis by event type: frequent itemsets and transitions."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odowatch.functions.counts import sum_if
from odowatch.operators.skew import join_lookup
from odowatch.operators.timeline import with_neighbours
from odowatch.plans.logs import filter_with_user_and_time
from odowatch.workspace import materialize


def find_frequent_type_sets(
    logs: DataFrame, min_support: Fraction = Fraction(2, 100), min_days: int = 5
) -> DataFrame:
    """Mine frequent itemsets of event types that have exceptions on the same user-day.

    Support is relative to user-days with an exception. Infrequent types cannot be in a frequent
    itemset, so they are pruned before baskets are built, which keeps free-text types out.
    """
    basket_keys = ("user_id", "log_date")
    exception_types = materialize(
        filter_with_user_and_time(logs)
        .filter("is_exception")
        .select(*basket_keys, "event_type")
        .distinct()
    )
    basket_count = exception_types.select(*basket_keys).distinct().count()
    min_count = max(min_days, math.ceil(min_support * basket_count))
    frequent_types = (
        exception_types.groupBy("event_type")
        .count()
        .filter(F.col("count") >= min_count)
    )
    if min_count > basket_count:
        return frequent_types.select(F.array("event_type"), "count").toDF(
            "event_types", "user_days"
        )

    frequent_type = F.when(F.isnotnull("count"), F.col("event_type"))
    baskets = (
        join_lookup(exception_types, frequent_types, ["event_type"])
        .groupBy(*basket_keys)
        .agg(F.collect_set(frequent_type).alias("items"))
    )
    # FPGrowth uses ceil(minSupport * basket_count); subtracting 0.5 makes that exactly `min_count`.
    model = FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets)
    return model.freqItemsets.select(F.sort_array("items"), "freq").toDF(
        "event_types", "user_days"
    )


def count_onset_transitions(logs: DataFrame) -> DataFrame:
    """Count exception onsets and recoveries for each transition between event types.

    Each user's logs are ordered by timestamp, then by event type, with exceptions last on ties.
    """
    order_cols = ("create_date", "event_type", "is_exception")
    events = filter_with_user_and_time(logs).select("user_id", *order_cols)
    with_previous = with_neighbours(
        events, ["user_id"], order_cols, ["event_type", "is_exception"]
    )
    # Each duplicate after the first occurrence of a log counts as a self-transition.
    transitions = with_previous.selectExpr(
        "event_type",
        "is_exception",
        "stack(2, previous_event_type, previous_is_exception, 1L, event_type, is_exception,"
        " copies - 1) AS (previous_type, was_exception, pairs)",
    ).filter(F.isnotnull("previous_type") & (F.col("pairs") > 0))
    is_exception = F.col("is_exception")
    was_exception = F.col("was_exception")
    pair_count = F.col("pairs")
    return transitions.groupBy("previous_type", "event_type").agg(
        F.sum(pair_count).alias("pairs"),
        sum_if(is_exception & ~was_exception, pair_count).alias("onsets"),
        sum_if(was_exception & ~is_exception, pair_count).alias("recoveries"),
    )
