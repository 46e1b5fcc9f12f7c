"""Anomaly detection on user-days, to surface device defects that no rule covers yet.

Each day has signals derived from its event types, timing and readings. A signal is scored by its
empirical upper or lower tail probability across all days (Li et al., TKDE 2022) and by its distance
from the interquartile range. The day's score is the L2 norm of its signal scores, so that one
extreme signal outweighs several mild ones. Exceptions are not used as a signal, because the report
already shows them.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odowatch.functions.clock import hours_between
from odowatch.functions.curves import TOLERANCE_KM, max_plausible_km
from odowatch.functions.flags import is_valid_reading, is_missing
from odowatch.functions.literals import array_literal
from odowatch.operators.skew import join_skewed_lookup, join_lookup
from odowatch.plans.logs import filter_with_user_and_time
from odowatch.workspace import checkpoint, materialize

# Event types that a device logs while the vehicle is moving.
DRIVING_TYPES = ("Drive", "Intermediate")
# Log-scale bins are about 5% wide, so a signal has under 15,000 bins regardless of its values.
BINS_PER_LOG_UNIT = 20
MIN_BIN_WIDTH = 0.01
# A value gets full weight once it is this many bins outside the interquartile range.
TAIL_BINS = 30

_USER_DAY_KEYS = ("user_id", "log_date")


def compute_daily_signals(logs: DataFrame) -> DataFrame:
    """Compute the signals for each user-day. A signal is null if the day has too few logs for it.

    - ``volume``: the number of logs.
    - ``rare_types``: the mean surprisal of the event types, in nats, given fleet-wide frequencies.
    - ``repetition``: the odds that two of the logs have the same event type.
    - ``span_hours``: the time from the first log to the last; requires at least three logs.
    - ``clock_ahead``: the maximum hours by which a log's timestamp is ahead of its arrival time.
    - ``missing_readings``: the fraction of logs without a physical reading.
    - ``excess_distance``: the range of physical readings divided by the maximum plausible distance.
    - ``backward_km``: the decrease from the first physical reading to the last.
    - ``stuck_drives``: the number of driving logs, if the day has two or more readings, all equal.
    - ``miscount``: the range of the gap between the two odometers, per kilometre driven.
    """
    created = F.col("create_date")
    received = F.col("received_at")
    km = F.when(is_valid_reading(), F.col("physical_odometer_km"))
    app_km = F.when(is_valid_reading("odometer_km"), F.col("odometer_km"))
    reading = F.when(is_valid_reading(), F.struct(created, km.alias("km")))

    def value_range(value: Column) -> Column:
        return F.coalesce(F.max(value) - F.min(value), F.lit(0.0))

    log_count = F.count("*").cast("double")
    span_hours = hours_between(F.min(created), F.max(created))
    max_hours_ahead = F.max(
        F.when(created > received, hours_between(received, created))
    )
    decrease_km = F.min(reading)["km"] - F.max(reading)["km"]
    drive_count = F.count(F.when(F.col("event_type").isin(*DRIVING_TYPES), km)).cast(
        "double"
    )
    is_stuck = (F.count(km) > 1) & (value_range(km) == 0)
    distance_km = F.least(value_range(km), max_plausible_km(span_hours)) + TOLERANCE_KM
    time_and_reading_signals = (
        filter_with_user_and_time(logs)
        .groupBy(*_USER_DAY_KEYS)
        .agg(
            F.when(log_count >= 3, span_hours).alias("span_hours"),
            F.coalesce(max_hours_ahead, F.lit(0.0)).alias("clock_ahead"),
            (F.count_if(is_missing()) / log_count).alias("missing_readings"),
            (value_range(km) / max_plausible_km(span_hours)).alias("excess_distance"),
            F.greatest(decrease_km, F.lit(0.0)).alias("backward_km"),
            F.when(is_stuck, drive_count).otherwise(0.0).alias("stuck_drives"),
            (value_range(km - app_km) / distance_km).alias("miscount"),
        )
    )
    return _compute_event_type_signals(filter_with_user_and_time(logs)).join(
        time_and_reading_signals, list(_USER_DAY_KEYS)
    )


def score_daily_anomalies(logs: DataFrame, shared_profiles: DataFrame) -> DataFrame:
    """Return each user-day with its ``score``, top contributor (``main_signal``) and all signals.

    An extreme signal with a tail probability of 1 in 1,000 gives a score of 3 by itself. Users in
    ``shared_profiles`` legitimately span many vehicles, so they are scored as a separate cohort.
    """
    daily_signals = compute_daily_signals(logs)
    signal_cols = [name for name in daily_signals.columns if name not in _USER_DAY_KEYS]
    with_shared_flag = join_lookup(
        daily_signals, shared_profiles.withColumn("is_shared", F.lit(True)), ["user_id"]
    )
    user_days = checkpoint(with_shared_flag.fillna(False, "is_shared"))
    binned = user_days.select(
        "is_shared", *(_bin_index(name).alias(name) for name in signal_cols)
    )
    unpivoted = binned.unpivot("is_shared", signal_cols, "signal", "step").dropna()
    histograms = defaultdict(dict)
    for is_shared, signal, bin_index, count in (
        unpivoted.groupBy(*unpivoted.columns).count().collect()
    ):
        histograms[is_shared, signal][bin_index] = count

    def score_signal(signal: str) -> Column:
        individual_scores, shared_scores = (
            array_literal(_compute_bin_scores(histograms[shared, signal]))
            for shared in (False, True)
        )
        bin_scores = F.when(F.col("is_shared"), shared_scores).otherwise(
            individual_scores
        )
        return F.coalesce(bin_scores[_bin_index(signal)], F.lit(0.0))

    max_score_position = F.array_position("scores", F.array_max("scores")).cast("int")
    return user_days.withColumn(
        "scores", F.array(*map(score_signal, signal_cols))
    ).select(
        *_USER_DAY_KEYS,
        F.aggregate("scores", F.lit(0.0), lambda acc, score: F.hypot(acc, score)).alias(
            "score"
        ),
        F.element_at(F.lit(signal_cols), max_score_position).alias("main_signal"),
        "is_shared",
        *signal_cols,
    )


def _compute_event_type_signals(logs: DataFrame) -> DataFrame:
    """Compute daily event type signals. Types are free text, but skewed towards a few values."""
    fleet_counts = logs.groupBy("event_type").count()
    frequency = F.col("count") / fleet_counts.agg(F.sum("count")).scalar()
    type_frequencies = materialize(
        fleet_counts.select("event_type", frequency.alias("share"))
    )
    daily_type_counts = logs.groupBy(*_USER_DAY_KEYS, "event_type").count()
    type_count = F.col("count").cast("double")
    log_count = F.sum("count").cast("double")
    same_type_pairs = F.sum(type_count * (type_count - 1))
    return (
        join_skewed_lookup(daily_type_counts, type_frequencies, ["event_type"], "share")
        .groupBy(*_USER_DAY_KEYS)
        .agg(
            log_count.alias("volume"),
            (F.sum(type_count * -F.log("share")) / log_count).alias("rare_types"),
            (same_type_pairs / (log_count * log_count - same_type_pairs)).alias(
                "repetition"
            ),
        )
    )


def _bin_index(signal: str) -> Column:
    clipped = F.when(F.col(signal) > 1e300, 1e300).otherwise(F.col(signal))
    return F.floor(
        BINS_PER_LOG_UNIT * F.log1p(clipped / (BINS_PER_LOG_UNIT * MIN_BIN_WIDTH))
    )


def _compute_bin_scores(histogram: dict[int, int]) -> list[float]:
    """Return the anomaly score of each bin, up to the highest non-empty bin."""
    if not histogram:
        return []
    counts = np.bincount(list(histogram), list(histogram.values()))
    left_tail = np.cumsum(counts) / counts.sum()
    bins = np.arange(len(counts))
    right_tail = np.cumsum(counts[::-1])[::-1] / counts.sum()
    q1, q3 = np.searchsorted(left_tail, [0.25, 0.75])
    distance = np.clip(np.maximum(q1 - bins, bins - q3) / TAIL_BINS, 0, 1)
    tail_probability = np.maximum(np.minimum(left_tail, right_tail), 1 / counts.sum())
    return (distance**2 * np.log10(1 / tail_probability)).tolist()
