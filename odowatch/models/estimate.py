"""Estimate the physical odometer from the app odometer, as a fallback for null or invalid readings."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odowatch.functions.clock import timestamp_literal
from odowatch.functions.curves import MAX_DRIFT
from odowatch.functions.flags import is_valid_reading
from odowatch.operators.skew import join_lookup
from odowatch.plans.logs import filter_with_user_and_time

# Drift is unreliable over shorter distances, because readings are only accurate to about 0.1 km.
MIN_DRIFT_DISTANCE_KM = 20
MEDIAN_ACCURACY = 100


def fit_calibrations(logs: DataFrame) -> DataFrame:
    """Fit each user's ``offset_km`` from the app reading at ``anchor_km``, and its ``drift`` per km.

    Readings are aggregated to daily medians for robustness to outliers. The drift is the median
    slope between successive days. The anchor is the latest day consistent with the previous one,
    so the calibration adapts to a vehicle change but ignores a single outlier day.
    """
    app_km = F.col("odometer_km")
    daily_medians = (
        filter_with_user_and_time(logs)
        .filter(is_valid_reading() & is_valid_reading("odometer_km"))
        .groupBy("user_id", "log_date")
        .agg(
            _approx_median(app_km).alias("anchor_km"),
            _approx_median(F.col("physical_odometer_km") - app_km).alias("offset_km"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("log_date")
    distance_km = F.col("anchor_km") - F.lag("anchor_km").over(user_window)
    offset_delta = F.col("offset_km") - F.lag("offset_km").over(user_window)
    is_consistent = F.abs(offset_delta) <= MAX_DRIFT * F.greatest(
        distance_km, F.lit(MIN_DRIFT_DISTANCE_KM)
    )
    daily_drift = daily_medians.withColumns(
        {
            "continues": F.coalesce(is_consistent, F.lit(False)),
            "drift": F.when(
                is_consistent & (distance_km >= MIN_DRIFT_DISTANCE_KM),
                offset_delta / distance_km,
            ),
        }
    )
    anchor = F.max(F.struct("continues", "log_date", "anchor_km", "offset_km"))
    return daily_drift.groupBy("user_id").agg(
        anchor["anchor_km"].alias("anchor_km"),
        anchor["offset_km"].alias("offset_km"),
        F.coalesce(_approx_median(F.col("drift")), F.lit(0.0)).alias("drift"),
    )


def estimate_readings(logs: DataFrame, cutoff: date) -> DataFrame:
    """Estimate the physical reading for logs on or after ``cutoff`` with a valid app reading.

    Calibrations are fitted on earlier logs. Users without one fall back to the app reading.
    """
    is_training = F.col("create_date") < timestamp_literal(cutoff)
    calibrations = fit_calibrations(logs.filter(is_training))
    reading_cols = ("user_id", "create_date", "odometer_km", "physical_odometer_km")
    scoring_logs = (
        filter_with_user_and_time(logs)
        .filter(~is_training & is_valid_reading("odometer_km"))
        .select(*reading_cols)
    )
    app_km = F.col("odometer_km")
    estimate = (
        app_km + F.col("offset_km") + F.col("drift") * (app_km - F.col("anchor_km"))
    )
    return (
        join_lookup(scoring_logs, calibrations, ["user_id"])
        .withColumn("estimated_km", estimate)
        .withColumn(
            "estimated_km",
            F.when(is_valid_reading("estimated_km"), estimate).otherwise(app_km),
        )
        .select(*reading_cols, "estimated_km")
    )


def _approx_median(value: Column) -> Column:
    """Approximate the median in bounded memory. Exact for the few readings of a typical day."""
    return F.percentile_approx(value, 0.5, MEDIAN_ACCURACY)
