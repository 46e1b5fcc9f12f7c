"""Per-user odometer time series: outages, implausible jumps, imputation and daily distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odowatch.functions.clock import hours_between, micros_between
from odowatch.functions.curves import fit_isotonic, max_plausible_km
from odowatch.functions.flags import is_valid_reading
from odowatch.operators.quantiles import group_medians
from odowatch.operators.skew import repeat_rows
from odowatch.operators.timeline import with_neighbours
from odowatch.plans.logs import filter_with_user_and_time

# The odometers disagree if their daily distances differ by more than the sum of these tolerances.
DISTANCE_TOLERANCE_KM = 1
DISTANCE_TOLERANCE_RATIO = 0.05


def find_exception_streaks(logs: DataFrame) -> DataFrame:
    """Find each user's streaks of consecutive exceptions, with their recovery timestamps.

    Valid readings sort first on timestamp ties, and logs that are neither valid nor exceptions are
    ignored. Exceptions that share the same next valid reading form one streak.
    """
    valid_at = F.when(~F.col("is_exception"), F.col("create_date")).alias("good_at")
    readings = _filter_classified_readings(logs).select(
        "user_id", "create_date", "is_exception", valid_at
    )
    return (
        with_neighbours(
            readings, ["user_id"], ["create_date", "is_exception"], ["good_at"]
        )
        .filter("is_exception")
        .groupBy("user_id", F.col("next_good_at").alias("recovered_at"))
        .agg(
            F.min("create_date").alias("started_at"),
            F.max("create_date").alias("ended_at"),
            F.sum("copies").alias("exceptions"),
        )
        .select("user_id", "started_at", "ended_at", "exceptions", "recovered_at")
    )


def detect_jumps(logs: DataFrame) -> DataFrame:
    """Find valid readings that are below the user's previous one or implausibly far above it."""
    order_cols = ("create_date", "physical_odometer_km")
    readings = (
        filter_with_user_and_time(logs)
        .filter(is_valid_reading())
        .select("user_id", *order_cols)
    )
    with_previous = with_neighbours(
        readings, ["user_id"], order_cols, order_cols
    ).select(
        *readings.columns,
        F.col("previous_create_date").alias("previous_at"),
        F.col("previous_physical_odometer_km").alias("previous_km"),
    )
    delta_km = F.col("physical_odometer_km") - F.col("previous_km")
    hours = hours_between(F.col("previous_at"), F.col("create_date"))
    jump_type = F.when(delta_km < 0, "rollback").when(
        delta_km > max_plausible_km(hours), "leap"
    )
    return with_previous.withColumn("kind", jump_type).filter(F.isnotnull("kind"))


def impute_readings(logs: DataFrame) -> DataFrame:
    """Impute a reading for each exception from the user's previous and next valid readings.

    Interpolates linearly in time if both exist, and otherwise uses whichever is available. If
    several valid readings share a timestamp, the largest is used.
    """
    km = F.col("physical_odometer_km")
    event_time = F.col("create_date")
    readings = _filter_classified_readings(logs).select(
        "user_id",
        event_time,
        "is_exception",
        km,
        (-km).alias("largest_first"),
        F.when(~F.col("is_exception"), event_time).alias("at"),
        F.when(~F.col("is_exception"), km).alias("km"),
    )
    exceptions = with_neighbours(
        readings,
        ["user_id"],
        order=["create_date", "is_exception", "physical_odometer_km"],
        next_order=["create_date", "is_exception", "largest_first"],
        values=["at", "km"],
    ).filter("is_exception")

    previous_km = F.col("previous_km")
    next_km = F.col("next_km")
    previous_at = F.col("previous_at")
    elapsed_fraction = micros_between(previous_at, event_time) / micros_between(
        previous_at, F.col("next_at")
    )
    imputed_km = F.coalesce(
        previous_km + (next_km - previous_km) * elapsed_fraction, previous_km, next_km
    ).alias("repaired_km")
    basis = (
        F.when(previous_km.isNotNull() & next_km.isNotNull(), "both")
        .when(previous_km.isNotNull(), "before")
        .when(next_km.isNotNull(), "after")
        .otherwise("none")
    )
    imputed = exceptions.select(
        "user_id", event_time, km, imputed_km, basis.alias("basis"), "copies"
    )
    return repeat_rows(imputed, "copies")


def compute_daily_distances(logs: DataFrame) -> DataFrame:
    """Compute each user's daily distance from both odometers, using logs where both are valid."""
    reading = F.struct("create_date", "physical_odometer_km", "odometer_km")
    first, last = F.min(reading), F.max(reading)
    distances = (
        filter_with_user_and_time(logs)
        .filter(is_valid_reading() & is_valid_reading("odometer_km"))
        .groupBy("user_id", "log_date")
        .agg(
            F.count("*").alias("readings"),
            (last["physical_odometer_km"] - first["physical_odometer_km"]).alias(
                "physical_km"
            ),
            (last["odometer_km"] - first["odometer_km"]).alias("app_km"),
        )
    )
    tolerance = DISTANCE_TOLERANCE_KM + DISTANCE_TOLERANCE_RATIO * F.abs("physical_km")
    return distances.withColumn(
        "disagrees", F.abs(F.col("physical_km") - F.col("app_km")) > tolerance
    )


def fit_monotone_curves(logs: DataFrame) -> DataFrame:
    """Fit a non-decreasing curve to each user's daily median readings by isotonic regression.

    Days are weighted by their number of readings. A curve has one point per calendar day.
    """
    readings = filter_with_user_and_time(logs).filter(is_valid_reading())
    medians = group_medians(readings, ["user_id", "log_date"], "physical_odometer_km")
    point = F.struct("log_date", "group_rows", "median")
    curves = (
        medians.groupBy("user_id")
        .agg(F.sort_array(F.collect_list(point)).alias("days"))
        .select("user_id", "days.log_date", "days.group_rows", "days.median")
        .toDF("user_id", "log_date", "readings", "median_km")
        .withColumn("fitted_km", fit_isotonic(F.col("median_km"), F.col("readings")))
    )
    return curves.select("user_id", F.inline_outer(F.arrays_zip(*curves.columns[1:])))


def _filter_classified_readings(logs: DataFrame) -> DataFrame:
    return filter_with_user_and_time(logs).filter(
        F.col("is_exception") | is_valid_reading()
    )
