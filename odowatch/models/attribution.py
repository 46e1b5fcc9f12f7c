"""The likely user behind logs that were filed under the shared profile, or under no user.

Someone who drives without logging in leaves a hole in their own odometer curve. So each user's
curve is cut into *stretches*, from the start of one working day to the start of the next. An
ownerless log fits a stretch if its time and reading lie inside, and if the gap between its two
odometers is the one that the user's app shows at that reading. Where a curve ends, it is extended
by one shift; a log there must also fall into the user's usual working hours.

Stretches and logs meet on a grid of reading, gap and time. A log is tried against every stretch in
its cell. It goes to one that encloses it rather than one that is extended, then to the one whose
gap is closest, then to the smallest user id. The logs of a crowded cell are shared among tasks.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odowatch.functions.clock import interval_literal, hours_between
from odowatch.functions.curves import MAX_DRIFT, max_plausible_km
from odowatch.functions.flags import is_valid_reading
from odowatch.operators.skew import join_lookup, repeat_rows
from odowatch.sources.schemas import LOG_COLUMNS
from odowatch.workspace import materialize

# First and last name of the profile that devices use when nobody has logged in.
SHARED_PROFILE_NAME = ("Unidentified", "Driver")

GAP_NOISE_KM = 0.6
LONGEST_STRETCH_KM = 5_000
SHIFT_KM, SHIFT_HOURS = 1_000, 14
LONGEST_REST = timedelta(days=14)
CELL_KM, CELL_GAP_KM = 100, 4
# A wrong clock can make a stretch last for years. It then lies on a coarser scale of time, so that
# it still takes few cells, and every log looks on all scales.
CELL_DAYS = (1, 16, 512, 16_384, 524_288)
CELLS_PER_SCALE = 4
LOGS_PER_TASK = 1_000


def find_shared_profiles(users: DataFrame) -> DataFrame:
    """The ``user_id`` of every profile that stands for no one person."""
    first, last = SHARED_PROFILE_NAME
    is_shared = (F.col("first_name") == first) & (F.col("last_name") == last)
    return users.filter(is_shared).select(F.col("id").alias("user_id"))


def attribute_logs(history: DataFrame, shared: DataFrame) -> DataFrame:
    """Every ownerless log with its ``likely_user_id``, and whether it is ``in_usual_hours``.

    ``basis`` is ``between`` if the user's own logs enclose it and ``adjacent`` if it extends their
    curve. Otherwise it is ``no_match``, or ``unusable`` without a time and two good readings.
    """
    # Once their size is known, the few shared profiles are broadcast and the log is not shuffled.
    shared = materialize(shared.withColumn("is_shared", F.lit(True)))
    logs = join_lookup(history, shared, ["user_id"]).withColumn("point", _log_point())
    is_owned = F.isnotnull("user_id") & F.isnull("is_shared")
    is_usable = F.isnotnull("point")

    stretches = materialize(
        _build_trajectory_segments(logs.filter(is_owned & is_usable))
    )
    ownerless = materialize(logs.filter(~is_owned).select(*LOG_COLUMNS, "point"))
    usable = ownerless.filter(is_usable)
    counted = usable.groupBy(*usable.columns).agg(F.count("*").alias("copies"))
    matched = _add_best_match(counted, stretches).select(
        *LOG_COLUMNS,
        "fit.likely_user_id",
        "fit.in_usual_hours",
        F.coalesce("fit.basis", F.lit("no_match")).alias("basis"),
        "copies",
    )
    unusable = ownerless.filter(~is_usable).select(
        *LOG_COLUMNS, F.lit("unusable").alias("basis")
    )
    return repeat_rows(matched, "copies").unionByName(
        unusable, allowMissingColumns=True
    )


def _add_best_match(logs: DataFrame, stretches: DataFrame) -> DataFrame:
    """Add the best ``fit`` of each of the distinct ``logs``; null if it fits no stretch."""
    point = F.col("point")
    column = F.floor(point["km"] / CELL_KM)
    row = _gap_bucket(point["gap"])
    cells = (
        _grid_cell_key(column, row, F.lit(days), _time_bucket(point, days))
        for days in CELL_DAYS
    )
    probes = logs.withColumn("cell", F.explode(F.array(*cells)))
    tasks = probes.groupBy("cell").agg(
        F.ceil(F.count("*") / LOGS_PER_TASK).alias("tasks")
    )
    crowded = materialize(tasks.filter(F.col("tasks") > 1))
    shares = F.coalesce("tasks", F.lit(1))
    probes = join_lookup(probes, crowded, ["cell"]).select(
        *logs.columns,
        F.xxhash64("cell", F.pmod(F.xxhash64(*LOG_COLUMNS), shares)).alias("probed"),
    )
    grid = (
        join_lookup(_explode_to_grid_cells(stretches), crowded, ["cell"])
        .withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1)))
        .select("stretch", F.xxhash64("cell", "share").alias("place"))
    )
    fit = _score_match(point, F.col("stretch"))
    fitting = probes.join(
        grid, (F.col("probed") == F.col("place")) & F.isnotnull(fit), "left"
    )
    return fitting.groupBy(*logs.columns).agg(F.min(fit).alias("fit"))


def _log_point() -> Column:
    """A log's time, physical reading and gap to the app's reading; null if it lacks any."""
    km = F.col("physical_odometer_km")
    is_usable = (
        F.isnotnull("create_date")
        & is_valid_reading()
        & is_valid_reading("odometer_km")
    )
    return F.when(
        is_usable, _make_point(F.col("create_date"), km, km - F.col("odometer_km"))
    )


def _make_point(at: Column, km: Column, gap: Column) -> Column:
    return F.struct(at.alias("at"), km.alias("km"), gap.alias("gap"))


def _is_plausible_transition(start: Column, end: Column) -> Column:
    """Whether one vehicle can have run from one point to the other."""
    driven = end["km"] - start["km"]
    most = F.least(
        max_plausible_km(hours_between(start["at"], end["at"])),
        F.lit(LONGEST_STRETCH_KM),
    )
    is_steady = F.abs(end["gap"] - start["gap"]) <= GAP_NOISE_KM + MAX_DRIFT * driven
    return F.coalesce(driven.between(0, most) & is_steady, F.lit(False))


def _build_trajectory_segments(owned: DataFrame) -> DataFrame:
    """Each user's stretches. Days whose first or last reading is wild are bridged."""
    first, last = F.col("first"), F.col("last")
    of_user = Window.partitionBy("user_id")
    in_time = of_user.orderBy("first")
    shift, driven = (
        F.sum(last[name] - first[name]).over(of_user) for name in ("gap", "km")
    )
    midday = (_time_of_day_angle(first["at"]) + _time_of_day_angle(last["at"])) / 2
    days = (
        owned.groupBy("user_id", F.col("create_date").cast("date"))
        .agg(F.min("point").alias("first"), F.max("point").alias("last"))
        .filter(_is_plausible_transition(first, last))
        .withColumns(
            {
                "before": F.lag(last).over(in_time),
                "after": F.lead(first).over(in_time),
                "drift": F.when(driven >= CELL_KM, shift / driven).otherwise(0.0),
                "mid_shift": F.atan2(
                    *(F.sum(f(midday)).over(of_user) for f in (F.sin, F.cos))
                ),
            }
        )
    )

    def stretch(start: Column, end: Column, basis: str) -> Column:
        ends = start.alias("start"), end.alias("end")
        return F.struct("user_id", *ends, "mid_shift", F.lit(basis).alias("basis"))

    def beyond(point: Column, direction: int) -> Column:
        further = direction * SHIFT_KM
        at = point["at"] + interval_literal(direction * LONGEST_REST)
        return _make_point(
            at, point["km"] + further, point["gap"] + further * F.col("drift")
        )

    goes_on = _is_plausible_transition(last, F.col("after"))
    stretches = F.array(
        stretch(first, F.when(goes_on, F.col("after")).otherwise(last), "between"),
        F.when(
            ~_is_plausible_transition(F.col("before"), first),
            stretch(beyond(first, -1), first, "adjacent"),
        ),
        F.when(~goes_on, stretch(last, beyond(last, 1), "adjacent")),
    )
    return days.select(F.explode(stretches).alias("stretch")).dropna()


def _explode_to_grid_cells(stretches: DataFrame) -> DataFrame:
    """One row for each cell that a stretch, widened by the noise, passes through."""
    stretch = F.col("stretch")
    column = F.col("column")
    columns = F.sequence(
        *(F.floor(stretch[end]["km"] / CELL_KM) for end in ("start", "end"))
    )
    gaps = _interpolate_gap(stretch, column * float(CELL_KM)), _interpolate_gap(
        stretch, (column + 1.0) * CELL_KM
    )
    low = F.least(*gaps) - GAP_NOISE_KM
    high = F.greatest(*gaps) + GAP_NOISE_KM
    days = F.date_diff("stretch.end.at", "stretch.start.at")
    scales = (F.when(days <= CELLS_PER_SCALE * scale, scale) for scale in CELL_DAYS)
    scale = F.coalesce(*scales, F.lit(CELL_DAYS[-1]))
    steps = F.sequence(*(_time_bucket(stretch[end], scale) for end in ("start", "end")))
    return (
        stretches.withColumn("column", F.explode_outer(columns))
        .withColumn(
            "row", F.explode_outer(F.sequence(_gap_bucket(low), _gap_bucket(high)))
        )
        .withColumn("step", F.explode_outer(steps))
        .select(
            stretch,
            _grid_cell_key(column, F.col("row"), scale, F.col("step")).alias("cell"),
        )
    )


def _score_match(point: Column, stretch: Column) -> Column:
    """How a log fits a stretch, as a struct that sorts the best fit first; null if it does not."""
    gap_error = F.abs(point["gap"] - _interpolate_gap(stretch, point["km"]))
    hours_off = (
        F.acos(F.cos(_time_of_day_angle(point["at"]) - stretch["mid_shift"]))
        * 24
        / math.tau
    )
    in_usual_hours = hours_off <= SHIFT_HOURS / 2
    fits = (
        point["at"].between(stretch["start"]["at"], stretch["end"]["at"])
        & point["km"].between(stretch["start"]["km"], stretch["end"]["km"])
        & (gap_error <= GAP_NOISE_KM)
        & (in_usual_hours | (stretch["basis"] == "between"))
    )
    fields = {
        "is_extended": stretch["basis"] != "between",
        "gap_error": gap_error,
        "likely_user_id": stretch["user_id"],
        "in_usual_hours": in_usual_hours,
        "basis": stretch["basis"],
    }
    return F.when(
        fits, F.struct(*(value.alias(name) for name, value in fields.items()))
    )


def _interpolate_gap(stretch: Column, km: Column) -> Column:
    """The gap between the odometers at a reading, or at the nearer end if it lies outside."""
    start, end = stretch["start"], stretch["end"]
    progress = F.try_divide(km - start["km"], end["km"] - start["km"])
    inside = F.least(F.greatest(progress, F.lit(0.0)), F.lit(1.0))
    return start["gap"] + inside * (end["gap"] - start["gap"])


def _time_of_day_angle(at: Column) -> Column:
    """The time of day on a circle, where the hours of a night shift lie together."""
    return (F.hour(at) + F.minute(at) / 60) * math.tau / 24


def _gap_bucket(gap: Column) -> Column:
    return F.floor(gap / CELL_GAP_KM)


def _time_bucket(point: Column, days: Column | int) -> Column:
    return F.floor(F.unix_date(point["at"].cast("date")) / days)


def _grid_cell_key(column: Column, row: Column, scale: Column, step: Column) -> Column:
    return F.xxhash64(column, row, scale, step)
