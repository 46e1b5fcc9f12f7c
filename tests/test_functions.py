"""Edge-case tests for column expressions."""

import math
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from odowatch.functions import clock
from odowatch.functions.curves import fit_isotonic
from odowatch.functions.flags import ExceptionRule
from odowatch.functions.formats import percent, format_reading
from odowatch.functions.periods import Period
from odowatch.plans.logs import flag_logs
from odowatch.sources.schemas import HISTORY
from tests.support import (
    parse_timestamp,
    create_flagged_df,
    create_df,
    make_log,
    collect_sorted_rows,
)


def test_default_exception_flags(spark):
    cases = [
        (0.001, "Drive", False, False),
        (0.0, "Drive", True, False),
        (-0.0, "Drive", True, False),
        (-0.001, "Drive", True, True),
        (-math.inf, "Drive", True, True),
        (None, "Drive", False, False),
        (math.nan, "Drive", False, False),
        (-1.0, "MalSyncClear", False, False),
        (-1.0, "malsyncclear", True, True),
        (-1.0, "MalSyncClear||retry", True, True),
        (-1.0, "DiagPowerClear", True, True),
        (-1.0, None, True, True),
    ]
    logs_df = create_flagged_df(
        spark,
        [
            make_log(n, None, km, event_type, -5)
            for n, (km, event_type, _, _) in enumerate(cases)
        ],
    )
    actual = collect_sorted_rows(
        logs_df.select("user_id", "is_exception", "is_under_zero")
    )
    assert actual == [(n, *case[2:]) for n, case in enumerate(cases)]


def test_exception_rule_is_configurable(spark):
    history = [
        make_log(1, None, 0.5),
        make_log(2, None, -1, "MalSyncClear"),
        make_log(3, None, -1, "Login"),
    ]
    logs_df = flag_logs(
        create_df(spark, HISTORY, history), ExceptionRule(("Login",), threshold_km=1)
    )
    actual = collect_sorted_rows(
        logs_df.select("user_id", "is_exception", "is_under_zero")
    )
    assert actual == [(1, True, False), (2, True, True), (3, False, False)]


def test_percent_rounds_half_up(spark):
    cases = [
        *(
            (0, 0, "-"),
            (0, 3, "0.0%"),
            (1, 1, "100.0%"),
            (1, 3, "33.3%"),
            (1, 16, "6.3%"),
        ),
        *((1, 2000, "0.1%"), (1, 2001, "0.0%"), (2, 3, "66.7%"), (3, 80, "3.8%")),
        (10**14, 3 * 10**14, "33.3%"),
    ]
    fractions_df = spark.createDataFrame(
        [case[:2] for case in cases], "n bigint, d bigint"
    )
    assert (
        collect_sorted_rows(
            fractions_df.withColumn("text", percent(F.col("n"), F.col("d")))
        )
        == cases
    )


def test_format_reading_avoids_scientific_notation(spark):
    expected = [
        "-214748364.8",
        "-0.0",
        "0.00025",
        "0.001",
        "12.5",
        "10000000.0",
        "429496729.5",
    ]
    readings_df = create_df(
        spark,
        HISTORY,
        [make_log(n, None, float(text)) for n, text in enumerate(expected)],
    )
    formatted_df = readings_df.select(
        "user_id", format_reading(F.col("physical_odometer_km"))
    )
    assert collect_sorted_rows(formatted_df) == list(enumerate(expected))


def test_period_boundaries():
    trailing = Period.trailing(date(2024, 3, 1))
    assert (trailing.first_day, len(trailing.days())) == (date(2024, 2, 22), 9)
    assert trailing.preceding() == Period(date(2024, 2, 13), date(2024, 2, 21))
    assert Period.previous_day(date(2024, 3, 1)).days() == [date(2024, 2, 29)]
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2024, 1, 2), date(2024, 1, 1))


@pytest.mark.usefixtures("as_if_large")
def test_clock_ignores_daylight_saving(spark):
    dst_gap_timestamp = clock.timestamp_literal(
        parse_timestamp("2023-03-12 02:30:00.000001")
    )
    result_df = spark.range(1).select(
        clock.hour_start(dst_gap_timestamp),
        clock.micros_between(
            dst_gap_timestamp,
            clock.timestamp_literal(parse_timestamp("2023-03-12 04:00")),
        ),
    )
    assert collect_sorted_rows(result_df) == [
        (parse_timestamp("2023-03-12 02:00"), 5_399_999_999)
    ]


def test_isotonic_fit_matches_min_max_formula(spark):
    rng = Random(3)
    curves = [
        (
            [float(rng.randrange(6)) for _ in range(n)],
            [rng.randint(1, 9) for _ in range(n)],
        )
        for n in list(range(12)) * 10
    ]
    curves_df = spark.createDataFrame(
        curves, "kms array<double>, weights array<bigint>"
    )
    fitted_df = curves_df.withColumn(
        "fit", fit_isotonic(F.col("kms"), F.col("weights"))
    )
    for kms, weights, fit in fitted_df.collect():
        n = len(kms)
        means = {
            (i, j): sum(kms[k] * weights[k] for k in range(i, j + 1))
            / sum(weights[i : j + 1])
            for i in range(n)
            for j in range(i, n)
        }
        expected = [
            max(min(means[i, j] for j in range(k, n)) for i in range(k + 1))
            for k in range(n)
        ]
        assert fit == pytest.approx(expected)
        assert fit == sorted(fit)
