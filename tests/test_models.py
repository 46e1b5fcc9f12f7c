"""Tests that the models perform well on held-out data and do not leak future data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from odowatch.defaults import EXCEPTION_RISK_CUTOFF, ODOMETER_ESTIMATE_CUTOFF, RUN_DATE
from odowatch.functions.flags import is_valid_reading
from odowatch.models import attribution, queries
from odowatch.models.anomalies import compute_daily_signals, score_daily_anomalies
from odowatch.models.attribution import attribute_logs, find_shared_profiles
from odowatch.models.estimate import estimate_readings
from odowatch.models.risk import predict_exception_risk, predict_inactivity_risk
from odowatch.models.segments import cluster_users_by_faults
from odowatch.plans.logs import flag_logs, read_logs
from odowatch.plans.sql import DATED, IDENTIFIED, LOG_VALUES
from odowatch.sources.schemas import HISTORY, LOG_COLUMNS
from odowatch.sources.tables import ParquetSource
from tests.support import (
    assert_tables_equal,
    create_flagged_df,
    create_df,
    make_log,
    collect_sorted_rows,
    run_sql,
    shuffle_partition_sizes,
)

# Reference SQL for each model's output columns that do not depend on training.
EXPECTED_COLUMNS_SQL = {
    "exception_risk_model": f"""
        SELECT user_id, log_date, bool_or(is_exception) AS had_exception
        FROM {DATED} WHERE log_date >= '2024-01-15' GROUP BY ALL""",
    "inactivity_risk_model": f"""
        SELECT user_id, NOT bool_or(log_date BETWEEN '2024-01-20' AND '2024-01-28') AS went_inactive
        FROM {DATED} GROUP BY ALL HAVING bool_or(log_date BETWEEN '2024-01-11' AND '2024-01-19')""",
    "user_fault_segments": f"""
        SELECT user_id, avg((is_exception AND NOT is_under_zero)::INT) AS zero_share,
               avg(is_under_zero::INT) AS negative_share,
               avg(coalesce(isnan(physical_odometer_km), true)::INT) AS missing_share
        FROM {IDENTIFIED} GROUP BY ALL""",
    "odometer_estimate_model": f"""
        SELECT user_id, create_date, odometer_km, physical_odometer_km FROM {DATED}
        WHERE create_date >= '2024-01-12' AND isfinite(odometer_km) AND odometer_km > 0""",
    "anomalous_user_days": f"SELECT DISTINCT user_id, log_date FROM {DATED}",
    "shared_profile_attribution": f"""
        SELECT {LOG_VALUES} FROM driver_history LEFT JOIN fleet_users ON id = user_id
        WHERE user_id IS NULL OR (first_name = 'Unidentified' AND last_name = 'Driver')""",
}
OUTPUT_CONSTRAINTS = {
    "exception_risk_model": "risk BETWEEN 0 AND 1",
    "inactivity_risk_model": "risk BETWEEN 0 AND 1",
    "user_fault_segments": "segment BETWEEN 0 AND 4",
    "odometer_estimate_model": "estimated_km > 0 AND estimated_km < double('inf')",
    "anomalous_user_days": "score BETWEEN 0 AND 100",
    "shared_profile_attribution": "isnull(likely_user_id) = (basis IN ('no_match', 'unusable'))",
}


def area_under_roc(predictions_df, label_col):
    pdf = predictions_df.toArrow().to_pandas()
    positive_ranks = pdf["risk"].rank()[pdf[label_col]]
    num_positives = pdf[label_col].sum()
    return (positive_ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(pdf) - num_positives)
    )


def with_readings_zeroed_from(history_df, cutoff):
    km = F.when(
        F.col("create_date") < F.lit(cutoff), F.col("physical_odometer_km")
    ).otherwise(0.0)
    return flag_logs(history_df.withColumn("physical_odometer_km", km))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", EXPECTED_COLUMNS_SQL)
def test_model_returns_valid_output_for_every_row(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = getattr(queries, name)(spark, data_dir)
    expected = run_sql(EXPECTED_COLUMNS_SQL[name], data_dir)
    assert_tables_equal(
        result_df.where(OUTPUT_CONSTRAINTS[name]).select(*expected.column_names),
        expected,
    )


def test_exception_risk_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    result_df = queries.exception_risk_model(spark, medium_dir)
    assert area_under_roc(result_df, "had_exception") >= 0.72
    predicted_rate, observed_rate = result_df.agg(
        F.mean("risk"), F.mean(F.col("had_exception").cast("int"))
    ).first()
    assert predicted_rate == pytest.approx(observed_rate, abs=0.05)


def test_exception_risk_has_no_same_day_or_future_leakage(spark, small_dir):
    history_df = ParquetSource(spark, small_dir).history()
    day = date(2024, 1, 18)
    baseline_df, masked_df = (
        predict_exception_risk(logs_df, EXCEPTION_RISK_CUTOFF).where(
            F.col("log_date") <= day
        )
        for logs_df in (
            flag_logs(history_df),
            with_readings_zeroed_from(history_df, day),
        )
    )
    assert_tables_equal(
        masked_df.drop("had_exception"), baseline_df.drop("had_exception")
    )


def test_inactivity_risk_meets_auc_threshold_without_leakage(spark, medium_dir):
    result_df = queries.inactivity_risk_model(spark, medium_dir)
    assert area_under_roc(result_df, "went_inactive") >= 0.7
    past_logs_df = read_logs(spark, medium_dir).where(F.col("log_date") < RUN_DATE)
    past_only_result_df = predict_inactivity_risk(past_logs_df, RUN_DATE)
    assert_tables_equal(
        past_only_result_df.drop("went_inactive"), result_df.drop("went_inactive")
    )


@pytest.mark.parametrize(
    "training_kms", [[], [5], [5, 0]], ids=["none", "one outcome", "two rows"]
)
def test_exception_risk_handles_minimal_training_data(spark, training_kms):
    history = [
        make_log(user_id, "2024-01-01", km) for user_id, km in enumerate(training_kms)
    ]
    logs_df = create_flagged_df(spark, [*history, make_log(9, "2024-01-16", 0)])
    assert (
        0 < predict_exception_risk(logs_df, EXCEPTION_RISK_CUTOFF).first()["risk"] < 1
    )


def test_clustering_converges_with_low_within_cluster_variance(spark, medium_dir):
    users_pdf = queries.user_fault_segments(spark, medium_dir).toArrow().to_pandas()
    features = users_pdf[["zero_share", "negative_share", "missing_share"]]
    centroids = features.groupby(users_pdf["segment"]).mean().to_numpy()
    distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(users_pdf)), users_pdf["segment"]]
    assert (
        assigned_distances.sum()
        <= 0.25 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99


@pytest.mark.parametrize(
    ("kms", "segments"), [([0, 5, 0], [1, 0, 1]), ([5, 5], [0, 0])]
)
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, kms, segments):
    result_df = cluster_users_by_faults(
        create_flagged_df(spark, [make_log(n, None, km) for n, km in enumerate(kms)])
    )
    assert collect_sorted_rows(result_df.select("user_id", "segment")) == list(
        enumerate(segments)
    )


def test_odometer_estimate_outperforms_app_reading_without_leakage(spark, small_dir):
    result_df = queries.odometer_estimate_model(spark, small_dir)
    error_exprs = (
        F.median(F.abs(F.col(km_col) - result_df[3]))
        for km_col in ("estimated_km", "odometer_km")
    )
    model_error, app_error = (
        result_df.where(is_valid_reading()).agg(*error_exprs).first()
    )
    assert model_error <= app_error / 100

    history_df = ParquetSource(spark, small_dir).history()
    cutoff = ODOMETER_ESTIMATE_CUTOFF
    masked_result_df = estimate_readings(
        with_readings_zeroed_from(history_df, cutoff), cutoff
    )
    assert_tables_equal(
        masked_result_df.drop("physical_odometer_km"),
        result_df.drop("physical_odometer_km"),
    )


def test_odometer_estimate_adapts_to_vehicle_change_and_ignores_outlier(spark):
    old_vehicle = [(day, 1000.0 * day, 1000.0 * day - 50) for day in (1, 2, 3)]
    new_vehicle = [(day, 101.0 * day + 700, 100.0 * day) for day in (4, 5, 6, 7, 8)]
    daily_readings = [*old_vehicle, *new_vehicle, (9, 4e8, 900.0), (20, None, 2000.0)]
    history = [
        make_log(1, f"2024-01-{day:02}", km, app_km=app_km)
        for day, km, app_km in daily_readings
    ]
    result_df = estimate_readings(
        create_flagged_df(spark, history), ODOMETER_ESTIMATE_CUTOFF
    )
    assert result_df.first()["estimated_km"] == pytest.approx(101.0 * 20 + 700)


def test_injected_anomalies_score_highest(spark, small_dir):
    # Synthetic anomalies, none of which has a zero or negative reading.
    times = [f"2024-01-10 {hour:02}:00" for hour in range(8, 18)]
    normal_event_types = "Login PowerOn Drive Intermediate OnDuty Drive OffDuty Drive Sleeper PowerOff".split()
    increasing_readings = [500 + 50 * n for n in range(10)]

    def make_daily_logs(
        user_id,
        times=times,
        event_types=normal_event_types,
        readings=increasing_readings,
        received=None,
    ):
        events = zip(times, event_types, readings)
        return [
            make_log(user_id, time, km, event_type, km, received)
            for time, event_type, km in events
        ]

    injected_logs = [
        *(make_log(-1, times[0], 500, "PowerOn", 500) for _ in range(400)),
        *make_daily_logs(-2, event_types=[f"0x{n}F" for n in range(10)]),
        *make_daily_logs(-3, received="2024-01-09"),
        *make_daily_logs(-4, readings=increasing_readings[::-1]),
        *make_daily_logs(-5, readings=[500] * 10),
        *make_daily_logs(
            -6, times=times[:1] * 10, readings=[500 + n for n in range(10)]
        ),
        *make_daily_logs(-7, event_types=["Drive"] * 10),
        *make_daily_logs(-8),
    ]
    shared_profiles_df = find_shared_profiles(ParquetSource(spark, small_dir).users())
    scored_df = score_daily_anomalies(
        read_logs(spark, small_dir).union(create_flagged_df(spark, injected_logs)),
        shared_profiles_df,
    )
    threshold = scored_df.agg(F.percentile("score", 0.95)).first()[0]
    detected_df = scored_df.where((F.col("user_id") < 0) & (F.col("score") > threshold))
    signals = dict(collect_sorted_rows(detected_df.select("user_id", "main_signal")))
    assert signals.pop(-1) in ("volume", "repetition")
    assert signals == {
        -2: "rare_types",
        -3: "clock_ahead",
        -4: "backward_km",
        -5: "stuck_drives",
        -6: "span_hours",
        -7: "repetition",
    }


@pytest.mark.usefixtures("as_if_large")
def test_daily_signals_avoid_shuffle_skew_on_common_event_type(spark):
    history = [make_log(user_id, "2024-01-10", user_id) for user_id in range(19_999)]
    signals_df = compute_daily_signals(
        create_flagged_df(spark, [*history, make_log(0, "2024-01-10", 5, "Rare")])
    )
    large_shuffles = [
        sizes for sizes in shuffle_partition_sizes(signals_df) if sum(sizes) > 50_000
    ]
    assert large_shuffles and all(
        max(sizes) < sum(sizes) / 2 for sizes in large_shuffles
    )
    common_surprisal = np.log(20_000 / 19_999)
    rare_surprisal = np.log(20_000)
    surprisals = [
        surprisal
        for _, surprisal in collect_sorted_rows(
            signals_df.select("user_id", "rare_types")
        )
    ]
    assert surprisals == pytest.approx(
        [(common_surprisal + rare_surprisal) / 2] + [common_surprisal] * 19_998
    )


def test_shared_profile_does_not_dominate_top_anomalies(spark, medium_dir):
    scored_df = queries.anomalous_user_days(spark, medium_dir)
    assert scored_df.where("is_shared").count() >= 40
    assert scored_df.orderBy(F.desc("score")).limit(40).where("is_shared").count() <= 4


@pytest.mark.parametrize(
    "hidden_unit", ["create_date", "date(create_date)"], ids=["logs", "days"]
)
def test_attribution_recovers_masked_user_ids(spark, medium_dir, hidden_unit):
    source = ParquetSource(spark, medium_dir)
    shared_profiles_df = find_shared_profiles(source.users())
    history_df = (
        source.history()
        .dropna(subset="user_id")
        .join(shared_profiles_df, "user_id", "anti")
    )
    is_masked = F.xxhash64("user_id", F.expr(hidden_unit)) % 20 == 0
    masked_df = history_df.withColumns(
        {
            "user_id": F.when(~is_masked, F.col("user_id")),
            "event_type": F.col("user_id").cast("string"),
        }
    )
    is_correct = F.col("likely_user_id") == F.col("event_type").cast("bigint")
    result_df = attribute_logs(masked_df, shared_profiles_df)
    masked_count, attributed_count, correct_count = result_df.agg(
        F.count("*"), F.count("likely_user_id"), F.count_if(is_correct)
    ).first()
    assert correct_count / attributed_count >= 0.99
    assert correct_count / masked_count >= 0.8


def test_attribution_reports_match_basis(spark):
    def make_vehicle_log(user_id, day, hour, km, offset_error=0.0):
        return make_log(
            user_id, f"2024-01-{day} {hour:02}:00", km, app_km=0.99 * km - offset_error
        )

    identified_logs = [
        make_vehicle_log(5, 10, 8, 1000),
        make_vehicle_log(5, 10, 16, 1400),
        make_vehicle_log(5, 14, 8, 2000),
        make_vehicle_log(5, 14, 16, 2400),
    ]
    cases = [
        (make_vehicle_log(1, "08", 12, 900), (5, True, "adjacent")),
        (make_vehicle_log(None, 10, 12, 1200), (5, True, "between")),
        (make_vehicle_log(1, 12, 1, 1500), (5, False, "between")),
        (make_vehicle_log(1, 12, 12, 1700, offset_error=1), (None, None, "no_match")),
        (make_vehicle_log(1, 15, 12, 1800), (None, None, "no_match")),
        (make_vehicle_log(1, 16, 12, 2500), (5, True, "adjacent")),
        (make_vehicle_log(1, 17, 1, 2600), (None, None, "no_match")),
        (make_vehicle_log(1, 17, 12, 3500), (None, None, "no_match")),
        (make_log(None, None, 4000, app_km=4000), (None, None, "unusable")),
    ]
    history_df = create_df(
        spark, HISTORY, [*identified_logs, *(row for row, _ in cases)]
    )
    result_df = attribute_logs(history_df, spark.range(1, 2).toDF("user_id"))
    actual = collect_sorted_rows(
        result_df.select("physical_odometer_km", *result_df.columns[len(LOG_COLUMNS) :])
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_attribution_matches_enclosing_interval_after_nested_interval_ends(spark):
    observations = [(5, "08:00", 1000, 1), (5, "16:00", 1400, 1)]
    observations += [(6, "09:00", 1210, 3), (6, "09:30", 1220, 3)]
    history = [
        make_log(user_id, f"2024-01-10 {time}", km, app_km=km - offset)
        for user_id, time, km, offset in [*observations, (None, "12:00", 1250, 1)]
    ]
    result_df = attribute_logs(
        create_df(spark, HISTORY, history), spark.range(0).toDF("user_id")
    )
    assert collect_sorted_rows(result_df.select("likely_user_id", "basis")) == [
        (5, "between")
    ]


@pytest.mark.usefixtures("as_if_large")
def test_attribution_finds_best_match_for_every_log_in_skewed_cell(spark, monkeypatch):
    monkeypatch.setattr(attribution, "LOGS_PER_TASK", 50)
    daily_readings = [
        ("08:00", 1000, True),
        ("12:00", 1050, False),
        ("16:00", 1090, True),
    ]
    history = [
        make_log(
            user_id if is_identified else None,
            f"2024-01-10 {time}",
            km,
            str(user_id),
            app_km=km - user_id / 100,
        )
        for user_id in range(300)
        for time, km, is_identified in daily_readings
    ]
    result_df = attribute_logs(
        create_df(spark, HISTORY, history), spark.range(0).toDF("user_id")
    )
    actual = collect_sorted_rows(result_df.select("likely_user_id", "event_type"))
    assert actual == [(user_id, str(user_id)) for user_id in range(300)]
