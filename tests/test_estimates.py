"""Tests that sketches and samples match exact results within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from odowatch.analytics import queries, sketches
from odowatch.analytics.audit import sample_exceptions
from odowatch.plans.logs import flag_logs, read_logs
from odowatch.plans.sql import DATED, FLAGGED, IDENTIFIED
from odowatch.sources.tables import ParquetSource
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def generate_logs(
    spark, num_rows, user="id", created="TIMESTAMP_NTZ '2024-01-01'", km="0"
):
    column_exprs = {
        "user_id": user,
        "create_date": created,
        "physical_odometer_km": f"double({km})",
    }
    df = spark.range(num_rows).withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    )
    return flag_logs(df.withColumn("event_type", F.lit("Drive")))


def test_approx_active_users_within_tolerance(spark, data_dir):
    exact_sql = f"""
        WITH days AS (
            SELECT DISTINCT account_id, log_date, user_id
            FROM {DATED} JOIN fleet_users ON id = user_id WHERE account_id IS NOT NULL
        )
        SELECT d.account_id, d.log_date, count(*) FILTER (u.log_date = d.log_date),
               count(DISTINCT user_id)
        FROM (SELECT DISTINCT account_id, log_date FROM days) d
        JOIN days u ON u.account_id = d.account_id AND d.log_date - u.log_date BETWEEN 0 AND 8
        GROUP BY ALL
    """
    expected = collect_sorted_rows(run_sql(exact_sql, data_dir))
    actual = collect_sorted_rows(queries.approx_active_users(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[2:] == pytest.approx(expected_row[2:], rel=0.05, abs=1)


def test_large_account_sketch_is_compact_and_accurate(spark, tmp_path):
    alternating_days_expr = "make_timestamp_ntz(2024, 1, 1 + id % 2, 0, 0, 0)"
    logs_df = generate_logs(spark, 300_000, created=alternating_days_expr)
    users_df = spark.range(300_000).withColumn("account_id", F.lit(1).cast("bigint"))
    sketches.store_user_sketches(logs_df, users_df, str(tmp_path))
    actual = [
        row[2:]
        for row in collect_sorted_rows(
            sketches.estimate_active_users(spark, str(tmp_path))
        )
    ]
    assert sum(actual, ()) == pytest.approx(
        (150_000, 150_000, 150_000, 300_000), rel=0.05
    )
    assert (
        spark.read.parquet(str(tmp_path)).agg(F.max(F.length("sketch"))).first()[0]
        < 17_000
    )


def test_approx_delay_quantiles_within_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT log_date, list_sort(list((epoch_us(received_at) - epoch_us(create_date)) / 1e6))
        FROM {FLAGGED} WHERE create_date IS NOT NULL GROUP BY ALL
    """
    delays_by_day = dict(collect_sorted_rows(run_sql(exact_sql, data_dir)))
    actual = collect_sorted_rows(queries.approx_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (day, len(values)) for day, values in delays_by_day.items()
    ]
    for day, n, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.002) * n), 1)
            max_rank = min(math.ceil((quantile + 0.002) * n + 1), n)
            assert (
                delays_by_day[day][min_rank - 1]
                <= estimate
                <= delays_by_day[day][max_rank - 1]
            )


def assert_frequency_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        km for km, count in exact_counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for km, estimate in estimates.items():
        assert exact_counts[km] >= 0.005 * total
        assert abs(estimate - exact_counts[km]) <= 0.005 * total


def test_approx_frequent_readings_within_tolerance(spark, data_dir):
    exact_sql = f"SELECT physical_odometer_km, count(*) FROM {FLAGGED} WHERE is_under_zero GROUP BY ALL"
    actual = dict(
        collect_sorted_rows(queries.approx_frequent_bad_readings(spark, data_dir))
    )
    assert_frequency_estimates(
        actual, dict(collect_sorted_rows(run_sql(exact_sql, data_dir)))
    )


def test_frequent_readings_when_cardinality_exceeds_sketch_capacity(spark):
    km_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE -10 - id END"
    )
    logs_df = generate_logs(spark, 500_000, km=km_expr)
    actual = dict(
        collect_sorted_rows(sketches.find_frequent_negative_readings(logs_df))
    )
    assert actual == {-1.0: pytest.approx(5_000, abs=2_500)}


def test_audit_sample_is_stratified_weighted_and_deterministic(spark, data_dir):
    population_sql = f"""
        SELECT account_id, user_id, event_type, create_date, physical_odometer_km
        FROM {IDENTIFIED} JOIN fleet_users ON id = user_id
        WHERE is_exception AND account_id IS NOT NULL
    """
    population = collect_sorted_rows(run_sql(population_sql, data_dir))
    sample = collect_sorted_rows(queries.exception_audit_sample(spark, data_dir))
    assert Counter((row[0], *row[2:6]) for row in sample) <= Counter(population)

    samples_by_account = defaultdict(list)
    for account_id, sample_no, *_, weight in sample:
        samples_by_account[account_id].append((sample_no, weight))
    assert samples_by_account == {
        account_id: [(n + 1, size / min(size, 20)) for n in range(min(size, 20))]
        for account_id, size in Counter(row[0] for row in population).items()
    }

    error = sum(row[6] for row in sample if row[5] < 0) - sum(
        row[4] < 0 for row in population
    )
    assert abs(error) <= 2 * math.sqrt(sum(row[6] ** 2 for row in sample))
    repartitioned_df = read_logs(spark, data_dir).repartition(5)
    assert (
        collect_sorted_rows(
            sample_exceptions(repartitioned_df, ParquetSource(spark, data_dir).users())
        )
        == sample
    )


def test_audit_sample_is_uniform_with_duplicate_logs(spark):
    logs_df = generate_logs(
        spark, 50_000, user="id div 100", km="if(id % 100 < 30, 0, -id)"
    )
    users_df = spark.range(500).withColumn("account_id", F.col("id"))
    duplicate_count = F.count_if(F.col("physical_odometer_km") == 0).alias("n")
    account_counts_df = (
        sample_exceptions(logs_df, users_df).groupBy("account_id").agg(duplicate_count)
    )
    mean, variance = account_counts_df.agg(F.mean("n"), F.variance("n")).first()
    assert mean == pytest.approx(20 * 0.3, abs=0.3)
    assert variance == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, abs=0.8)
