"""Tests comparing catalog queries with reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from odowatch.catalog import QUERIES
from odowatch.functions.periods import Period
from tests.support import (
    LARGE_DATA_CONF,
    SQL_STATEMENTS,
    assert_tables_equal,
    make_log,
    collect_sorted_rows,
    run_sql,
    session_settings,
    write_tables,
)


def run_selected_queries(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since a single query leaves cores idle."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def realistic_results(request, spark, small_dir):
    return run_selected_queries(request, spark, small_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with session_settings(spark, LARGE_DATA_CONF):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_realistic_tables(realistic_results, small_dir, name):
    expected = run_sql(SQL_STATEMENTS[name], small_dir)
    assert expected.num_rows > 0
    assert_tables_equal(realistic_results[name].result(), expected)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables(awkward_results, awkward_dir, name):
    expected = run_sql(SQL_STATEMENTS[name], awkward_dir)
    assert expected.num_rows > 0
    assert_tables_equal(awkward_results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(empty_results, empty_dir, name):
    actual = empty_results[name].result()
    if name in SQL_STATEMENTS:
        assert_tables_equal(actual, run_sql(SQL_STATEMENTS[name], empty_dir))
    else:
        assert actual.num_rows == 0


def test_report_row_order_matches_sql(spark, awkward_dir):
    actual = QUERIES["report_order"](spark, awkward_dir).toArrow()
    assert (
        actual.to_pylist()
        == run_sql(SQL_STATEMENTS["report_order"], awkward_dir).to_pylist()
    )


@pytest.mark.parametrize("types", [3, 21_000])
def test_user_type_effects_avoids_collect_at_any_cardinality(spark, tmp_path, types):
    logs = [
        make_log(n % 97, "2024-01-05", n // 40_000, f"type {n % types}")
        for n in range(50_000)
    ]
    data_dir = write_tables(tmp_path, history=logs)
    with patch.object(
        type(spark.range(0)), "collect", side_effect=AssertionError("collected")
    ):
        actual = QUERIES["user_type_effects"](spark, data_dir)
    assert_tables_equal(actual, run_sql(SQL_STATEMENTS["user_type_effects"], data_dir))


def test_period_bounds_match_report_periods(spark, fleet_dir):
    bounds = collect_sorted_rows(QUERIES["period_bounds"](spark, fleet_dir))
    assert bounds and bounds == [
        (day, Period.previous_day(day).first_day, Period.trailing(day).first_day)
        for day, _, _ in bounds
    ]
