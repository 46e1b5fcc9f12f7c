"""Tests for physical plan properties that the queries need to scale."""

import re
import shutil

import pytest
from pyspark.sql import functions as F

from odowatch.analytics.audit import find_restatements
from odowatch.catalog import QUERIES
from odowatch.defaults import RUN_DATE
from odowatch.functions.periods import Period
from odowatch.models.risk import predict_inactivity_risk
from odowatch.plans.logs import flag_logs, read_logs
from odowatch.plans.report import (
    exception_details,
    compute_metrics,
    count_by_exception_type,
    build_trailing_reports,
)
from odowatch.sources.schemas import REPORT_RUNS
from odowatch.sources.tables import ParquetSource
from tests.support import assert_tables_equal, data_files, session_settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_final_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def find_log_scans(plan):
    return re.findall(r"FileScan parquet .*driver_history.*", plan)


def test_report_scans_once_with_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_final_plan(QUERIES["trailing_report"](spark, small_dir))
    (scan,) = find_log_scans(plan)
    assert "GreaterThanOrEqual(create_date,2024-01-12T00:00)" in scan
    assert "LessThan(create_date,2024-01-21T00:00)" in scan
    assert scan.endswith(
        "event_type:string,create_date:timestamp_ntz,physical_odometer_km:double>"
    )
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop|Broadcast", plan)


def test_reports_for_date_range_scan_logs_once(spark, small_dir):
    logs = read_logs(spark, small_dir)
    profiles = QUERIES["user_profiles"](spark, small_dir)
    reports = build_trailing_reports(logs, profiles, Period.trailing(RUN_DATE))
    assert len(find_log_scans(get_final_plan(reports))) == 1


def test_date_partitioned_logs_are_pruned_to_period(spark, fleet_dir, tmp_path):
    history = ParquetSource(spark, fleet_dir).history()
    writer = history.withColumn("log_date", F.to_date("create_date")).write.partitionBy(
        "log_date"
    )
    writer.parquet(f"{tmp_path}/driver_history.parquet")
    (scan,) = find_log_scans(
        get_final_plan(QUERIES["previous_day"](spark, str(tmp_path)))
    )
    assert re.search(r"PartitionFilters: \[[^]]*log_date#\d+ >= 2024-01-19", scan)
    for name in ("previous_day", "stream_odometer_state"):
        assert_tables_equal(
            QUERIES[name](spark, str(tmp_path)), QUERIES[name](spark, fleet_dir)
        )


@pytest.mark.parametrize("name", ["late_log_restatement", "inactivity_risk_model"])
def test_unused_date_partitions_are_not_read(spark, small_dir, tmp_path, name):
    history = ParquetSource(spark, small_dir).history()
    writer = history.withColumn("log_date", F.to_date("create_date")).write.partitionBy(
        "log_date"
    )
    writer.parquet(f"{tmp_path}/driver_history.parquet")
    shutil.copy(f"{small_dir}/report_runs.parquet", tmp_path)
    (old_file,) = data_files(tmp_path / "driver_history.parquet/log_date=2000-01-01")
    # Corrupt the file so that any read of this partition fails.
    old_file.write_bytes(b"not Parquet")

    logs = flag_logs(history)
    runs = ParquetSource(spark, small_dir).read(REPORT_RUNS)
    unpruned = (
        predict_inactivity_risk(logs, RUN_DATE)
        if "risk" in name
        else find_restatements(logs, runs)
    )
    assert_tables_equal(QUERIES[name](spark, str(tmp_path)), unpruned)


@pytest.mark.parametrize(
    "report",
    [
        exception_details,
        lambda logs: compute_metrics(
            count_by_exception_type(logs, ["user_id"]), ["user_id"]
        ),
    ],
)
def test_skewed_user_triggers_adaptive_skew_join(spark, report):
    history = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id",
        "md5(string(id)) AS event_type",
        "TIMESTAMP_NTZ '2024-01-19' AS create_date",
        "double(-id) AS physical_odometer_km",
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with session_settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(report(flag_logs(history)))


@pytest.mark.parametrize(
    "name",
    [
        "exception_streaks",
        "exception_onset_transitions",
        "odometer_jumps",
        "odometer_repair",
        "fault_episodes",
        "unexplained_exceptions",
    ],
)
def test_skewed_user_timeline_is_sliced_and_scanned_once(spark, awkward_dir, name):
    plan = get_final_plan(QUERIES[name](spark, awkward_dir))
    assert re.search(r"Window \[.*\], \[user_id#\d+L, [^]]*_slice#\d+\]", plan)
    assert len(find_log_scans(plan)) == 1
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["top_users_per_account", "exception_audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(QUERIES[name](spark, small_dir))
    )


@pytest.mark.parametrize("name", ["extract_reconciliation", "extract_report_replay"])
def test_each_line_is_split_once(spark, small_dir, name):
    assert get_final_plan(QUERIES[name](spark, small_dir)).count("split(line_text") == 1
