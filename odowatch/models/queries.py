"""Entry points for running the models on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from odowatch.defaults import EXCEPTION_RISK_CUTOFF, ODOMETER_ESTIMATE_CUTOFF, RUN_DATE
from odowatch.models.anomalies import score_daily_anomalies
from odowatch.models.attribution import attribute_logs, find_shared_profiles
from odowatch.models.estimate import estimate_readings
from odowatch.models.risk import (
    predict_exception_risk,
    inactivity_period,
    predict_inactivity_risk,
)
from odowatch.models.segments import cluster_users_by_faults
from odowatch.plans.logs import read_logs
from odowatch.sources.tables import ParquetSource


def exception_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = EXCEPTION_RISK_CUTOFF
) -> DataFrame:
    """Predict the probability of an exception for each active user-day on or after the cutoff."""
    return predict_exception_risk(read_logs(spark, data_dir), cutoff)


def inactivity_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = RUN_DATE
) -> DataFrame:
    """Predict each active user's probability of inactivity in the period starting at the cutoff."""
    return predict_inactivity_risk(
        read_logs(spark, data_dir, inactivity_period(cutoff)), cutoff
    )


def user_fault_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into up to five segments by odometer fault pattern."""
    return cluster_users_by_faults(read_logs(spark, data_dir))


def odometer_estimate_model(
    spark: SparkSession, data_dir: str, cutoff: date = ODOMETER_ESTIMATE_CUTOFF
) -> DataFrame:
    """Estimate the physical reading from the app reading for logs on or after the cutoff."""
    return estimate_readings(read_logs(spark, data_dir), cutoff)


def anomalous_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user-day for anomalies in event types, timing and readings."""
    shared_profiles = find_shared_profiles(ParquetSource(spark, data_dir).users())
    return score_daily_anomalies(read_logs(spark, data_dir), shared_profiles)


def shared_profile_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute logs with a shared profile or a null user to the most likely user."""
    source = ParquetSource(spark, data_dir)
    return attribute_logs(source.history(), find_shared_profiles(source.users()))
