"""Predict each user's risk of an exception on their next active day, and of becoming inactive."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odowatch.functions.counts import log_counts, sum_if
from odowatch.functions.flags import is_valid_reading
from odowatch.functions.periods import PERIOD_DAYS, Period
from odowatch.plans.logs import count_per_user_day, filter_with_user_and_time
from odowatch.workspace import checkpoint

RIDGE_PENALTY = 1e-3
# Floating-point summation order is nondeterministic, so further digits vary between runs.
RISK_DECIMALS = 8
NUM_TRAINING_DATES = 7


def predict_exception_risk(logs: DataFrame, cutoff: date) -> DataFrame:
    """Return the exception probability and actual outcome per user-day on or after ``cutoff``.

    The model is trained on days before ``cutoff``. Each day's features use only earlier days: the
    frequency and recency of failures, and whether the device ended its last active day failing.
    """
    created_at = F.col("create_date")
    last_exception_at = F.max(F.when(F.col("is_exception"), created_at))
    ended_failing = last_exception_at == F.max(
        F.when(F.col("is_exception") | is_valid_reading(), created_at)
    )
    user_days = (
        filter_with_user_and_time(logs)
        .groupBy("user_id", "log_date")
        .agg(*log_counts(), ended_failing.alias("ended_failing"))
        .withColumn("had_exception", F.col("exceptions") > 0)
    )

    user_window = Window.partitionBy("user_id").orderBy("log_date")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    exception_flag = F.col("had_exception").cast("int")

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    features = {
        "bad_day_odds": F.log(
            (sum_preceding(exception_flag) + 0.5)
            / (sum_preceding(1 - exception_flag) + 1.5)
        ),
        "exception_rate": F.log(
            (sum_preceding(F.col("exceptions")) + 0.5)
            / (sum_preceding(F.col("logs")) + 10)
        ),
        "recent_bad_days": F.avg(exception_flag).over(user_window.rowsBetween(-3, -1)),
        "last_day_rate": F.lag(F.col("exceptions") / F.col("logs")).over(user_window),
        "was_failing": F.lag(F.col("ended_failing").cast("int")).over(user_window),
    }
    examples = checkpoint(user_days.withColumns(features).fillna(0, list(features)))
    is_training = F.col("log_date") < cutoff
    risk = fit_risk_model(examples.filter(is_training), list(features), "had_exception")
    return examples.filter(~is_training).select(
        "user_id", "log_date", "had_exception", risk
    )


def inactivity_period(
    cutoff: date, num_training_dates: int = NUM_TRAINING_DATES
) -> Period:
    """Return the date range of logs required by `predict_inactivity_risk`."""
    first_as_of_date = cutoff - timedelta(PERIOD_DAYS + num_training_dates - 1)
    return Period(
        first_as_of_date - timedelta(2 * PERIOD_DAYS),
        cutoff + timedelta(PERIOD_DAYS - 1),
    )


def predict_inactivity_risk(
    logs: DataFrame, cutoff: date, num_training_dates: int = NUM_TRAINING_DATES
) -> DataFrame:
    """Predict next-period inactivity risk for each user active in the period before ``cutoff``.

    The model is trained on ``num_training_dates`` consecutive as-of dates whose labels are all
    known by ``cutoff``. Later logs are used only to populate ``went_inactive``.
    """
    as_of_dates = [
        cutoff,
        *(cutoff - timedelta(PERIOD_DAYS + n) for n in range(num_training_dates)),
    ]
    age_days = F.date_diff("as_of", "log_date")
    is_recent = age_days.between(1, PERIOD_DAYS)
    is_older = age_days.between(PERIOD_DAYS + 1, 2 * PERIOD_DAYS)
    idle_days = F.min(F.when(is_recent, age_days)) - 1
    activity_rate = F.count_if(is_recent | is_older) / (F.max(age_days) - idle_days + 2)
    features = {
        "idle_days": F.log1p(idle_days),
        "recent_days": F.log(F.count_if(is_recent)),
        "older_days": F.log1p(F.count_if(is_older)),
        "recent_logs": F.log(sum_if(is_recent, F.col("logs"))),
        "missed_days": idle_days * activity_rate,
    }
    examples = checkpoint(
        count_per_user_day(logs)
        .withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .filter(age_days.between(1 - PERIOD_DAYS, 2 * PERIOD_DAYS))
        .groupBy("user_id", "as_of")
        .agg(
            (F.min(age_days) > 0).alias("went_inactive"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter(F.isnotnull("idle_days"))
    )
    is_training = F.col("as_of") < cutoff
    risk = fit_risk_model(examples.filter(is_training), list(features), "went_inactive")
    return examples.filter(~is_training).select("user_id", "went_inactive", risk)


def fit_risk_model(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a ridge logistic regression and return the predicted ``risk`` as a column expression.

    Falls back to the Laplace-smoothed positive rate if the training data is missing either class.
    """
    total, positives = training_df.agg(F.count("*"), F.count_if(label_col)).first()
    if positives in (0, total):
        log_odds = F.lit(math.log((positives + 1) / (total - positives + 1)))
    else:
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        labelled_df = training_df.withColumn("label", F.col(label_col).cast("double"))
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=RIDGE_PENALTY, tol=1e-3
        )
        model = regression.fit(assembler.transform(labelled_df))
        terms = (
            float(weight) * F.col(name)
            for weight, name in zip(model.coefficients, feature_cols)
        )
        log_odds = sum(terms, F.lit(model.intercept))
    return F.round(1 / (1 + F.exp(-log_odds)), RISK_DECIMALS).alias("risk")
