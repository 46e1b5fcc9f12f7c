"""Multiplicative model of expected exceptions per log: a user factor times an event type factor.

The factors make users with different event type distributions comparable. They are estimated by
iterative proportional fitting on the counts per user and type: type factors start at 1, and each
iteration updates the user factors, then the type factors. A user or type with no exceptions has a
factor of 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odowatch.functions.counts import log_counts
from odowatch.operators.skew import join_lookup
from odowatch.plans.logs import filter_with_user
from odowatch.workspace import checkpoint, materialize


def fit_effects(logs: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit the factors, returning a row per user (``kind="user"``) and per type (``kind="type"``).

    Event types are free text and, like users, have unbounded cardinality, so neither set of
    factors is collected to the driver.
    """
    counts = filter_with_user(logs).groupBy("user_id", "event_type").agg(*log_counts())
    cells = materialize(counts.drop("under_zero"))
    weighted_cells = cells.withColumn("factor", F.lit(1.0))
    for _ in range(iterations):
        user_factors = checkpoint(_refit_factors(weighted_cells, "user_id"))
        type_factors = _refit_factors(
            join_lookup(cells, user_factors, ["user_id"]), "event_type"
        )
        weighted_cells = join_lookup(cells, type_factors, ["event_type"])
    return (
        user_factors.withColumn("kind", F.lit("user"))
        .unionByName(
            type_factors.withColumn("kind", F.lit("type")), allowMissingColumns=True
        )
        .select("kind", "user_id", "event_type", "factor")
    )


def _refit_factors(weighted_cells: DataFrame, key: str) -> DataFrame:
    """Refit the factor for each ``key``, holding the other dimension's factors fixed."""
    exposure = F.expr("sum(logs * factor)")
    return weighted_cells.groupBy(key).agg(_factor(F.sum("exceptions"), exposure))


def _factor(exceptions: Column, exposure: Column) -> Column:
    return F.when(exceptions > 0, exceptions / exposure).otherwise(0.0).alias("factor")
