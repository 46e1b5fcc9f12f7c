"""Segments of users whose odometers fail in the same way.

Most users are healthy and a few are extreme, so k-means often settles badly from a single start,
and MLlib's takes no starting centres. Many starts are tried on a coarse grid of the users, and the
best one is then iterated over all users on the cluster.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odowatch.functions.flags import is_missing
from odowatch.plans.logs import filter_with_user
from odowatch.workspace import checkpoint

RATIO_COLUMNS = ("zero_share", "negative_share", "missing_share")
# The shares add up to at most 1, so the grid has under 24,000 cells for any number of users.
GRID_STEPS = 50
NUM_RESTARTS = 20
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-3


def cluster_users_by_faults(
    logs: DataFrame, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Each user's shares of zero, negative and missing readings, and their k-means segment.

    Segments are numbered from the healthiest. There are fewer if users hardly differ.
    """
    is_negative = F.col("is_under_zero")
    failures = (F.col("is_exception") & ~is_negative, is_negative, is_missing())
    shares = (
        (F.count_if(fails) / F.count("*")).alias(n)
        for n, fails in zip(RATIO_COLUMNS, failures)
    )
    users = checkpoint(filter_with_user(logs).groupBy("user_id").agg(*shares))

    largest = users.agg(F.max(F.expr(" + ".join(RATIO_COLUMNS)))).scalar()
    cell = F.array(
        *(F.floor(GRID_STEPS * F.try_divide(name, largest)) for name in RATIO_COLUMNS)
    )
    points, weights = _group_means(users, cell)
    if not len(points):
        return users.withColumn("segment", F.lit(0).cast("bigint"))

    random = np.random.default_rng(seed)
    starts = (
        _fit_weighted_kmeans(points, weights, segments, random)
        for _ in range(NUM_RESTARTS)
    )
    centres = min(
        starts,
        key=lambda start: weights @ _squared_distances(points, start).min(axis=1),
    )
    for _ in range(MAX_ITERATIONS):
        earlier, (centres, _) = centres, _group_means(users, _nearest_centroid(centres))
        if (
            np.sqrt(_squared_distances(centres, earlier).min(axis=1).max())
            <= CONVERGENCE_TOLERANCE * points.max()
        ):
            break
    return users.withColumn("segment", _nearest_centroid(centres))


def _group_means(users: DataFrame, group: Column) -> tuple[np.ndarray, np.ndarray]:
    """The mean shares and the size of each group of users, healthiest first."""
    groups = (
        users.groupBy(group)
        .agg(F.array(*map(F.mean, RATIO_COLUMNS)), F.count("*"))
        .collect()
    )
    groups.sort(key=lambda row: (round(sum(row[1]), 12), row[0]))
    return np.array([row[1] for row in groups]), np.array([row[2] for row in groups])


def _nearest_centroid(centres: np.ndarray) -> Column:
    """The position of the centre that is nearest to a user."""
    squares = (
        " + ".join(
            f"pow({name} - {at!r}D, 2)" for name, at in zip(RATIO_COLUMNS, centre)
        )
        for centre in centres.tolist()
    )
    distances = F.expr(f"array({', '.join(squares)})")
    return F.array_position(distances, F.array_min(distances)) - 1


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, segments: int, random: np.random.Generator
) -> np.ndarray:
    """Weighted k-means over the grid cells, from one random start."""
    centres = random.permutation(points)[:segments]
    for _ in range(MAX_ITERATIONS):
        nearest = _squared_distances(points, centres).argmin(axis=1)
        members = (nearest == segment for segment in np.unique(nearest))
        means = np.array(
            [np.average(points[mine], 0, weights[mine]) for mine in members]
        )
        if np.array_equal(means, centres):
            break
        centres = means
    return centres
