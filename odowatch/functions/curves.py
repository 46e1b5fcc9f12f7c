"""Plausibility limits and isotonic regression for odometer readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The maximum odometer increase between two logs is a fixed tolerance plus a limit per elapsed hour.
TOLERANCE_KM = 10
MAX_SPEED_KMH = 200
# Maximum drift of the app odometer in either direction, as a fraction of the distance driven.
MAX_DRIFT = 0.05


def max_plausible_km(hours: Column) -> Column:
    """Return the maximum plausible odometer increase over ``hours``."""
    return TOLERANCE_KM + MAX_SPEED_KMH * hours


def fit_isotonic(values: Column, weights: Column) -> Column:
    """Return the non-decreasing weighted least-squares fit of ``values``.

    Uses the pool adjacent violators algorithm: each value starts a block that is merged with
    preceding blocks of higher mean. Blocks are stored in reverse order. Sorted input is unchanged.
    """

    def make_block(
        mean: Column, weight: Column, first_index: Column, last_index: Column
    ) -> Column:
        fields = {
            "mean": mean,
            "weight": weight,
            "first": first_index,
            "last": last_index,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def merge_if_violating(block: Column, previous: Column) -> Column:
        weight = block["weight"] + previous["weight"]
        mean = block["mean"] + (previous["mean"] - block["mean"]) * (
            previous["weight"] / weight
        )
        merged = make_block(mean, weight, previous["first"], block["last"])
        return F.when(previous["mean"] > block["mean"], merged).otherwise(block)

    def push_block(blocks: Column, point: Column) -> Column:
        def replace_merged_blocks(block: Column) -> Column:
            return F.concat(
                F.array(block), F.filter(blocks, lambda b: b["last"] < block["first"])
            )

        return F.aggregate(blocks, point, merge_if_violating, replace_merged_blocks)

    def expand(block: Column) -> Column:
        return F.array_repeat(block["mean"], block["last"] - block["first"] + 1)

    points = F.transform(values, lambda value, i: make_block(value, weights[i], i, i))
    initial = F.array().cast(
        "array<struct<mean:double,weight:bigint,first:int,last:int>>"
    )
    fitted = F.flatten(
        F.transform(F.reverse(F.aggregate(points, initial, push_block)), expand)
    )
    return F.when(values == F.sort_array(values), values).otherwise(fitted)
