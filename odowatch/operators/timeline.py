"""Skew-aware lag and lead over each key's timeline.

Most keys fit in a single window partition. A hot key, such as the profile shared by all
unidentified vehicles, would send a large part of the table to one task. Its timeline is instead
range-partitioned into slices of roughly equal row count, regardless of how the rows are distributed
over time, and only each slice's first and last values are propagated between slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from odowatch.operators.skew import find_hot_keys
from odowatch.workspace import materialize

PREVIOUS, NEXT = "previous", "next"


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    next_order: Sequence[str] | None = None,
) -> DataFrame:
    """Add the previous and next non-null value of each column in ``values``, within each key.

    The ``keys`` and ``order`` columns must be non-null. Each column ``x`` in ``values`` produces
    ``previous_x`` and ``next_x``; Spark prunes any that are unused.
    ``next_order`` optionally specifies different tie-breaking for the next values.

    Duplicate rows of a hot key are collapsed into one, with the original row count in ``copies``.
    """
    directions_by_order = {tuple(order): [PREVIOUS]}
    directions_by_order.setdefault(tuple(next_order or order), []).append(NEXT)
    hot_keys = find_hot_keys(df, keys[0])
    is_hot = F.col(keys[0]).isin(*hot_keys)
    non_hot_df = df.filter(~is_hot).withColumn("copies", F.lit(1).cast("bigint"))
    for order_cols, directions in directions_by_order.items():
        window = Window.partitionBy(*keys).orderBy(*order_cols)
        non_hot_df = non_hot_df.withColumns(
            _neighbour_columns(window, directions, values)
        )
    if not hot_keys:
        return non_hot_df

    hot_df = df.filter(is_hot).groupBy(*df.columns).agg(F.count("*").alias("copies"))
    for order_cols, directions in directions_by_order.items():
        sliced_df = assign_slices(hot_df, keys, order_cols)
        hot_df = _with_neighbours_across_slices(
            sliced_df, keys, order_cols, directions, values
        )
    return non_hot_df.unionByName(hot_df.select(*non_hot_df.columns))


def assign_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_slice``, a range partition ID that increases along each key's timeline.

    The result is materialized so that slice IDs are stable across task retries.
    """
    partitioned_df = df.repartitionByRange(*keys, *order)
    return materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))


def _with_neighbours_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    directions: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Add neighbour values within each slice, falling back to the nearest value in other slices."""
    slice_keys = [*keys, "_slice"]
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    boundary_aggs, fallback_cols = [], {}
    for direction in directions:
        agg_func = F.max_by if direction == PREVIOUS else F.min_by
        for value_col in values:
            name = f"_beyond_{direction}_{value_col}"
            boundary_aggs.append(
                agg_func(
                    value_col, F.when(F.isnotnull(value_col), F.struct(*order))
                ).alias(name)
            )
            fallback_cols[name] = _nearest_non_null(name, direction, cross_slice_window)
    boundaries = (
        sliced_df.groupBy(*slice_keys).agg(*boundary_aggs).withColumns(fallback_cols)
    )
    in_slice_cols = _neighbour_columns(
        Window.partitionBy(*slice_keys).orderBy(*order), directions, values
    )
    neighbour_cols = {
        name: F.coalesce(expr, f"_beyond_{name}")
        for name, expr in in_slice_cols.items()
    }
    return (
        sliced_df.join(boundaries, slice_keys, "left")
        .withColumns(neighbour_cols)
        .drop(*fallback_cols)
    )


def _neighbour_columns(
    window: WindowSpec, directions: Sequence[str], values: Sequence[str]
) -> dict[str, Column]:
    return {
        f"{direction}_{value_col}": _nearest_non_null(value_col, direction, window)
        for direction in directions
        for value_col in values
    }


def _nearest_non_null(value_col: str, direction: str, window: WindowSpec) -> Column:
    if direction == PREVIOUS:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(value_col, ignorenulls=True).over(preceding_window)
    # first() over the following rows would rescan the rest of the window for every row.
    return F.expr(f"lead(`{value_col}`) IGNORE NULLS").over(window)
