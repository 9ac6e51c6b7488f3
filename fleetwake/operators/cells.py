"""Recursive spatial partitioning for searches that prune whole cells at a time.

Each cell is subdivided over the bounding box of its own points. A dense yard and a continent
therefore take the same number of iterations, and a search only descends where needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from fleetwake.functions.geo import AXES, DistanceMetric, position_col


def assign_root_cell(df: DataFrame, metric: DistanceMetric, *columns: str) -> DataFrame:
    """Select `columns`, `position` and axes, and assign the root `cell` (its own `parent`)."""
    root_id = lit(0).cast("bigint")
    axes = [value.alias(axis) for axis, value in metric.vector(position_col()).items()]
    return df.select(
        *columns,
        position_col().alias("position"),
        *axes,
        root_id.alias("parent"),
        root_id.alias("cell"),
    )


def compute_cell_extents(
    points: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each cell's `extent`: its `size`, `low` and `high` corners, and any `extra_aggs`."""
    extent = struct(
        count("*").alias("size"),
        struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
        *extra_aggs,
    )
    return points.groupBy(*keys, "parent", "cell").agg(extent.alias("extent"))


def split_cells(points: DataFrame, num_bins: int) -> DataFrame:
    """Assign points to child cells, `num_bins` per axis. Points must have their cell's `extent`."""
    normalized_coords = (
        f"try_divide({axis} - extent.low.{axis}, extent.high.{axis} - extent.low.{axis})"
        for axis in AXES
    )
    bin_indices = ", ".join(
        f"least(floor({coord} * {num_bins}), {num_bins - 1})"
        for coord in normalized_coords
    )
    child_id = expr(f"xxhash64(cell, {bin_indices})")
    return points.withColumns({"parent": col("cell"), "cell": child_id}).drop("extent")
