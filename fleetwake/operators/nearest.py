"""Exact k-nearest-neighbour join with no distance limit and no cross join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, when

from fleetwake.functions.geo import AXES, GLOBE, DistanceMetric
from fleetwake.operators.cells import (
    compute_cell_extents,
    assign_root_cell,
    split_cells,
)
from fleetwake.operators.joins import broadcast_if_small, union_by_name
from fleetwake.session import materialize

MAX_LEAF_SIZE = 256
SPLITS_PER_AXIS = 16
ROUNDING_MARGIN = 1e-12


def nearest(
    origins: DataFrame,
    origin_id: str,
    points: DataFrame,
    point_id: str,
    k: int,
    metric: DistanceMetric = GLOBE,
    small_cell: int = MAX_LEAF_SIZE,
) -> DataFrame:
    """Return the `k` nearest points to each origin, with their rank (`place`) and `distance`.

    For each origin, cells that cannot contain a nearest point are pruned. Distances are computed
    for the points in leaf cells, while cells larger than `small_cell` are split and pruned again.
    Ties are broken by the lowest point ID.
    """
    needs_split = expr(f"extent.size > {small_cell} AND extent.low <> extent.high")
    queries = assign_root_cell(origins, metric, origin_id).withColumnRenamed(
        "position", "origin"
    )
    points = assign_root_cell(
        _top_k_per_position(points, point_id, k), metric, point_id
    )
    leaf_queries, leaf_points = [], []
    while True:
        points = materialize(points)
        cell_extents = materialize(compute_cell_extents(points, []))
        cells = broadcast_if_small(cell_extents)
        if leaf_queries:
            queries = materialize(_find_candidate_cells(queries, origin_id, cells, k))
        else:
            # The root is the only cell, so there is nothing to join or prune yet.
            root_extent = cell_extents.select("extent").scalar()
            queries = materialize(queries.withColumn("extent", root_extent))
        points = points.join(cells.drop("parent"), "cell")
        leaf_queries.append(
            queries.filter(~needs_split).select("cell", origin_id, "origin")
        )
        leaf_points.append(
            points.filter(~needs_split).select("cell", point_id, "position")
        )
        queries = queries.filter(needs_split)
        if queries.isEmpty():
            break
        points = split_cells(points.filter(needs_split), SPLITS_PER_AXIS)

    distance_window = Window.partitionBy(origin_id).orderBy("distance", point_id)
    return (
        union_by_name(leaf_queries)
        .join(union_by_name(leaf_points), "cell")
        .withColumn("distance", metric.distance(col("origin"), col("position")))
        .select(
            origin_id,
            row_number().over(distance_window).alias("place"),
            point_id,
            "distance",
        )
        .filter(col("place") <= k)
    )


def _top_k_per_position(points: DataFrame, point_id: str, k: int) -> DataFrame:
    """Keep the `k` lowest IDs at each position, since no others can rank in the top `k`.

    Spark applies this limit before the shuffle.
    """
    position_window = Window.partitionBy("latitude", "longitude").orderBy(point_id)
    return points.withColumn("_rank", row_number().over(position_window)).filter(
        col("_rank") <= k
    )


def _find_candidate_cells(
    queries: DataFrame, origin_id: str, cells: DataFrame, k: int
) -> DataFrame:
    """Expand queries to child cells, pruning a cell if `k` points are guaranteed to be closer."""
    low_gaps = [f"extent.low.{axis} - {axis}" for axis in AXES]
    high_gaps = [f"{axis} - extent.high.{axis}" for axis in AXES]
    min_dist_sq = " + ".join(
        f"pow(greatest({low}, {high}, 0), 2)" for low, high in zip(low_gaps, high_gaps)
    )
    max_dist_sq = " + ".join(
        f"pow(least({low}, {high}), 2)" for low, high in zip(low_gaps, high_gaps)
    )
    origin_window = Window.partitionBy(origin_id)
    cumulative_count = F.sum("extent.size").over(origin_window.orderBy("farthest"))
    return (
        queries.select(origin_id, "origin", *AXES, col("cell").alias("parent"))
        .join(cells, "parent")
        .selectExpr(
            "*", f"sqrt({min_dist_sq}) AS closest", f"sqrt({max_dist_sq}) AS farthest"
        )
        .withColumn("enough", when(cumulative_count >= k, col("farthest")))
        .withColumn("bound", F.min("enough").over(origin_window))
        .filter(f"bound IS NULL OR closest <= bound + {ROUNDING_MARGIN}")
        .select(origin_id, "origin", *AXES, "cell", "extent")
    )
