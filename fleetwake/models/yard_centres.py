"""Estimate optimal yard locations with k-means on the pings, initialized at the current yards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
)

from fleetwake.functions.geo import position_col, squared_degrees
from fleetwake.operators.boxes import box_centres, filter_valid_boxes
from fleetwake.operators.joins import MAX_BROADCAST_BYTES, estimate_size_bytes
from fleetwake.session import cached, materialize

# A weighted point is a position and the number of pings it represents.
WEIGHTED_POINT_COLUMNS = ["latitude", "longitude", "pings"]


def fit_yard_centroids(
    pings: DataFrame, geofences: DataFrame, passes: int = 10, radius_degrees: float = 2
) -> DataFrame:
    """Run `passes` k-means iterations with one centroid per yard, using planar distance.

    Only pings within `radius_degrees` of a yard are used. Ties go to the lowest ID, and a centroid
    with no pings does not move. Every task receives all centroids, so each iteration shuffles only
    per-yard sums.
    """
    initial_centroids = box_centres(filter_valid_boxes(geofences, "yard"))
    if estimate_size_bytes(initial_centroids) > MAX_BROADCAST_BYTES:
        raise ValueError(
            "There are too many yards to send their centres to every task."
        )
    points = pings.select("latitude", "longitude", lit(1).alias("pings"))
    nearby_points = _assign_nearest_centroid(points, initial_centroids).filter(
        sqrt("distance") <= radius_degrees
    )
    centroids = initial_centroids.withColumn("pings", lit(0).cast("bigint"))
    with cached(nearby_points.select(*WEIGHTED_POINT_COLUMNS)) as points:
        for _ in range(passes):
            centroids = materialize(
                _update_centroids(
                    centroids, _assign_nearest_centroid(points, centroids)
                )
            )

    displacement = sqrt(squared_degrees(col("start"), position_col()))
    with_start = centroids.join(
        initial_centroids.select("geofence_id", position_col().alias("start")),
        "geofence_id",
    )
    return with_start.select(
        "geofence_id", *WEIGHTED_POINT_COLUMNS, displacement.alias("moved_degrees")
    )


def _assign_nearest_centroid(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the nearest centroid's `geofence_id` (lowest on ties) and the squared `distance` to it."""

    def build_candidate(centroid: Column) -> Column:
        distance = squared_degrees(position_col(), centroid).alias("distance")
        return struct(distance, centroid["geofence_id"].alias("geofence_id"))

    all_centroids = centroids.select(
        collect_list(struct("geofence_id", "latitude", "longitude"))
    )
    return (
        points.withColumn("centres", all_centroids.scalar())
        .withColumn("nearest", array_min(transform("centres", build_candidate)))
        .select(*WEIGHTED_POINT_COLUMNS, "nearest.geofence_id", "nearest.distance")
    )


def _update_centroids(centroids: DataFrame, assignments: DataFrame) -> DataFrame:
    """Recompute each centroid as the weighted mean of its assigned points.

    Each centroid is included as a zero-weight point so that empty clusters are not dropped.
    """
    points = assignments.drop("distance").unionByName(
        centroids.withColumn("pings", lit(0))
    )
    total_pings = F.sum("pings")
    means = (
        coalesce(try_divide(F.sum(col(name) * col("pings")), total_pings), F.max(name))
        for name in ("latitude", "longitude")
    )
    return (
        points.groupBy("geofence_id")
        .agg(*means, total_pings)
        .toDF("geofence_id", *WEIGHTED_POINT_COLUMNS)
    )
