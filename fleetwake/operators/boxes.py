"""Point-in-bounding-box spatial join, implemented as an equi-join on grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from fleetwake.functions.geo import Box, grid_cell, position_col, make_point

# Grid resolutions, with cell sides ranging from about 400 m to about 1,800 km.
CELLS_PER_DEGREE = (256, 64, 16, 4, 1, 1 / 4, 1 / 16)
CELLS_PER_BOX = 16
MIN_CELL_BUDGET = 10_000
BROADCAST_CELLS = 1_000_000

PLACE_KINDS = ("yard", "site")


def filter_valid_boxes(geofences: DataFrame, *kinds: str) -> DataFrame:
    """Return boxes with non-null bounds and min <= max, optionally filtered to `kinds`."""
    box = Box.of()
    valid_df = geofences.filter(
        (box.min_lat <= box.max_lat) & (box.min_lon <= box.max_lon)
    )
    return valid_df.filter(col("kind").isin(*kinds)) if kinds else valid_df


def box_centres(boxes: DataFrame) -> DataFrame:
    """Return the centre point of each bounding box."""
    box = Box.of()
    centre = make_point(
        (box.min_lat + box.max_lat) / 2, (box.min_lon + box.max_lon) / 2
    )
    return boxes.select("geofence_id", centre.alias("centre")).select(
        "geofence_id", "centre.*"
    )


class BoxGridIndex:
    """Spatial index that maps each grid cell to the bounding boxes intersecting it.

    A point is tested only against the boxes in its own cell. The index uses the finest resolution
    that fits a per-box cell budget. Its exact size is computed on construction and determines
    whether lookups use a broadcast join or a shuffle join.
    """

    def __init__(self, geofences: DataFrame, *kinds: str):
        boxes = filter_valid_boxes(geofences, *kinds)
        scale = col("scale")
        row_range, col_range = _cell_ranges(scale)
        cell_count = (row_range[1] - row_range[0] + 1).cast("bigint") * (
            col_range[1] - col_range[0] + 1
        )
        budget = greatest(count("*") * CELLS_PER_BOX, lit(MIN_CELL_BUDGET))
        grids = (
            boxes.withColumn(
                "scale", explode(lit([float(s) for s in CELLS_PER_DEGREE]))
            )
            .groupBy("scale")
            .agg(F.sum(cell_count).alias("cells"), budget.alias("budget"))
            .collect()
        )
        grids_within_budget = [grid for grid in grids if grid.cells <= grid.budget]
        coarsest_grid = min(grids, default=(1.0, 0, 0))
        self._scale, self._size, _ = max(grids_within_budget, default=coarsest_grid)

        row_range, col_range = _cell_ranges(self._scale)
        self._cover = (
            boxes.withColumn("_row", explode(sequence(*row_range)))
            .withColumn("_column", explode(sequence(*col_range)))
            .select("_row", "_column", struct("geofence_id", *Box._fields).alias("box"))
        )

    def matches(self, points: DataFrame, how: str = "inner") -> DataFrame:
        """Join each point to every box that contains it, adding `box` and `geofence_id`."""
        row, column = self._cell()
        join_condition = (col("_row") == row) & (col("_column") == column)
        join_condition &= Box.of(col("box")).holds(position_col())
        return (
            points.join(self._sized(self._cover), join_condition, how)
            .withColumn("geofence_id", col("box.geofence_id"))
            .drop("_row", "_column")
        )

    def with_place(self, points: DataFrame) -> DataFrame:
        """Add `place`: the minimum `geofence_id` of the boxes containing the point, or null."""
        row, column = self._cell()
        boxes_by_cell = self._cover.groupBy("_row", "_column").agg(
            collect_list("box").alias("_boxes")
        )
        matching_ids = transform(
            "_boxes",
            lambda box: when(Box.of(box).holds(position_col()), box["geofence_id"]),
        )
        join_condition = (col("_row") == row) & (col("_column") == column)
        return (
            points.join(self._sized(boxes_by_cell), join_condition, "left")
            .withColumn("place", array_min(matching_ids))
            .drop("_row", "_column", "_boxes")
        )

    def _cell(self) -> tuple[Column, Column]:
        return grid_cell("latitude", self._scale), grid_cell("longitude", self._scale)

    def _sized(self, index_df: DataFrame) -> DataFrame:
        return broadcast(index_df) if self._size <= BROADCAST_CELLS else index_df


def _cell_ranges(scale: Column | float) -> tuple[list[Column], list[Column]]:
    """Return a box's inclusive grid row and column ranges, clamped to valid coordinates."""

    def to_cell_index(bound_col: str, limit: int) -> Column:
        return grid_cell(greatest(least(bound_col, lit(limit)), lit(-limit)), scale)

    return [to_cell_index("min_lat", 90), to_cell_index("max_lat", 90)], [
        to_cell_index("min_lon", 180),
        to_cell_index("max_lon", 180),
    ]
