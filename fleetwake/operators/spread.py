"""Exact maximum pairwise distance between positions, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    struct,
    transform,
)

from fleetwake.functions.geo import AXES, GLOBE, distance_km, position_col
from fleetwake.operators.cells import (
    compute_cell_extents,
    assign_root_cell,
    split_cells,
)
from fleetwake.operators.joins import broadcast_if_small
from fleetwake.session import materialize

SMALL_GROUP_THRESHOLD = 32
SPLITS_PER_AXIS = 3
ROUNDING_MARGIN = 1e-12


def max_pairwise_distance(
    positions: DataFrame,
    keys: Sequence[str],
    size_col: str,
    small_group_threshold: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Compute `spread_km`, the maximum distance between any two positions, for each key.

    `positions` must be materialized, with each group's row count in `size_col`. Small groups are
    collected into an array and compared pairwise. Large groups, such as from a moving tracker with
    a stuck clock, use branch and bound to avoid collecting or cross joining the whole group.
    """
    is_small_group = col(size_col) <= small_group_threshold
    group_positions = collect_list(position_col())

    def max_distance_from(origin: Column) -> Column:
        return array_max(
            transform(group_positions, lambda other: distance_km(origin, other))
        )

    max_distance = array_max(transform(group_positions, max_distance_from))
    spreads = (
        positions.filter(is_small_group)
        .groupBy(*keys)
        .agg(max_distance.alias("spread_km"))
    )
    large_groups = positions.filter(~is_small_group)
    return (
        spreads
        if large_groups.isEmpty()
        else spreads.unionByName(_branch_and_bound(large_groups, list(keys)))
    )


def _branch_and_bound(positions: DataFrame, keys: list[str]) -> DataFrame:
    """Subdivide groups into cells, pruning cell pairs that cannot exceed the current maximum.

    One representative position per cell gives a lower bound, and the cell extents give an upper
    bound. The bounds converge, at the latest, when each cell contains a single position.
    """
    representative = F.min(struct(*AXES, "position")).alias("sample")
    points = assign_root_cell(positions, GLOBE, *keys)
    cells = materialize(compute_cell_extents(points, keys, representative))
    pairs = cells.selectExpr(*keys, "cell AS one_id", "cell AS other_id")
    lower_bounds = cells.select(
        *keys, lit(0.0).alias("reached"), lit(0.0).alias("spread_km")
    )

    while not pairs.isEmpty():
        active_ids = pairs.select(
            *keys, explode(array("one_id", "other_id")).alias("cell")
        )
        active_cells = broadcast_if_small(
            cells.join(active_ids, [*keys, "cell"], "left_semi").drop("parent")
        )
        points = materialize(
            split_cells(points.join(active_cells, [*keys, "cell"]), SPLITS_PER_AXIS)
        )
        cells = materialize(compute_cell_extents(points, keys, representative))
        candidates = _expand_cell_pairs(pairs, cells, keys)
        lower_bounds = materialize(
            lower_bounds.unionByName(candidates.select(*lower_bounds.columns))
            .groupBy(*keys)
            .agg(
                F.max("reached").alias("reached"), F.max("spread_km").alias("spread_km")
            )
        )
        pairs = materialize(
            candidates.select(*pairs.columns, "possible")
            .join(lower_bounds, keys)
            .filter(col("possible") > col("reached") * (1 + ROUNDING_MARGIN))
            .select(*pairs.columns)
        )
    return lower_bounds.select(*keys, "spread_km")


def _expand_cell_pairs(
    pairs: DataFrame, cells: DataFrame, keys: list[str]
) -> DataFrame:
    """Expand cell pairs into child cell pairs, with bounds on their maximum distance.

    The lower bound (`reached`) and upper bound (`possible`) are squared chord lengths.
    """
    for side in ("one", "other"):
        child_cells = cells.withColumnsRenamed(
            {"parent": f"{side}_parent", "cell": f"{side}_id", "extent": side}
        )
        pairs = pairs.withColumnRenamed(f"{side}_id", f"{side}_parent")
        pairs = pairs.join(child_cells, [*keys, f"{side}_parent"])

    left, right = col("one"), col("other")
    lower_bound = sum(
        (left["sample"][axis] - right["sample"][axis]) ** 2 for axis in AXES
    )
    left_low = left["low"]
    left_high = left["high"]
    right_low = right["low"]
    right_high = right["high"]
    max_corner_dist_sq = sum(
        greatest(left_high[axis] - right_low[axis], right_high[axis] - left_low[axis])
        ** 2
        for axis in AXES
    )
    # For near-antipodal cells, the distance to the other cell's antipode gives a far tighter bound.
    min_antipode_dist_sq = sum(
        greatest(
            left_low[axis] + right_low[axis],
            -left_high[axis] - right_high[axis],
            lit(0),
        )
        ** 2
        for axis in AXES
    )
    same_parent = col("one_parent") == col("other_parent")
    is_duplicate_pair = same_parent & (col("one_id") > col("other_id"))
    return pairs.filter(~is_duplicate_pair).select(
        *keys,
        "one_id",
        "other_id",
        lower_bound.alias("reached"),
        least(max_corner_dist_sq, 4 + ROUNDING_MARGIN - min_antipode_dist_sq).alias(
            "possible"
        ),
        distance_km(left["sample"]["position"], right["sample"]["position"]).alias(
            "spread_km"
        ),
    )
