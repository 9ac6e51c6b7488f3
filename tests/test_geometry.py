"""Tests comparing the spatial operators with brute-force results."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetwake.functions.geo import (
    GLOBE,
    PLANE,
    distance_km,
    position_col,
    in_main_yard,
    make_point,
)
from fleetwake.operators import boxes
from fleetwake.operators.components import connected_components
from fleetwake.operators.nearest import nearest
from fleetwake.operators.spread import max_pairwise_distance
from fleetwake.session import create_local_df
from tests.awkward import GEOFENCES, STOPS, OUTLIER_POSITIONS
from tests.support import (
    assert_rows_equal,
    create_geofences_df,
    great_circle_km,
    get_physical_plan,
    setting,
)

POSITION = "latitude double, longitude double"


def generate_random_positions(
    seed: int, count: int, center=(0.0, 0.0), degrees=90.0
) -> list[tuple[float, float]]:
    rng = random.Random(seed)
    return [
        (
            center[0] + rng.uniform(-degrees, degrees),
            center[1] + 2 * rng.uniform(-degrees, degrees),
        )
        for _ in range(count)
    ]


def create_indexed_positions_df(spark, id_col: str, positions):
    rows = [(index, *position) for index, position in enumerate(positions)]
    return create_local_df(spark, rows, f"{id_col} int, {POSITION}")


def test_in_main_yard_includes_boundary_and_is_false_if_either_coordinate_is_outside(
    spark,
):
    cases = [
        (41.80, -87.70, True),
        (41.90, -87.60, True),
        (41.900001, -87.65, False),
        (41.85, -87.599999, False),
        (None, -87.65, None),
        (None, -80.0, False),
    ]
    df = create_local_df(spark, [case[:2] for case in cases], POSITION)
    assert df.withColumn("inside", in_main_yard()).collect() == cases


def test_antipodal_distance_is_half_earth_circumference(spark):
    df = create_local_df(spark, generate_random_positions(1, 200), POSITION)
    distance = distance_km(
        position_col(), make_point(-col("latitude"), col("longitude") + 180)
    )
    extremes = df.select(F.min(distance), F.max(distance)).first()
    assert extremes == (pytest.approx(math.pi * 6371),) * 2


@pytest.mark.parametrize("broadcast", [True, False])
def test_spatial_join_matches_exactly_the_containing_boxes(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr(boxes, "BROADCAST_CELLS", 1_000_000 if broadcast else 0)
    geofences = GEOFENCES[:-1]
    positions = [
        *STOPS,
        *OUTLIER_POSITIONS,
        *generate_random_positions(2, 300, (41.85, -87.65), 0.2),
    ]
    geofences_by_point = {
        point_id: [
            geofence_id
            for geofence_id, _, _, south, north, west, east in geofences
            if south is not None
            and south <= latitude <= north
            and west <= longitude <= east
        ]
        for point_id, (latitude, longitude) in enumerate(positions)
    }
    grid = boxes.BoxGridIndex(create_geofences_df(spark, *geofences))
    points_df = create_indexed_positions_df(spark, "id", positions)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "0"):
        matches_df = grid.matches(points_df).select("id", "geofence_id")
        assert ("BroadcastHashJoin" in get_physical_plan(matches_df)) == broadcast
        assert_rows_equal(
            matches_df,
            [
                (point_id, geofence_id)
                for point_id in geofences_by_point
                for geofence_id in geofences_by_point[point_id]
            ],
        )
    expected_places = [
        (point_id, min(geofence_ids, default=None))
        for point_id, geofence_ids in geofences_by_point.items()
    ]
    assert_rows_equal(grid.with_place(points_df).select("id", "place"), expected_places)


@pytest.mark.parametrize(
    "space, distance", [(GLOBE, great_circle_km), (PLANE, math.dist)]
)
def test_nearest_finds_neighbors_at_any_distance_and_breaks_ties_by_lowest_id(
    spark, space, distance
):
    depot = (41.85, -87.65)
    points = [
        *generate_random_positions(3, 30),
        *generate_random_positions(4, 200, depot, 0.01),
        *[depot] * 50,
        (10.0, 179.99),
    ]
    origins = [
        *generate_random_positions(5, 20),
        *generate_random_positions(6, 9, depot, 0.02),
        depot,
        (10.0, -180.0),
        (90.0, 0.0),
    ]
    expected = []
    for origin_id, position in enumerate(origins):
        ranked = sorted(
            range(len(points)), key=lambda index: distance(position, points[index])
        )
        expected += [
            (origin_id, rank, index) for rank, index in enumerate(ranked[:3], 1)
        ]
    sites_df = create_indexed_positions_df(spark, "site", origins)
    trucks_df = create_indexed_positions_df(spark, "truck", points)
    neighbors_df = nearest(sites_df, "site", trucks_df, "truck", 3, space, small_cell=2)
    assert_rows_equal(neighbors_df.drop("distance"), expected)


def test_nearest_returns_all_points_when_fewer_than_k(spark):
    sites_df = create_indexed_positions_df(spark, "site", [(0.0, 0.0)])
    trucks_df = create_indexed_positions_df(spark, "truck", [(0.0, 180.0)])
    assert_rows_equal(
        nearest(sites_df, "site", trucks_df, "truck", 3), [(0, 1, 0, math.pi * 6371)]
    )


def test_max_pairwise_distance_for_small_and_large_groups(spark):
    groups = {
        "pair": generate_random_positions(7, 2),
        "town": generate_random_positions(8, 300, (41.85, -87.65), 0.1),
        "globe": generate_random_positions(9, 200),
        "ring": [(math.sin(step / 20), math.cos(step / 20)) for step in range(125)],
        "road": [(step / 1000, 0.0) for step in range(100)],
        "pole": [(90.0, float(step)) for step in range(50)],
    }
    rows = [
        (name, len(group), *position)
        for name, group in groups.items()
        for position in group
    ]
    positions_df = create_local_df(spark, rows, f"name string, size int, {POSITION}")
    expected = [
        (name, max(great_circle_km(*pair) for pair in combinations(group, 2)))
        for name, group in groups.items()
    ]
    assert_rows_equal(max_pairwise_distance(positions_df, ["name"], "size"), expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(10).sample(range(200), 200)
    star = [(399, node) for node in range(300, 399)]
    cycle = [(500, 501), (501, 502), (502, 500)]
    edges = [*zip(chain, chain[1:]), *star, *cycle, *cycle, (600, 600)]
    component_sizes = {0: 200, 300: 100, 500: 3}
    assert_rows_equal(
        connected_components(
            create_local_df(spark, edges, "one int, other int"), "one", "other"
        ),
        [
            (min_node + offset, min_node)
            for min_node, size in component_sizes.items()
            for offset in range(1, size)
        ],
    )
