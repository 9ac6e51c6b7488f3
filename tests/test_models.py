"""Tests for the models: training examples, accuracy on a held-out day and synthetic scenarios."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from fleetwake.models.next_position import (
    NextPositionModel,
    build_position_examples,
    predict_held_out_positions,
)
from fleetwake.models.routes import assign_routes, extract_trips
from fleetwake.models.site_dwell import predict_dwell
from fleetwake.models.yard_arrival import predict_held_out_arrivals
from fleetwake.models.yard_centres import fit_yard_centroids
from fleetwake.queries.shared_sql import LATEST_INGEST_TS, VISITS_CTE
from fleetwake.schemas import BRONZE, TRUCKS
from fleetwake.session import create_local_df
from fleetwake.sources.extracts import read_extract
from tests.support import (
    assert_rows_equal,
    at,
    create_geofences_df,
    create_pings_df,
    collect_sorted_rows,
)

MEDIAN_TRAINING_DWELL_SQL = f"""
WITH {VISITS_CTE}
SELECT median(dwell_seconds / 60) FROM visits
WHERE kind = 'site' AND dwell_seconds / 60 BETWEEN 5 AND 240 AND last_inside_ts < {LATEST_INGEST_TS}::DATE
"""


@pytest.fixture
def fleet_dir(data_root) -> str:
    """Return the path to a sample with over a thousand held-out examples for every model."""
    return str(data_root / "sf0.1")


@pytest.mark.parametrize(
    "predict", [predict_held_out_positions, predict_held_out_arrivals]
)
def test_future_positions_do_not_leak_into_predictions(spark, sample_dir, predict):
    pings_df = read_extract(spark, sample_dir, "ping_history")
    cutoff_ts = at(days=3, hours=12)
    lat_offset = when(col("event_ts") > cutoff_ts, 1e-4).otherwise(0)
    prediction_dfs = [
        predict(history_df)
        .filter(col("event_ts") <= cutoff_ts)
        .drop("next_latitude", "arrived")
        for history_df in (
            pings_df,
            pings_df.withColumn("latitude", col("latitude") - lat_offset),
        )
    ]
    assert not prediction_dfs[0].isEmpty()
    assert_rows_equal(prediction_dfs[0], collect_sorted_rows(prediction_dfs[1]))


def test_unseen_site_falls_back_to_fleet_wide_dwell(spark):
    visits = [(1, 10.0)] * 50 + [(2, 40.0)] * 50
    train_df = create_local_df(
        spark, visits, "geofence_id bigint, dwell_minutes double"
    )
    predictions = dict(
        collect_sorted_rows(
            predict_dwell(train_df, spark.range(1, 4).toDF("geofence_id"))
        )
    )
    assert predictions == pytest.approx({1: 10, 2: 40, 3: 20}, rel=0.05)


def test_centroids_match_reference_k_means_for_many_yards(spark):
    rng = np.random.default_rng(0)
    centroids = rng.uniform(0, 9, (150, 2))
    points = rng.uniform(0, 9, (3000, 2))
    yards = [
        (i, "", "yard", lat, lat, lon, lon)
        for i, (lat, lon) in enumerate(centroids.tolist())
    ]
    pings_df = create_pings_df(
        spark, *(("A", *point, at(i)) for i, point in enumerate(points.tolist()))
    )
    fitted_df = fit_yard_centroids(
        pings_df, create_geofences_df(spark, *yards), passes=3
    )
    for _ in range(3):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for yard in set(assignments):
            centroids[yard] = points[assignments == yard].mean(axis=0)
    expected = [
        (i, *centroid, sum(assignments == i))
        for i, centroid in enumerate(centroids.tolist())
    ]
    assert_rows_equal(fitted_df.drop("moved_degrees"), expected)


def test_position_model_learns_from_ten_examples(spark):
    # Each truck continues at half its previous speed.
    lat_offsets = list(enumerate([0, 0.01, 0.015]))
    pings = [
        (f"T{n}", 41 + offset, -87.0, at(minute))
        for n in range(10)
        for minute, offset in lat_offsets
    ]
    examples_df = build_position_examples(create_pings_df(spark, *pings))
    predictions_df = (
        NextPositionModel.fit(examples_df)
        .predict(examples_df)
        .select("predicted_latitude")
    )
    assert [row[0] for row in predictions_df.collect()] == pytest.approx(
        [41.015] * 10, abs=2e-4
    )


def test_trips_cluster_into_two_routes_and_detour_is_flagged_as_outlier(spark):
    geofences_df = create_geofences_df(
        spark, (1, "", "yard", 0, 0.02, 0, 0.02), (2, "", "site", 0, 0.02, 1, 1.02)
    )
    amplitudes = {
        **{f"N{n}": 0.3 for n in range(6)},
        **{f"S{n}": -0.3 for n in range(4)},
        "Lost": 0.9,
    }
    pings = [
        (
            truck,
            0.01 + amplitude * math.sin(step * math.pi / 20),
            0.01 + step / 20,
            at(10 * step),
        )
        for truck, amplitude in amplitudes.items()
        for step in range(21)
    ]
    trips = assign_routes(
        extract_trips(create_pings_df(spark, *pings), geofences_df)
    ).collect()
    routes = {
        (row.truck_id[0], row.route_no, row.route_trips)
        for row in trips
        if not row.strays
    }
    assert len(trips) == len(amplitudes)
    assert routes == {("N", 1, 6), ("S", 2, 4)}
    assert [row.truck_id for row in trips if row.strays] == ["Lost"]
