"""Tests for track simplification against a recursive Douglas-Peucker reference implementation."""

import math
from collections import defaultdict

import pytest

from fleetwake.operators.simplify import simplify_daily_tracks
from fleetwake.operators.slices import SLICE_ROWS_CONF_KEY
from fleetwake.queries.tracks import track_simplification
from tests.support import run_sql, setting, collect_sorted_rows

TOLERANCE = 0.001


def group_into_tracks(df) -> dict[tuple, list[tuple]]:
    tracks = defaultdict(list)
    for truck_id, latitude, longitude, event_ts in collect_sorted_rows(df):
        tracks[truck_id, event_ts.date()].append((longitude, latitude, event_ts))
    return tracks


def load_stored_tracks(data_dir: str) -> dict[tuple, list[tuple]]:
    sql = "SELECT truck_id, latitude, longitude, event_ts FROM ping_history"
    return group_into_tracks(run_sql(data_dir, sql))


def distance_to_segment(point, start, end) -> float:
    dx, dy = end[0] - start[0], end[1] - start[1]
    x, y = point[0] - start[0], point[1] - start[1]
    fraction = min(max((x * dx + y * dy) / ((dx**2 + dy**2) or 1), 0), 1)
    return math.hypot(x - fraction * dx, y - fraction * dy)


def simplify_track(track: list[tuple]) -> list[tuple]:
    if len(track) < 3:
        return track
    distances = [distance_to_segment(point, track[0], track[-1]) for point in track]
    if max(distances) <= TOLERANCE:
        return [track[0], track[-1]]
    farthest_idx = distances.index(max(distances))
    return simplify_track(track[: farthest_idx + 1])[:-1] + simplify_track(
        track[farthest_idx:]
    )


def test_unsliced_daily_tracks_match_reference(spark, sample_dir):
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        actual = group_into_tracks(track_simplification(spark, sample_dir))
    assert actual == {
        key: simplify_track(track)
        for key, track in load_stored_tracks(sample_dir).items()
    }


@pytest.mark.parametrize("piece_pings", ["20", "150"])
def test_sliced_daily_tracks_match_reference(spark, awkward_dir, piece_pings):
    with setting(spark, SLICE_ROWS_CONF_KEY, piece_pings):
        actual = group_into_tracks(track_simplification(spark, awkward_dir))
    assert actual == {
        key: simplify_track(track)
        for key, track in load_stored_tracks(awkward_dir).items()
    }


def test_straight_track_keeps_only_endpoints(spark, tiny_slices):
    pings_df = spark.range(86_400).selectExpr(
        "'A' truck_id",
        "id / 1e4 latitude",
        "id / 1e3 longitude",
        "timestamp(id) event_ts",
    )
    assert simplify_daily_tracks(pings_df).count() == 2
