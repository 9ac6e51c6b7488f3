"""Tests for reports on small synthetic GPS tracks with hand-computed expected results."""

import math

from fleetwake.functions.geo import EARTH_RADIUS_KM
from fleetwake.reports.lag import detect_clock_skew, missed_runs
from fleetwake.reports.movement import compute_driving_periods, detect_speeding_episodes
from fleetwake.reports.places import find_coverage_gaps
from fleetwake.schemas import BRONZE
from tests.support import assert_rows_equal, at, create_pings_df


def generate_trip_pings(truck: str, *legs: tuple[float, float]) -> list[tuple]:
    """Generate pings for a truck driving due north from the equator, given (minutes, km) legs."""
    pings, minutes, km = [], 0, 0
    for leg_minutes, leg_km in [(0, 0), *legs]:
        minutes, km = minutes + leg_minutes, km + leg_km
        pings.append((truck, math.degrees(km / EARTH_RADIUS_KM), 0.0, at(minutes)))
    return pings


def test_coverage_gaps_count_dropouts_at_road_speed_and_ignore_stops(spark):
    pings = [
        *generate_trip_pings("Unheard", (2, 2), (20, 20), (2, 2)),
        *generate_trip_pings("Overnight", (2, 2), (19 * 60, 130), (2, 2)),
        *generate_trip_pings("Lunch", (2, 2), (60, 10), (2, 2)),
        *generate_trip_pings("Parked before", (2, 0), (20, 20), (2, 2)),
    ]
    # The first grid cell contains three trucks' first legs and the only dropout (20 minutes).
    assert_rows_equal(
        find_coverage_gaps(create_pings_df(spark, *pings)),
        [(0, 0, 4, 1, 1, 1200.0, 0.25)],
    )


def test_speeding_merges_consecutive_fast_legs_and_ignores_gps_jitter_and_jumps(spark):
    legs = [(3, 5), (3, 6), (3, 3), (0.25, 0.5), (3, 3), (1, 50)]
    episodes_df = detect_speeding_episodes(
        create_pings_df(spark, *generate_trip_pings("A", *legs))
    )
    assert_rows_equal(episodes_df, [("A", at(), at(6), 2, 11.0, 120.0)])


def test_driving_period_ends_only_after_minimum_break(spark):
    three_hours = [(20, 20)] * 9
    two_hours = [(20, 20)] * 6
    legs = [*three_hours, (10, 0), (10, 0), *two_hours, (15, 0), (15, 0), (20, 20)]
    assert_rows_equal(
        compute_driving_periods(
            create_pings_df(spark, *generate_trip_pings("A", *legs))
        ),
        [
            ("A", at(), at(320), 2, 18000.0, 300.0, True),
            ("A", at(350), at(370), 1, 1200.0, 20.0, False),
        ],
    )


def test_one_hour_ingest_gap_counts_as_three_missed_runs(spark):
    ingests = [(0, 0), (14, 16), (20, 75), (70, 75), (80, 90)]
    pings = [
        ("A", 0.0, 0.0, at(event_minute), "", at(ingest_minute))
        for event_minute, ingest_minute in ingests
    ]
    assert_rows_equal(
        missed_runs(create_pings_df(spark, *pings)), [(at(16), at(75), 3, 2, 1)]
    )


def test_clock_skew_blocks_gold_only_while_event_time_is_in_the_future(spark):
    ingests = [("Right", 50, 60), ("Fast", 12, 10), ("Fast", 20, 30)]
    ingests += [("Wild", 90, 20), ("Wild", 31, 30)]
    pings = [
        (truck, 0.0, 0.0, at(event_minute), "", at(ingest_minute))
        for truck, event_minute, ingest_minute in ingests
    ]
    assert_rows_equal(
        detect_clock_skew(create_pings_df(spark, *pings)),
        [
            ("Fast", 2, 1, 120.0, at(10), at(10), None),
            ("Wild", 2, 2, 4200.0, at(20), at(30), at(90)),
        ],
    )
