"""Truck movement reports that read from a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from fleetwake.operators.simplify import simplify_daily_tracks
from fleetwake.reports import movement
from fleetwake.sources.extracts import read_extract, read_extracts


def position_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect outlier pings with implausible inbound and outbound speeds."""
    return movement.detect_position_spikes(read_extract(spark, sf_dir, "ping_history"))


def frozen_trackers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect periods in which a tracker repeatedly reports the same position."""
    return movement.detect_frozen_trackers(read_extract(spark, sf_dir, "ping_history"))


def truck_daily_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily distance, moving time, stationary time and top speed per truck."""
    return movement.compute_daily_usage(read_extract(spark, sf_dir, "ping_history"))


def driver_daily_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily distance per driver, using the assignment in effect at event time."""
    return movement.compute_driver_distance(
        *read_extracts(spark, sf_dir, "ping_history", "roster_updates", "truck_details")
    )


def trips_and_stops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment each truck's track into trips and stops."""
    return movement.segment_trips_and_stops(read_extract(spark, sf_dir, "ping_history"))


def speeding_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect episodes in which a truck exceeded 90 km/h for more than 1 km."""
    return movement.detect_speeding_episodes(
        read_extract(spark, sf_dir, "ping_history")
    )


def driving_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute driving periods between breaks of 30+ minutes, flagging over 4.5 hours of driving."""
    return movement.compute_driving_periods(read_extract(spark, sf_dir, "ping_history"))


def resampled_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample all tracks to aligned five-minute intervals."""
    return movement.resample(read_extract(spark, sf_dir, "ping_history"))


def track_simplification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simplify each truck's daily track with a tolerance of 0.001 degrees."""
    return simplify_daily_tracks(read_extract(spark, sf_dir, "ping_history"))
