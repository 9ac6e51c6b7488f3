"""Geofence and location reports over a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from fleetwake.reports import places
from fleetwake.sources.extracts import read_extract, read_extracts


def geofence_membership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every geofence that contains each truck's current position."""
    return places.get_geofence_membership(
        *read_extracts(spark, sf_dir, "ping_history", "geofences")
    )


def nearest_trucks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three nearest trucks with a recent ping for each delivery site."""
    return places.find_nearest_trucks(
        *read_extracts(spark, sf_dir, "ping_history", "geofences")
    )


def ping_density_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a heat map of ping and truck counts at three zoom levels."""
    return places.build_density_grid(read_extract(spark, sf_dir, "ping_history"))


def coverage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the areas where moving trucks have ping gaps of more than 15 minutes."""
    return places.find_coverage_gaps(read_extract(spark, sf_dir, "ping_history"))


def geofence_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every truck visit to a geofence, with entry, exit and dwell time."""
    return places.visits(*read_extracts(spark, sf_dir, "ping_history", "geofences"))


def geofence_peak_occupancy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each geofence's peak concurrent truck count and when it occurred."""
    return places.compute_peak_occupancy(
        *read_extracts(spark, sf_dir, "ping_history", "geofences")
    )


def site_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return truck movements between yards and sites, with median travel times."""
    return places.compute_site_flows(
        *read_extracts(spark, sf_dir, "ping_history", "geofences")
    )


def stop_hotspots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return truck stop hotspots, each with its count of pings outside any yard or site."""
    return places.find_stop_hotspots(
        *read_extracts(spark, sf_dir, "ping_history", "geofences")
    )
