"""Fleet and roster reports that read from a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from fleetwake.reports import estimates, fleet
from fleetwake.sources.environment import Environment
from fleetwake.sources.extracts import read_extract, read_extracts


def position_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stored positions sorted by truck ID, with yard flag, vehicle, driver and depot."""
    return fleet.build_position_report(read_extract(spark, sf_dir, "stored_positions"))


def gold_drift_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each truck's stored position against its ping history."""
    return fleet.detect_gold_drift(
        *read_extracts(spark, sf_dir, "stored_positions", "ping_history")
    )


def unknown_trucks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find truck IDs with pings but no dimension row, and suggest likely matches."""
    return fleet.find_unknown_trucks(
        *read_extracts(spark, sf_dir, "ping_history", "truck_details", "truck_roster")
    )


def silent_trucks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find known trucks that have never sent a ping or have been inactive for over 24 hours."""
    return fleet.find_inactive_trucks(
        *read_extracts(spark, sf_dir, "truck_details", "ping_history")
    )


def roster_change_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the attribute-level changes a roster merge would apply."""
    return fleet.diff_roster(
        *read_extracts(spark, sf_dir, "truck_details", "truck_roster")
    )


def driver_assignment_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each truck's driver assignments with their validity intervals."""
    return fleet.build_driver_history(read_extract(spark, sf_dir, "roster_updates"))


def depot_fleet_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up total and main-yard truck counts and load capacity by depot, region and fleet."""
    return fleet.roll_up_by_depot(
        *read_extracts(spark, sf_dir, "ping_history", "truck_details")
    )


def positions_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each truck's position as of each hour, flagging whether it was ingested by then."""
    return fleet.get_hourly_positions(read_extract(spark, sf_dir, "ping_history"))


def approx_active_trucks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store HLL sketches per hour and region, then estimate active trucks per period from them."""
    pings, trucks = read_extracts(spark, sf_dir, "ping_history", "truck_details")
    sketch_table = Environment.scratch(spark).table(estimates.HOURLY_ACTIVITY).create()
    sketch_table.replace(estimates.build_hourly_sketches(pings, trucks))
    return estimates.estimate_active_trucks(sketch_table.read())
