"""Queries that replay extracts through the streaming monitors, restarting after each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from fleetwake.schemas import LINEAGE_FIELDS, PING_FIELDS, RAW_PING_FIELDS
from fleetwake.sources.environment import Environment
from fleetwake.sources.extracts import read_extract, read_extracts
from fleetwake.sources.replay import Replay, replay_in_halves
from fleetwake.streaming.feed_monitors import BoundedDedupe, LagIncidents, RejectRate
from fleetwake.streaming.monitor import Monitor
from fleetwake.streaming.truck_monitors import (
    RegionActivity,
    ReportingSessions,
    SilenceAlerts,
    YardEvents,
)


def watermark_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate Bronze with bounded state, one ingest day per batch; return the emitted rows."""
    bronze = read_extract(spark, sf_dir, "bronze_pings").select(
        *RAW_PING_FIELDS, *LINEAGE_FIELDS
    )
    monitor = BoundedDedupe(Environment.scratch(spark))
    Replay(bronze, to_date("_ingested_at")).run(monitor.start)
    return monitor.read()


def stream_reject_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the reject rate per one-hour sliding window, with an alert above 15%."""
    bronze = read_extract(spark, sf_dir, "bronze_pings")
    return _run_monitor(
        RejectRate(Environment.scratch(spark)), bronze, *RAW_PING_FIELDS
    )


def stream_lag_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group consecutive runs in which over 20% of the pings arrived late into incidents."""
    history = read_extract(spark, sf_dir, "ping_history")
    return _run_monitor(LagIncidents(Environment.scratch(spark)), history, "event_ts")


def stream_region_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count pings, trucks and trucks in the main yard per 15-minute window and region."""
    history, trucks = read_extracts(spark, sf_dir, "ping_history", "truck_details")
    env = Environment.scratch(spark)
    env.trucks.create().replace(trucks)
    return _run_monitor(RegionActivity(env), history, *PING_FIELDS)


def stream_geofence_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect entry and exit events for the main yard geofence."""
    history = read_extract(spark, sf_dir, "ping_history")
    return _run_monitor(YardEvents(Environment.scratch(spark)), history, *PING_FIELDS)


def stream_reporting_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each truck's pings, starting a new session after a gap of over 30 minutes."""
    history = read_extract(spark, sf_dir, "ping_history")
    return _run_monitor(
        ReportingSessions(Environment.scratch(spark)), history, "truck_id", "event_ts"
    )


def stream_silence_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each truck's reporting gaps of over two hours, with the time reporting resumed."""
    history = read_extract(spark, sf_dir, "ping_history")
    return _run_monitor(SilenceAlerts(Environment.scratch(spark)), history, "truck_id")


def _run_monitor(monitor: Monitor, rows: DataFrame, *columns: str) -> DataFrame:
    """Replay the selected columns through a monitor in ingest order and return its final result."""
    replay_in_halves(rows.select(*columns, "_ingested_at")).run(monitor.start)
    return monitor.read()
