"""Data quality and latency reports for the feed, computed from a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from fleetwake.reports import estimates, feed, lag
from fleetwake.sources.extracts import read_extract, read_extracts


def layer_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the expected Bronze, Silver, Quarantine and Gold row counts after the next run."""
    return feed.expected_layer_counts(
        *read_extracts(
            spark, sf_dir, "bronze_pings", "ping_history", "stored_positions"
        )
    )


def duplicate_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate ping keys across Silver and the unprocessed Bronze rows."""
    return feed.duplicate_keys(
        *read_extracts(spark, sf_dir, "bronze_pings", "ping_history")
    )


def conflicting_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate pings with conflicting positions and measure the distance between them."""
    return feed.conflicting_reports(
        *read_extracts(spark, sf_dir, "bronze_pings", "ping_history")
    )


def reject_reason_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize reject reasons per ingest day, with the number of affected trucks."""
    return feed.reject_reasons(read_extract(spark, sf_dir, "bronze_pings"))


def file_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each ingested file's rows by processing outcome."""
    return feed.reconcile_files(
        *read_extracts(spark, sf_dir, "bronze_pings", "ping_history")
    )


def tracker_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each tracker's rejected and duplicate rows, and its most common reject reason."""
    return feed.tracker_health(read_extract(spark, sf_dir, "bronze_pings"))


def rescued_field_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize incoming fields that are not in the schema, by name and JSON type."""
    return feed.rescued_fields(read_extract(spark, sf_dir, "bronze_pings"))


def redelivered_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find landed files that duplicate an earlier file under a new name."""
    return feed.redelivered_files(read_extract(spark, sf_dir, "landing_lines"))


def ingest_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the lag between event time and ingest time for each run."""
    return lag.summarize_lag_per_run(read_extract(spark, sf_dir, "ping_history"))


def missed_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in the job's 15-minute schedule and the backlog each one caused."""
    return lag.missed_runs(read_extract(spark, sf_dir, "ping_history"))


def fast_tracker_clocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report trackers whose clocks run ahead, their skew, and when Gold updates can resume."""
    return lag.detect_clock_skew(read_extract(spark, sf_dir, "ping_history"))


def watermark_loss_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the pings that each candidate watermark delay would have dropped."""
    return lag.count_watermark_drops(read_extract(spark, sf_dir, "ping_history"))


def approx_lag_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of ingest lag per day and depot."""
    return estimates.estimate_lag_percentiles(
        *read_extracts(spark, sf_dir, "ping_history", "truck_details")
    )


def approx_chatty_trucks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: trackers that send roughly 1% or more of a day's rows."""
    return estimates.find_heavy_hitter_trucks(
        read_extract(spark, sf_dir, "bronze_pings")
    )
