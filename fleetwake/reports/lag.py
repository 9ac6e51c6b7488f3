"""Reports on the lag between ping event time and ingest time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fleetwake.functions.times import (
    MINUTE,
    is_late_arrival,
    ingest_lag,
    seconds_between,
    add_seconds,
)
from fleetwake.operators.joins import join_dimension
from fleetwake.operators.ordered import (
    exact_percentiles,
    with_neighbours,
    with_preceding_aggregates,
)
from fleetwake.operators.tracks import latest_ingest_time
from fleetwake.session import materialize


def summarize_lag_per_run(pings: DataFrame) -> DataFrame:
    """Compute counts and exact lag percentiles, in seconds, for each ingest run."""
    lag = col("lag")
    pings_with_lag = pings.withColumn("lag", ingest_lag())
    stats = pings_with_lag.groupBy("_ingested_at").agg(
        count("*").alias("pings"),
        count_distinct("truck_id").alias("trucks"),
        count_if(lag < 0).alias("ahead_pings"),
        count_if(is_late_arrival()).alias("late_pings"),
        F.min(lag).alias("min_lag"),
        F.max(lag).alias("max_lag"),
    )
    percentiles = {"median_lag": 50, "p95_lag": 95}
    lag_percentiles = exact_percentiles(
        pings_with_lag, ["_ingested_at"], "lag", percentiles
    )
    return stats.join(lag_percentiles, "_ingested_at").select(
        *stats.columns[:-1], *percentiles, "max_lag"
    )


def missed_runs(pings: DataFrame, interval_minutes: int = 15) -> DataFrame:
    """Find gaps in the ingest schedule and the backlog processed by the run after each gap."""
    runs = materialize(
        pings.groupBy(col("_ingested_at").alias("run")).agg(
            count("*").alias("backlog_pings"),
            count_if(is_late_arrival()).alias("late_pings"),
        )
    )
    intervals = F.round(
        seconds_between("previous.run", "run") / (interval_minutes * MINUTE)
    )
    return (
        with_neighbours(runs, [], "run", ["run"], previous=-1)
        .filter(intervals > 1)
        .select(
            col("previous.run").alias("last_run"),
            col("run").alias("next_run"),
            (intervals - 1).cast("bigint").alias("missed_runs"),
            "backlog_pings",
            "late_pings",
        )
    )


def detect_clock_skew(pings: DataFrame) -> DataFrame:
    """Detect trackers with event times later than ingest time, and report the impact on Gold.

    Delivery only adds latency, so `ahead_seconds` is a lower bound on the skew. Gold keeps the
    latest event time, so it ignores the truck's correctly timestamped pings until
    `gold_stuck_until`, which is null once that time has passed.
    """
    is_future_dated = ingest_lag() < 0
    max_event_ts = F.max("event_ts")
    skew_observed_at = when(is_future_dated, col("_ingested_at"))
    return (
        pings.withColumn("now", latest_ingest_time(pings))
        .groupBy("truck_id")
        .agg(
            count("*").alias("pings"),
            count_if(is_future_dated).alias("ahead_pings"),
            F.max(-ingest_lag()).alias("ahead_seconds"),
            F.min(skew_observed_at).alias("first_seen"),
            F.max(skew_observed_at).alias("last_seen"),
            when(max_event_ts > F.max("now"), max_event_ts).alias("gold_stuck_until"),
        )
        .filter(col("ahead_pings") > 0)
    )


def count_watermark_drops(
    pings: DataFrame, delays_minutes: Sequence[int] = (1, 10, 60, 360, 1440)
) -> DataFrame:
    """Count the pings each watermark delay would drop, assuming one micro-batch per run.

    Future-dated pings are excluded so that clock skew cannot advance the watermark.
    """
    valid_pings = pings.filter(col("event_ts") <= col("_ingested_at"))
    runs = materialize(
        valid_pings.groupBy("_ingested_at").agg(F.max("event_ts").alias("newest"))
    )
    high_water_marks = with_preceding_aggregates(
        runs, [], "_ingested_at", horizon=(F.max, "newest")
    )
    drop_counts = {
        delay: count_if(col("event_ts") <= add_seconds("horizon", -delay * MINUTE))
        for delay in delays_minutes
    }
    truck_counts = (
        join_dimension(valid_pings, high_water_marks, "_ingested_at")
        .groupBy("truck_id")
        .agg(count("*").alias("pings"), array(*drop_counts.values()).alias("dropped"))
    )
    delay_metrics = [
        struct(
            lit(delay).alias("delay_minutes"),
            zeroifnull(F.sum("pings")).alias("pings"),
            zeroifnull(F.sum(col("dropped")[index])).alias("dropped_pings"),
            count_if(col("dropped")[index] > 0).alias("trucks_affected"),
        )
        for index, delay in enumerate(drop_counts)
    ]
    return truck_counts.select(inline(array(*delay_metrics))).withColumn(
        "dropped_share", try_divide("dropped_pings", "pings")
    )
