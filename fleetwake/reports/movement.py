"""Movement reports from consecutive pings: distance, trips, stops and tracker faults."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    to_date,
    when,
)

from fleetwake.functions.times import (
    HOUR,
    MINUTE,
    floor_timestamp,
    seconds_between,
    add_seconds,
    timestamp_range,
)
from fleetwake.operators.joins import join_dimension, union_by_name
from fleetwake.operators.ordered import (
    aggregate_runs,
    with_neighbours,
    with_preceding_aggregates,
)
from fleetwake.operators.tracks import MAX_LEG_SECONDS, Leg, with_neighbour_fixes
from fleetwake.reports.fleet import get_effective_edits
from fleetwake.schemas import PING_FIELDS
from fleetwake.session import materialize


def detect_position_spikes(pings: DataFrame) -> DataFrame:
    """Return pings whose incoming and outgoing legs both imply an impossible speed."""
    incoming_leg = Leg.arriving()
    outgoing_leg = Leg.leaving()
    return (
        with_neighbour_fixes(pings, previous=-1, next=1)
        .filter(incoming_leg.impossible() & outgoing_leg.impossible())
        .select(
            *PING_FIELDS,
            incoming_leg.kmh.alias("in_kmh"),
            outgoing_leg.kmh.alias("out_kmh")
        )
    )


def detect_frozen_trackers(
    pings: DataFrame, min_pings: int = 5, min_minutes: int = 30
) -> DataFrame:
    """Return periods in which a tracker reports identical coordinates with new timestamps."""
    same_as_previous = (col("previous.latitude") == col("latitude")) & (
        col("previous.longitude") == col("longitude")
    )
    same_as_next = (col("next.latitude") == col("latitude")) & (
        col("next.longitude") == col("longitude")
    )
    track = with_neighbour_fixes(pings, previous=-1, next=1)
    periods = aggregate_runs(
        track.filter(same_as_previous | same_as_next) if min_pings > 1 else track,
        ["truck_id"],
        "event_ts",
        starts=~same_as_previous.eqNullSafe(True),
        start_ts=(F.min, "event_ts"),
        end_ts=(F.max, "event_ts"),
        pings=(F.sum, lit(1)),
        latitude=(F.min, "latitude"),
        longitude=(F.min, "longitude"),
    )
    meets_min_duration = seconds_between("start_ts", "end_ts") >= min_minutes * MINUTE
    return periods.filter((col("pings") >= min_pings) & meets_min_duration)


def compute_daily_usage(pings: DataFrame) -> DataFrame:
    """Compute distance, moving time, stationary time and top speed per truck and day.

    Each leg is attributed to the date of its later ping.
    """
    leg = Leg.arriving()
    legs = with_neighbour_fixes(pings, previous=-1).withColumns(
        {
            "usable": leg.usable(),
            "moving": leg.moving(),
            "km": leg.km,
            "kmh": leg.kmh,
            "seconds": leg.seconds,
        }
    )
    usable = col("usable")
    moving = col("moving")
    seconds = col("seconds")
    return legs.groupBy("truck_id", to_date("event_ts").alias("event_date")).agg(
        count("*").alias("pings"),
        count_if(~usable).alias("skipped_legs"),
        F.sum(when(usable, col("km")).otherwise(0)).alias("distance_km"),
        F.sum(when(usable & moving, seconds).otherwise(0)).alias("moving_seconds"),
        F.sum(when(usable & ~moving, seconds).otherwise(0)).alias("standing_seconds"),
        F.max(when(usable, col("kmh"))).alias("top_kmh"),
    )


def compute_driver_distance(
    pings: DataFrame, edits: DataFrame, trucks: DataFrame
) -> DataFrame:
    """Compute daily distance per driver, using the truck assignment in effect at each ping.

    This is an as-of join: pings and edits are unioned into one timeline per truck, and each ping
    is matched to the latest preceding ping and edit. Before a truck's first edit, the driver
    falls back to the one in the truck dimension.
    """
    event_ts = col("event_ts")
    fixes = pings.select(
        "truck_id", event_ts, struct(event_ts, "latitude", "longitude").alias("fix")
    )
    assignments = materialize(get_effective_edits(edits)).select(
        "truck_id",
        col("changed_at").alias("event_ts"),
        struct("changed_at", "driver").alias("edit"),
    )
    timeline = with_preceding_aggregates(
        union_by_name([fixes, assignments]).withColumn(
            "is_ping", col("fix").isNotNull()
        ),
        ["truck_id"],
        "event_ts",
        then_by=["is_ping"],
        previous=(F.max, "fix"),
        in_force=(F.max, "edit"),
    )
    leg = Leg(col("previous"), col("fix"))
    active_edit = col("in_force")
    assignment_totals = (
        timeline.filter(leg.usable())
        .groupBy("truck_id", "in_force", to_date(event_ts).alias("event_date"))
        .agg(count("*").alias("legs"), F.sum(leg.km).alias("distance_km"))
    )
    driver = when(active_edit.isNull(), col("driver")).otherwise(active_edit["driver"])
    return (
        join_dimension(
            assignment_totals, trucks.select("truck_id", "driver"), "truck_id"
        )
        .groupBy(driver.alias("driver"), "event_date")
        .agg(
            F.sum("legs").alias("legs"),
            count_distinct("truck_id").alias("trucks"),
            F.sum("distance_km").alias("distance_km"),
        )
    )


def segment_trips_and_stops(pings: DataFrame) -> DataFrame:
    """Segment each track into runs of usable legs that are all moving or all stationary."""
    leg = Leg.arriving()
    previous_leg = Leg(col("second_previous"), col("previous"))
    legs = with_neighbour_fixes(pings, second_previous=-2, previous=-1).filter(
        leg.usable()
    )
    continues_segment = previous_leg.usable() & (previous_leg.moving() == col("moving"))
    segments = aggregate_runs(
        legs.withColumns({"moving": leg.moving(), "km": leg.km}),
        ["truck_id"],
        "event_ts",
        starts=~continues_segment.eqNullSafe(True),
        moving=(F.max, "moving"),
        start_ts=(F.min, "previous.event_ts"),
        end=(F.max, struct("event_ts", "latitude", "longitude")),
        legs=(F.sum, lit(1)),
        distance_km=(F.sum, "km"),
    )
    return segments.select(
        "truck_id",
        when(col("moving"), "trip").otherwise("stop").alias("kind"),
        "start_ts",
        col("end.event_ts").alias("end_ts"),
        "legs",
        "distance_km",
        col("end.latitude").alias("end_latitude"),
        col("end.longitude").alias("end_longitude"),
    )


def detect_speeding_episodes(
    pings: DataFrame, limit_kmh: float = 90, min_km: float = 1
) -> DataFrame:
    """Return runs of usable legs above the speed limit.

    Episodes of `min_km` or less are excluded because they may be GPS jitter.
    """
    leg = Leg.arriving()
    previous_leg = Leg(col("second_previous"), col("previous"))
    legs = with_neighbour_fixes(pings, second_previous=-2, previous=-1)
    continues_episode = previous_leg.usable() & (previous_leg.kmh > limit_kmh)
    episodes = aggregate_runs(
        legs.filter(leg.usable() & (leg.kmh > limit_kmh)),
        ["truck_id"],
        "event_ts",
        starts=~continues_episode.eqNullSafe(True),
        start_ts=(F.min, "previous.event_ts"),
        end_ts=(F.max, "event_ts"),
        legs=(F.sum, lit(1)),
        distance_km=(F.sum, leg.km),
        top_kmh=(F.max, leg.kmh),
    )
    return episodes.filter(col("distance_km") > min_km)


def compute_driving_periods(
    pings: DataFrame, break_minutes: int = 30, limit_hours: float = 4.5
) -> DataFrame:
    """Sessionize each truck's trips into driving periods and flag those `overdue` for a break.

    A stop shorter than `break_minutes` is excluded from driving time but does not end the period.
    Data gaps are treated as stops, so a period is never longer than the pings support.
    """
    trips = segment_trips_and_stops(pings).filter(col("kind") == "trip")
    trips = materialize(trips.select("truck_id", "start_ts", "end_ts", "distance_km"))
    is_short_stop = (
        seconds_between("previous.end_ts", "start_ts") < break_minutes * MINUTE
    )
    periods = aggregate_runs(
        with_neighbours(trips, ["truck_id"], "start_ts", ["end_ts"], previous=-1),
        ["truck_id"],
        "start_ts",
        starts=~is_short_stop.eqNullSafe(True),
        start_ts=(F.min, "start_ts"),
        end_ts=(F.max, "end_ts"),
        trips=(F.sum, lit(1)),
        driving_seconds=(F.sum, seconds_between("start_ts", "end_ts")),
        distance_km=(F.sum, "distance_km"),
    )
    return periods.withColumn("overdue", col("driving_seconds") > limit_hours * HOUR)


def resample(pings: DataFrame, step_seconds: int = 5 * MINUTE) -> DataFrame:
    """Resample positions to a fixed interval, interpolating linearly across short gaps.

    Each ping generates the ticks after the previous ping, up to and including its own timestamp.
    """
    event_ts = col("event_ts")
    previous = col("previous")
    tick_ts = col("tick_ts")
    gap_seconds = Leg.arriving().seconds
    tick_after_previous = add_seconds(
        floor_timestamp(previous["event_ts"], step_seconds), step_seconds
    )
    start_ts = when(gap_seconds <= MAX_LEG_SECONDS, tick_after_previous).otherwise(
        event_ts
    )
    is_observed = tick_ts == event_ts
    fraction = seconds_between(previous["event_ts"], tick_ts) / gap_seconds
    coordinates = [
        when(is_observed, col(name))
        .otherwise(previous[name] + (col(name) - previous[name]) * fraction)
        .alias(name)
        for name in ("latitude", "longitude")
    ]
    return (
        with_neighbour_fixes(pings, previous=-1)
        .withColumn(
            "tick_ts",
            explode(
                timestamp_range(
                    start_ts, floor_timestamp(event_ts, step_seconds), step_seconds
                )
            ),
        )
        .select("truck_id", tick_ts, *coordinates, is_observed.alias("observed"))
    )
