"""Fleet-level reports on truck positions, driver assignments and inactivity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping,
    inline,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from fleetwake.functions.geo import in_main_yard
from fleetwake.functions.text import normalize_id
from fleetwake.functions.times import (
    HOUR,
    ceil_timestamp,
    floor_timestamp,
    seconds_between,
    add_seconds,
    timestamp_range,
)
from fleetwake.operators.dedupe import latest_per_key
from fleetwake.operators.joins import join_dimension, union_by_name
from fleetwake.operators.ordered import aggregate_runs, with_neighbours, with_row_number
from fleetwake.operators.tracks import current_positions, latest_ingest_time
from fleetwake.schemas import ATTRIBUTES, PING_FIELDS
from fleetwake.session import materialize


def build_position_report(gold: DataFrame) -> DataFrame:
    """Return Gold rows sorted and numbered by truck, with yard flag, vehicle, driver and depot."""
    detail_columns = ["make", "model", "driver", "home_depot", "region"]
    return (
        with_row_number(gold, "truck_id", "row_no")
        .select(
            "row_no", *PING_FIELDS, in_main_yard().alias("in_geofence"), *detail_columns
        )
        .orderBy("truck_id")
    )


def detect_gold_drift(gold: DataFrame, pings: DataFrame) -> DataFrame:
    """Check whether each truck's Gold position is missing, stale or inconsistent with its pings."""
    stored_ts = col("stored_ts")
    newest_ts = col("newest_ts")
    stored = gold.select(
        "truck_id", "latitude", "longitude", col("event_ts").alias("stored_ts")
    )
    ping_summary = (
        join_dimension(pings, stored.select("truck_id", "stored_ts"), "truck_id")
        .groupBy("truck_id")
        .agg(
            F.max("event_ts").alias("newest_ts"),
            max_by("latitude", "event_ts").alias("newest_latitude"),
            max_by("longitude", "event_ts").alias("newest_longitude"),
            count_if(stored_ts.isNull() | (col("event_ts") > stored_ts)).alias(
                "newer_pings"
            ),
        )
    )
    same_position = (col("latitude") == col("newest_latitude")) & (
        col("longitude") == col("newest_longitude")
    )
    finding = (
        when(col("is_stored").isNull(), "missing")
        .when(newest_ts.isNull(), "no pings")
        .when(stored_ts.isNull(), "no time")
        .when(stored_ts < newest_ts, "behind")
        .when(stored_ts > newest_ts, "ahead")
        .when(same_position, "ok")
        .otherwise("other position")
    )
    return (
        stored.withColumn("is_stored", lit(True))
        .join(ping_summary, "truck_id", "full")
        .select(
            "truck_id",
            stored_ts,
            newest_ts,
            finding.alias("finding"),
            zeroifnull("newer_pings").alias("newer_pings"),
        )
    )


def find_unknown_trucks(
    pings: DataFrame, trucks: DataFrame, roster: DataFrame
) -> DataFrame:
    """Find truck IDs with pings but no dimension row, and suggest matches by normalized ID."""
    ping_summary = pings.groupBy("truck_id").agg(
        count("*").alias("pings"),
        F.min("_ingested_at").alias("first_heard"),
        F.max("_ingested_at").alias("last_heard"),
    )
    id_lookup = trucks.groupBy(normalize_id("truck_id").alias("plain")).agg(
        F.min("truck_id").alias("likely_id")
    )
    return (
        ping_summary.join(trucks, "truck_id", "left_anti")
        .join(roster.select("truck_id", lit(True).alias("listed")), "truck_id", "left")
        .withColumn("plain", normalize_id("truck_id"))
        .join(id_lookup, "plain", "left")
        .select(
            *ping_summary.columns,
            col("listed").isNotNull().alias("in_roster"),
            "likely_id",
        )
    )


def find_inactive_trucks(
    trucks: DataFrame, pings: DataFrame, threshold_hours: int = 24
) -> DataFrame:
    """Find known trucks that have never sent a ping or are inactive for over `threshold_hours`.

    Inactivity is measured in ingest time, so tracker clock skew does not affect the result.
    """
    last_seen = pings.groupBy("truck_id").agg(F.max("_ingested_at").alias("last_heard"))
    return (
        trucks.select("truck_id", "home_depot", "driver")
        .join(last_seen, "truck_id", "left")
        .withColumn(
            "silent_hours",
            seconds_between("last_heard", latest_ingest_time(pings)) / HOUR,
        )
        .filter(col("last_heard").isNull() | (col("silent_hours") > threshold_hours))
    )


def diff_roster(trucks: DataFrame, roster: DataFrame) -> DataFrame:
    """Return a row of old and new values per truck and attribute a roster merge would change."""
    stored = trucks.select("truck_id", struct(*ATTRIBUTES).alias("stored"))
    comparisons = [
        struct(
            lit(name).alias("attribute"),
            col("stored")[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in ATTRIBUTES
    ]
    return (
        roster.join(stored, "truck_id", "left")
        .select(
            "truck_id",
            inline(array(*comparisons)),
            col("stored").isNull().alias("new_truck"),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def get_effective_edits(edits: DataFrame) -> DataFrame:
    """Return the driver per truck and change time, deduplicating by highest `update_id`."""
    valid_edits = edits.select("truck_id", "changed_at", "update_id", "driver").dropna(
        subset=["truck_id", "changed_at"]
    )
    return latest_per_key(valid_edits, ["truck_id", "changed_at"], "update_id").drop(
        "update_id"
    )


def build_driver_history(edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 driver history, which the overwritten dimension does not retain."""
    previous = col("previous")
    edits_with_neighbours = with_neighbours(
        materialize(get_effective_edits(edits)),
        ["truck_id"],
        "changed_at",
        ["driver", "changed_at"],
        previous=-1,
        next=1,
    )
    assignments = aggregate_runs(
        edits_with_neighbours,
        ["truck_id", "driver"],
        "changed_at",
        starts=previous["changed_at"].isNull()
        | ~previous["driver"].eqNullSafe(col("driver")),
        valid_from=(F.min, "changed_at"),
        last_edit=(F.max, "changed_at"),
        next_edit=(F.max, "next.changed_at"),
        edits=(F.sum, lit(1)),
    )
    valid_to = when(col("next_edit") > col("last_edit"), col("next_edit")).alias(
        "valid_to"
    )
    return assignments.select("truck_id", "driver", "valid_from", valid_to, "edits")


def roll_up_by_depot(pings: DataFrame, trucks: DataFrame) -> DataFrame:
    """Roll up counts, capacity and drivers of trucks with pings by depot, region and fleet."""
    in_yard = col("in_geofence")
    capacity = col("capacity_lbs")
    level = (
        when(grouping("region") == 1, "fleet")
        .when(grouping("home_depot") == 1, "region")
        .otherwise("depot")
    )
    metrics = {
        "trucks": count("*"),
        "yard_trucks": count_if(in_yard),
        "capacity_lbs": zeroifnull(F.sum(capacity)),
        "yard_capacity_lbs": zeroifnull(F.sum(when(in_yard, capacity))),
        "drivers": count_distinct("driver"),
    }
    positions = current_positions(pings, trucks)
    agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
    rolled_up = positions.rollup("region", "home_depot").agg(
        level.alias("level"), *agg_exprs
    )
    # Spark's rollup omits the grand total on empty input, so union in a fleet-level row of zeros.
    zero_totals = positions.limit(0).agg(lit("fleet").alias("level"), *agg_exprs)
    return (
        union_by_name([rolled_up, zero_totals])
        .groupBy("level", "region", "home_depot")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def get_hourly_positions(pings: DataFrame) -> DataFrame:
    """Return hourly position snapshots over the ingest period, flagging those ingested by then.

    Pings are first reduced to the latest per truck and hour, which bounds the window's input.
    """
    first_hour = ceil_timestamp(pings.select(F.min("_ingested_at")).scalar(), HOUR)
    last_hour = floor_timestamp(latest_ingest_time(pings), HOUR)
    valid_from = greatest(ceil_timestamp("event_ts", HOUR), first_hour).alias(
        "shown_from"
    )
    candidates = pings.filter(col("event_ts") <= last_hour).select(
        *PING_FIELDS, "_ingested_at", valid_from
    )
    next_valid_from = lead("shown_from").over(
        Window.partitionBy("truck_id").orderBy("shown_from")
    )
    return (
        latest_per_key(candidates, ["truck_id", "shown_from"], "event_ts")
        .withColumn(
            "shown_until", least(add_seconds(next_valid_from, -HOUR), last_hour)
        )
        .withColumn(
            "as_of",
            explode(timestamp_range(col("shown_from"), col("shown_until"), HOUR)),
        )
        .select(
            "as_of",
            *PING_FIELDS,
            in_main_yard().alias("in_geofence"),
            (col("_ingested_at") <= col("as_of")).alias("known_then"),
        )
    )
