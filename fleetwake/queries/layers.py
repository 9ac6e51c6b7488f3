"""Queries that run the job and its layers on a directory of extracts in a temporary environment."""

import logging
import math
from collections import Counter
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    current_timestamp,
    greatest,
    isnotnull,
    lit,
    map_keys,
    parse_json,
    sort_array,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

from fleetwake.functions.text import json_fields
from fleetwake.functions.times import add_seconds, now_literal
from fleetwake.operators.joins import broadcast_if_small, union_by_name
from fleetwake.operators.merge import INSERTED, UPDATED
from fleetwake.operators.validation import validate_pings, valid_pings
from fleetwake.plans.job import run_job
from fleetwake.plans.loading import create_temp_environment, set_up_tables
from fleetwake.plans.roster import create_live_view, merge_roster, preview_merge
from fleetwake.reports.tables import (
    get_layer_row_counts,
    get_row_counts,
    find_invariant_violations,
)
from fleetwake.schemas import (
    ATTRIBUTES,
    LINEAGE_FIELDS,
    PING_FIELDS,
    PING_KEY,
    RAW_PING_FIELDS,
)
from fleetwake.session import create_local_df, materialize, run_concurrently
from fleetwake.sources.environment import Environment
from fleetwake.sources.extracts import read_extract, read_extracts, stream_extract
from fleetwake.sources.replay import (
    Replay,
    extract_archived_file_name,
    land_files,
    on_latest_day,
    replay_in_halves,
)
from fleetwake.sources.streams import BatchCap
from fleetwake.streaming.bronze import run_bronze
from fleetwake.streaming.gold import run_gold, start_gold
from fleetwake.streaming.roster_edits import start_roster_edits
from fleetwake.streaming.runner import Batch, BatchReport, running
from fleetwake.streaming.silver import run_silver, start_silver

log = logging.getLogger(__name__)

POSITION_COLUMNS = [*PING_FIELDS, *ATTRIBUTES, "in_geofence"]


def truck_details_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the roster into the truck dimension; return each stored row with its merge action."""
    trucks, roster = read_extracts(spark, sf_dir, "truck_details", "truck_roster")
    env = create_temp_environment(spark, trucks=trucks)
    actions = preview_merge(env, roster).select("truck_id", "action")
    merge_roster(env, roster)
    unchanged_ts = when(~col("action").isin(INSERTED, UPDATED), col("_updated_at"))
    return (
        env.trucks.read()
        .join(actions, "truck_id")
        .select(
            "truck_id", *ATTRIBUTES, "action", unchanged_ts.alias("kept_updated_at")
        )
    )


def stream_roster_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream roster updates in two runs; return the dimension with the latest applied updates."""
    trucks, updates = read_extracts(spark, sf_dir, "truck_details", "roster_updates")
    env = create_temp_environment(spark, trucks=trucks)
    replay = replay_in_halves(updates, order="update_id")
    replay.run(lambda stream: start_roster_edits(env, stream))
    changed_at = when(col("update_id").isNotNull(), col("_updated_at")).alias(
        "changed_at"
    )
    return env.trucks.read().select("truck_id", *ATTRIBUTES, "update_id", changed_at)


def bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the archived files and ingest them; return Bronze with the names of rescued fields."""
    env = create_temp_environment(spark)
    land_files(read_extract(spark, sf_dir, "landing_lines"), env.landing)
    run_bronze(env)
    log.info("Ingest has caught up: %s", get_layer_row_counts(env, "bronze"))
    rescued_keys = sort_array(map_keys(json_fields(parse_json("_rescued_data"))))
    return env.bronze.read().select(
        *RAW_PING_FIELDS,
        "_rescued_data",
        array_join(rescued_keys, ",").alias("rescued_keys"),
        extract_archived_file_name(),
    )


def rate_limited_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a quarter of the files per batch; return each file's row count and batch number."""
    env = create_temp_environment(spark)
    lines = read_extract(spark, sf_dir, "landing_lines")
    land_files(lines, env.landing)
    run_bronze(env, _get_quarter_batch_cap(lines))
    return (
        env.bronze.read_loads()
        .groupBy(extract_archived_file_name(), "load")
        .agg(F.count("*").alias("row_count"))
        .select("source_file", "row_count", Batch.number_in("load").alias("batch_no"))
    )


def silver_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream Bronze into the existing Silver table; return it with new pings marked `inserted`."""
    return _run_silver_merge(spark, sf_dir).select(
        *PING_FIELDS, *LINEAGE_FIELDS, "inserted"
    )


def silver_merge_time_bounded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge Bronze into Silver, scanning only the affected dates; return counts per event date."""
    event_date = to_date("event_ts").alias("event_date")
    incoming = valid_pings(validate_pings(read_extract(spark, sf_dir, "bronze_pings")))
    incoming_dates = incoming.select(*PING_KEY).distinct().select(event_date)
    inserted = col("inserted")
    return (
        _run_silver_merge(spark, sf_dir)
        .select(event_date, inserted)
        .unionByName(incoming_dates, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            count_if(~inserted).alias("stored_rows"),
            count_if(inserted.isNull()).alias("offered_keys"),
            count_if(inserted).alias("inserted_rows"),
            F.count(inserted).alias("final_rows"),
        )
    )


def silver_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream Bronze through validation; return the Quarantine table."""
    env = create_temp_environment(spark)
    run_silver(env, stream_extract(spark, sf_dir, "bronze_pings"))
    return env.quarantine.read().drop("_quarantined_at")


def gold_current_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream Silver into the existing Gold table; return it with each truck's merge action."""
    trucks, existing_gold = read_extracts(
        spark, sf_dir, "truck_details", "stored_positions"
    )
    env = create_temp_environment(spark, trucks=trucks, gold=existing_gold)
    run_gold(env, stream_extract(spark, sf_dir, "ping_history"))
    return _with_merge_actions(env.gold.read(), existing_gold)


def live_position_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the live view, then merge the roster; return the view with updated truck details."""
    trucks, roster, gold = read_extracts(
        spark, sf_dir, "truck_details", "truck_roster", "stored_positions"
    )
    env = set_up_tables(
        Environment.scratch(spark, with_database=True), trucks=trucks, gold=gold
    )
    view = create_live_view(env)
    merge_roster(env, roster)
    return spark.table(view)


def landing_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an end-to-end initial load from landed files and a roster; return Gold."""
    lines, roster = read_extracts(spark, sf_dir, "landing_lines", "truck_roster")
    env = Environment.scratch(spark)
    land_files(lines, env.landing)
    run_job(env, roster)
    return env.gold.read().select(*POSITION_COLUMNS)


def incremental_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full job on populated tables; return Gold with each truck's merge action."""
    lines, roster = read_extracts(spark, sf_dir, "landing_lines", "truck_roster")
    bronze, silver, trucks, existing_gold = read_extracts(
        spark,
        sf_dir,
        "bronze_pings",
        "ping_history",
        "truck_details",
        "stored_positions",
    )
    # New files must sort after existing Bronze rows, even if clock skew future-dated those rows.
    (min_ts_micros,) = bronze.select(
        unix_micros(add_seconds(F.max("_ingested_at"), 1))
    ).first()
    clock = greatest(current_timestamp(), timestamp_micros(lit(min_ts_micros or 0)))
    env = Environment.scratch(spark, clock)
    run_concurrently(
        spark,
        lambda: set_up_tables(
            env, bronze=bronze, silver=silver, trucks=trucks, gold=existing_gold
        ),
        lambda: land_files(lines, env.landing),
    )
    run_job(env, roster)
    return _with_merge_actions(env.gold.read(), existing_gold)


def scheduled_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return layer row counts after each run: earlier files, the last day's files, no new files."""
    lines, roster = read_extracts(spark, sf_dir, "landing_lines", "truck_roster")
    env = Environment.scratch(spark)
    is_latest_day = on_latest_day(lines, "landed_at")
    lines_by_run = {1: lines.filter(~is_latest_day), 2: lines.filter(is_latest_day)}
    row_counts = []
    for run_no in (1, 2, 3):
        if run_no in lines_by_run:
            land_files(lines_by_run[run_no], env.landing)
        run_job(env, roster)
        row_counts.append((run_no, *get_layer_row_counts(env).values()))
    schema = "run_no int, bronze bigint, silver bigint, quarantined bigint, gold bigint"
    return create_local_df(spark, row_counts, schema)


def job_verification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count violations of each table invariant before and after a job run."""
    bronze, silver, trucks, gold = read_extracts(
        spark,
        sf_dir,
        "bronze_pings",
        "ping_history",
        "truck_details",
        "stored_positions",
    )
    env = create_temp_environment(
        spark, bronze=bronze, silver=silver, trucks=trucks, gold=gold
    )
    before = get_row_counts(find_invariant_violations(env))
    run_job(env)
    after = get_row_counts(find_invariant_violations(env))
    counts = [(violation, before[violation], after[violation]) for violation in before]
    return create_local_df(
        spark, counts, "fault string, before_run bigint, after_run bigint"
    )


def continuous_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay Bronze in two parts with Silver and Gold on processing-time triggers; return Gold."""
    bronze, trucks = read_extracts(spark, sf_dir, "bronze_pings", "truck_details")
    env = create_temp_environment(spark, trucks=trucks)
    replay = replay_in_halves(bronze.drop("_rescued_data"))
    trigger_interval = "250 milliseconds"
    with running(start_gold(env, every=trigger_interval)):
        with running(
            start_silver(env, replay.stream, trigger_interval)
        ) as silver_query:
            for _ in replay:
                silver_query.processAllAvailable()
    return env.gold.read().select(*POSITION_COLUMNS)


def capped_backlog_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job on a quarter of the files per batch; return Silver with per-layer batch IDs."""
    lines, roster = read_extracts(spark, sf_dir, "landing_lines", "truck_roster")
    env = Environment.scratch(spark)
    layers = ["bronze", "silver", "gold"]
    counters = {layer: count() for layer in layers}
    batch_dfs = [
        create_local_df(spark, [], "_source_file string, layer string, batch bigint")
    ]

    def record_batch_files(report: BatchReport) -> None:
        files = materialize(report.rows.select("_source_file").distinct())
        metadata = {
            "layer": lit(report.stream),
            "batch": lit(next(counters[report.stream])),
        }
        batch_dfs.append(files.withColumns(metadata))

    env.listeners.append(record_batch_files)
    land_files(lines, env.landing)
    run_job(env, roster, _get_quarter_batch_cap(lines))
    batch_cols = [f"{layer}_batch" for layer in layers]
    batches = (
        union_by_name(batch_dfs)
        .groupBy("_source_file")
        .pivot("layer", layers)
        .agg(F.min("batch"))
    )
    batches = materialize(batches.toDF("_source_file", *batch_cols))
    positions = env.gold.read().select(*PING_KEY, lit(True).alias("is_position"))
    return (
        env.silver.read()
        .join(broadcast_if_small(batches), "_source_file")
        .join(broadcast_if_small(positions), PING_KEY, "left")
        .select(
            *PING_FIELDS,
            extract_archived_file_name(),
            *batch_cols,
            isnotnull("is_position").alias("in_gold"),
        )
    )


def stream_progress_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream Bronze to Gold one ingest day at a time; return the progress metrics for each day."""
    bronze = read_extract(spark, sf_dir, "bronze_pings").drop("_rescued_data")
    env = create_temp_environment(spark)
    replay = Replay(bronze, to_date("_ingested_at"))
    metrics = {
        "rows_read": ("silver", "read"),
        "rejected_rows": ("silver", "rejected"),
        "quarantined_rows": ("silver", "quarantined"),
        "inserted_rows": ("silver", "inserted"),
        "gold_inserted": ("gold", INSERTED),
        "gold_updated": ("gold", UPDATED),
    }
    reports, entries = [], []
    env.listeners.append(reports.append)
    for day in replay:
        reports.clear()
        run_silver(env, replay.stream)
        run_gold(env)
        counts = Counter(
            {(r.stream, metric): n for r in reports for metric, n in r.counts.items()}
        )
        seconds = sum(report.seconds for report in reports)
        entries.append(
            (date.fromisoformat(day), *(counts[m] for m in metrics.values()), seconds)
        )
    metrics_ddl = ", ".join(f"{name} bigint" for name in metrics)
    return create_local_df(
        spark, entries, f"batch_date date, {metrics_ddl}, seconds double"
    )


def _get_quarter_batch_cap(lines: DataFrame) -> BatchCap:
    return BatchCap(
        max_files=max(1, math.ceil(lines.select("source_file").distinct().count() / 4))
    )


def _run_silver_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream Bronze into Silver; return it with `inserted` set on rows timestamped by this run."""
    run_ts = now_literal()
    env = Environment.scratch(spark, run_ts)
    set_up_tables(env, silver=read_extract(spark, sf_dir, "ping_history"))
    run_silver(env, stream_extract(spark, sf_dir, "bronze_pings"))
    log.info(
        "Cleaning has caught up: %s", get_layer_row_counts(env, "silver", "quarantined")
    )
    return env.silver.read().withColumn(
        "inserted", col("_processed_at").eqNullSafe(run_ts)
    )


def _with_merge_actions(gold: DataFrame, existing_gold: DataFrame) -> DataFrame:
    """Add each Gold row's merge action by comparing it with the pre-run `existing_gold`."""
    before = existing_gold.select("truck_id", struct("event_ts").alias("before"))
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("event_ts").eqNullSafe(col("before.event_ts")), "kept")
        .otherwise("updated")
    )
    return gold.join(before, "truck_id", "left").select(
        *POSITION_COLUMNS, action.alias("action")
    )
