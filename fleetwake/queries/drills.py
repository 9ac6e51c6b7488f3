"""Recovery drills for crashes, checkpoint loss and late changes, run on a folder of extracts.

Each drill runs the production streams in a scratch environment, injects a real disruption and
returns the stored results, so a team can verify on its own data that no rows are lost or duplicated.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    nvl2,
    struct,
    to_date,
    trim,
    when,
)

from fleetwake.functions.times import now_literal
from fleetwake.operators.joins import join_dimension, union_by_name
from fleetwake.operators.tracks import FIX_COLUMNS
from fleetwake.plans.loading import create_temp_environment
from fleetwake.plans.roster import merge_roster
from fleetwake.schemas import ATTRIBUTES, PING_FIELDS
from fleetwake.session import create_local_df
from fleetwake.sources.environment import Environment
from fleetwake.sources.extracts import read_extract, read_extracts, stream_extract
from fleetwake.sources.replay import (
    Replay,
    extract_archived_file_name,
    land_files,
    on_latest_day,
    replay_in_halves,
)
from fleetwake.streaming import faults
from fleetwake.streaming.bronze import run_bronze, start_bronze
from fleetwake.streaming.gold import run_gold, start_gold
from fleetwake.streaming.runner import running
from fleetwake.streaming.silver import run_silver, start_silver


def bronze_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crash the second ingest run after its write and restart it; return row counts per file."""
    lines_df = read_extract(spark, sf_dir, "landing_lines")
    env = create_temp_environment(spark)
    is_latest_day = on_latest_day(lines_df, "landed_at")
    land_files(lines_df.filter(~is_latest_day), env.landing)
    run_bronze(env)

    second_run_start = now_literal()
    land_files(lines_df.filter(is_latest_day), env.landing)
    faults.await_injected_failure(
        start_bronze(faults.inject_failure_after_bronze_write(env))
    )
    run_bronze(env)
    return (
        env.bronze.read()
        .groupBy(extract_archived_file_name(), _run_no(second_run_start))
        .agg(
            count("*").alias("row_count"),
            count_if(col("truck_id").isNull()).alias("null_id_rows"),
        )
    )


def bronze_checkpoint_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate losing the Bronze checkpoint between two runs; return Silver."""
    lines_df = read_extract(spark, sf_dir, "landing_lines")
    env = create_temp_environment(spark)
    is_latest_day = on_latest_day(lines_df, "landed_at")
    land_files(lines_df.filter(~is_latest_day), env.landing)
    run_bronze(env)
    run_silver(env)

    second_run_start = now_literal()
    land_files(lines_df.filter(is_latest_day), env.landing)
    run_bronze(env.without_progress())
    run_silver(env)
    return env.silver.read().select(
        *PING_FIELDS, extract_archived_file_name(), _run_no(second_run_start)
    )


def silver_crash_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crash the last batch between its two writes and restart it; return row counts per file."""
    bronze_df = read_extract(spark, sf_dir, "bronze_pings")
    env = create_temp_environment(spark)
    replay = replay_in_halves(bronze_df.drop("_rescued_data"))
    for _ in replay:
        if len(replay) == 0:
            failing_env = faults.inject_failure_before_quarantine_write(env)
            faults.await_injected_failure(start_silver(failing_env, replay.stream))
        run_silver(env, replay.stream)

    layer_dfs = {
        "bronze": bronze_df,
        "silver": env.silver.read(),
        "quarantine": env.quarantine.read(),
    }
    lineage_df = union_by_name(
        df.select("_source_file", lit(name).alias("layer"))
        for name, df in layer_dfs.items()
    )
    return lineage_df.groupBy("_source_file").agg(
        count_if(col("layer") == "silver").alias("silver_rows"),
        count_if(col("layer") == "quarantine").alias("quarantine_rows"),
    )


def checkpoint_loss_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all data after a roster merge and the loss of all checkpoints; count changed rows."""
    trucks_df, roster_df = read_extracts(spark, sf_dir, "truck_details", "truck_roster")
    env = create_temp_environment(spark, trucks=trucks_df)
    bronze_stream = stream_extract(spark, sf_dir, "bronze_pings")
    run_silver(env, bronze_stream)
    run_gold(env)
    before_df = _snapshot_tables(env)

    merge_roster(env, roster_df)
    env = env.without_progress()
    run_silver(env, bronze_stream)
    run_gold(env)

    count_after = col("copies")
    count_before = col("earlier_copies")
    row_counts_df = (
        union_by_name([before_df, _snapshot_tables(env).withColumn("final", lit(True))])
        .groupBy(*before_df.columns)
        .agg(
            count("final").alias("copies"),
            count_if(col("final").isNull()).alias("earlier_copies"),
        )
        .filter(count_after > 0)
    )
    return row_counts_df.groupBy("truck_id").agg(
        F.sum(nvl2("silver", count_after, lit(0))).alias("silver_rows"),
        F.sum(nvl2("quarantine", count_after, lit(0))).alias("quarantine_rows"),
        F.max("gold.event_ts").alias("gold_event_ts"),
        F.max("gold.driver").alias("gold_driver"),
        F.sum(greatest(count_after - count_before, lit(0))).alias("changed_rows"),
    )


def gold_late_pings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run Gold once per ingest day; return ping counts, action and position per run and truck."""
    history_df = read_extract(spark, sf_dir, "ping_history")
    pings_df = history_df.select(
        *PING_FIELDS, to_date("_ingested_at").alias("run_date")
    )
    env = create_temp_environment(spark)
    replay = Replay(pings_df, col("run_date"))
    env.gold.keep_versions = None
    run_log = []
    for day in replay:
        version_before = env.gold.version
        run_gold(env, replay.stream)
        run_log.append((date.fromisoformat(day), version_before, env.gold.version))

    runs_df = create_local_df(
        spark, run_log, "run_date date, version_before int, version int"
    )
    versions_df = env.gold.read_versions().select(*PING_FIELDS, "version")
    before_df = versions_df.select(
        "truck_id",
        col("version").alias("version_before"),
        col("event_ts").alias("ts_before"),
    )
    event_ts = col("event_ts")
    ts_before = col("ts_before")
    action = (
        when(ts_before.isNull(), "inserted")
        .when(event_ts > ts_before, "updated")
        .otherwise("ignored")
    )
    return (
        join_dimension(
            join_dimension(pings_df, runs_df, "run_date"),
            before_df,
            ["truck_id", "version_before"],
        )
        .groupBy("run_date", "truck_id", "version", ts_before)
        .agg(
            count("*").alias("pings"),
            count_if(event_ts < ts_before).alias("late_pings"),
        )
        .join(versions_df, ["truck_id", "version"])
        .select(
            "run_date",
            "truck_id",
            "pings",
            "late_pings",
            action.alias("action"),
            *FIX_COLUMNS
        )
    )


def gold_roster_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the roster while the Gold stream runs, before the last day's pings; return Gold."""
    history_df, trucks_df, roster_df = read_extracts(
        spark, sf_dir, "ping_history", "truck_details", "truck_roster"
    )
    env = create_temp_environment(spark, trucks=trucks_df)
    batch_key = when(on_latest_day(history_df, "_ingested_at"), "latest").otherwise(
        "earlier"
    )
    replay = Replay(history_df.select(*PING_FIELDS, "_ingested_at"), batch_key)
    with running(
        start_gold(env, replay.stream, every="100 milliseconds")
    ) as gold_query:
        replay.deliver("earlier")
        gold_query.processAllAvailable()
        merge_roster(env, roster_df)
        refreshed_at = now_literal()
        replay.deliver("latest")
    is_after_refresh = col("_updated_at") >= refreshed_at
    return env.gold.read().select(
        *PING_FIELDS, *ATTRIBUTES, is_after_refresh.alias("after_refresh")
    )


def _run_no(second_run_start: Column) -> Column:
    return when(col("_ingested_at") < second_run_start, 1).otherwise(2).alias("run_no")


def _snapshot_tables(env: Environment) -> DataFrame:
    """Union Silver, Quarantine and Gold as one struct column per table, including audit columns."""
    truck_id = coalesce(trim("truck_id"), lit("")).alias("truck_id")
    tables = {"silver": env.silver, "quarantine": env.quarantine, "gold": env.gold}
    return union_by_name(
        table.read().select(truck_id, struct("*").alias(name))
        for name, table in tables.items()
    )
