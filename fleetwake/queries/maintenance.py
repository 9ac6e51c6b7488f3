"""Queries that run table setup, migrations, repairs and clustering on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    substring_index,
    to_date,
    when,
)

from fleetwake.functions.text import clean_id
from fleetwake.operators.joins import union_by_name
from fleetwake.operators.tracks import FIX_COLUMNS
from fleetwake.plans.layout import cluster_by_truck, with_file_numbers
from fleetwake.plans.loading import create_temp_environment, set_up_tables
from fleetwake.plans.migrations import (
    IN_GEOFENCE_FIELD,
    add_yard_flag,
    promote_rescued_numeric_field,
)
from fleetwake.plans.repairs import (
    add_rule,
    recover_rejects,
    repair_frozen_positions,
    roll_back_loads,
)
from fleetwake.reports.tables import describe_table
from fleetwake.schemas import PING_FIELDS, PING_KEY
from fleetwake.session import materialize
from fleetwake.sources.environment import Environment
from fleetwake.sources.extracts import read_extract, read_extracts, stream_extract
from fleetwake.sources.replay import Replay, on_latest_day
from fleetwake.sources.tables import Table
from fleetwake.streaming.gold import run_gold, upsert_positions
from fleetwake.streaming.runner import Batch, start_stream
from fleetwake.streaming.silver import clean_batch, run_silver


def create_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set up the tables twice to exercise idempotency; return row and null counts per column."""
    bronze, silver, trucks, gold = read_extracts(
        spark,
        sf_dir,
        "bronze_pings",
        "ping_history",
        "truck_details",
        "stored_positions",
    )
    env = Environment.scratch(spark, with_database=True)
    for _ in range(2):
        set_up_tables(env, bronze=bronze, silver=silver, trucks=trucks, gold=gold)
    return union_by_name(map(describe_table, env.tables))


def geofence_flag_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume a yard flag migration interrupted before its backfill, then rerun it; return Gold."""
    env = set_up_tables(
        Environment.scratch(spark), gold=read_extract(spark, sf_dir, "stored_positions")
    )
    env.gold.add_column(IN_GEOFENCE_FIELD)
    for _ in range(2):
        add_yard_flag(env)
    return env.gold.read()


def speed_column_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promote the rescued `speed_kmh` field to a Bronze column, twice; return the migrated rows."""
    env = set_up_tables(
        Environment.scratch(spark), bronze=read_extract(spark, sf_dir, "bronze_pings")
    )
    for _ in range(2):
        promote_rescued_numeric_field(env, "speed_kmh")
    return env.bronze.read().drop("latitude", "longitude", "_ingested_at")


def bad_load_rollback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back the last ingest day in Silver and Gold; return the effect on each truck."""
    history = read_extract(spark, sf_dir, "ping_history")
    env = create_temp_environment(spark, silver=history)
    upsert_positions(env, history)
    gold_before = env.gold.read().select("truck_id", col("event_ts").alias("ts_before"))
    roll_back_loads(env, on_latest_day(history, "_ingested_at"))

    is_after_rollback = col("remains")
    counts = (
        history.select("truck_id", lit(False).alias("remains"))
        .union(env.silver.read().select("truck_id", lit(True)))
        .groupBy("truck_id")
        .agg(
            (count_if(~is_after_rollback) - count_if(is_after_rollback)).alias(
                "removed_pings"
            ),
            count_if(is_after_rollback).alias("remaining_pings"),
        )
    )
    action = (
        when(col("event_ts").isNull(), "removed")
        .when(col("event_ts") == col("ts_before"), "untouched")
        .otherwise("restored")
    )
    return (
        counts.join(gold_before, "truck_id")
        .join(env.gold.read(), "truck_id", "left")
        .select(*counts.columns, action.alias("action"), *FIX_COLUMNS)
    )


def gold_frozen_row_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair Gold rows with a null or far-future timestamp; return Gold with each row's outcome."""
    existing_gold, history = read_extracts(
        spark, sf_dir, "stored_positions", "ping_history"
    )
    env = create_temp_environment(spark, gold=existing_gold)
    actions = repair_frozen_positions(env, history)
    return (
        env.gold.read()
        .join(actions, "truck_id")
        .select(*PING_FIELDS, "in_geofence", "action")
    )


def quarantine_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean Bronze, then reprocess rejects with known format errors; return the recovered pings."""
    bronze, history = read_extracts(spark, sf_dir, "bronze_pings", "ping_history")
    env = set_up_tables(Environment.scratch(spark), silver=history)
    clean_batch(env, bronze)
    return recover_rejects(env)


def rule_change_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the tables, add a rule rejecting future-dated pings and return the effect per truck."""
    env = create_temp_environment(
        spark, bronze=read_extract(spark, sf_dir, "bronze_pings")
    )
    run_silver(env)
    run_gold(env)
    silver_before = env.silver.read()
    gold_before = env.gold.read().select(
        "truck_id", col("event_ts").alias("old_event_ts")
    )
    reason = "event_ts over an hour after ingest"
    add_rule(env, reason, "ping.event_ts > _ingested_at + INTERVAL 1 HOUR")

    dfs_by_metric = {
        "pings_before": silver_before,
        "pings_after": env.silver.read(),
        "new_rejects": env.quarantine.read().filter(col("_reason") == reason),
    }
    tagged_rows = union_by_name(
        df.select(clean_id("truck_id").alias("truck_id"), lit(name).alias("kind"))
        for name, df in dfs_by_metric.items()
    )
    count_exprs = [count_if(col("kind") == name).alias(name) for name in dfs_by_metric]
    return (
        gold_before.join(tagged_rows.groupBy("truck_id").agg(*count_exprs), "truck_id")
        .join(env.gold.read(), "truck_id", "left")
        .select("truck_id", *dfs_by_metric, "old_event_ts", *FIX_COLUMNS)
    )


def clustered_silver_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster Silver and Gold by key; return each Silver row with its file number."""
    history, existing_gold = read_extracts(
        spark, sf_dir, "ping_history", "stored_positions"
    )
    env = set_up_tables(Environment.scratch(spark), silver=history, gold=existing_gold)
    cluster_by_truck(env, across_days=True)
    return with_file_numbers(env.silver, PING_KEY)


def live_table_maintenance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster Silver and Gold between two streaming runs.

    Return each ping with its data files and whether the second Gold run processed it.
    """
    history = read_extract(spark, sf_dir, "ping_history")
    env = create_temp_environment(spark)

    def append_to_silver(batch_df: DataFrame, _: Batch) -> None:
        env.silver.append(batch_df)

    replay = Replay(history, to_date("_ingested_at"))
    replay.run(
        lambda stream: start_stream(
            stream, append_to_silver, env.progress_of("history")
        )
    )
    run_gold(env)
    cluster_by_truck(env)

    delivered_keys = [history.select(*PING_KEY).limit(0)]
    run_silver(env, stream_extract(spark, sf_dir, "bronze_pings"))
    env.listeners.append(
        lambda report: delivered_keys.append(materialize(report.rows.select(*PING_KEY)))
    )
    run_gold(env)

    def read_with_path(table: Table, col_name: str) -> DataFrame:
        relative_path = substring_index(
            "_metadata.file_path", f"/{table.spec.name}/", -1
        )
        return table.read().withColumn(col_name, relative_path)

    return (
        read_with_path(env.silver, "silver_file")
        .join(
            union_by_name(delivered_keys).withColumn("taken", lit(True)),
            PING_KEY,
            "left",
        )
        .join(
            read_with_path(env.gold, "gold_file").select(*PING_KEY, "gold_file"),
            PING_KEY,
            "left",
        )
        .select(
            *PING_FIELDS,
            isnotnull("taken").alias("delivered"),
            "silver_file",
            "gold_file",
        )
    )
