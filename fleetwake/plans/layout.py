"""Cluster the live tables by key so that key lookups can skip nearly every file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fleetwake.operators.joins import broadcast_if_small
from fleetwake.operators.ordered import with_row_number
from fleetwake.schemas import PING_KEY
from fleetwake.session import ROWS_PER_TASK, materialize, run_concurrently
from fleetwake.sources.environment import Environment
from fleetwake.sources.tables import Table
from fleetwake.streaming.gold import write_positions

MIN_FILES = 8


def cluster_by_truck(
    env: Environment, across_days: bool = False, file_rows: int = ROWS_PER_TASK
) -> None:
    """Compact Silver and Gold into sorted files with non-overlapping truck and time ranges.

    Rows and audit timestamps are unchanged, streams resume where they left off, and Gold stays
    sorted. By default, Silver is sorted within each day, which benefits merges. Sorting
    `across_days` benefits full-track lookups, but merges must then rely on Parquet statistics
    alone to skip the reordered rows.
    Each file is sorted by one task, so `file_rows` also determines the memory needed per task.
    """
    num_files = max(MIN_FILES, -(-env.silver.read().count() // file_rows))
    gold_df = env.gold.read()
    run_concurrently(
        env.spark,
        lambda: env.silver.reorder(PING_KEY, num_files, across_days),
        lambda: write_positions(env, gold_df, gold_df.count(), MIN_FILES),
    )


def with_file_numbers(table: Table, keys: Sequence[str]) -> DataFrame:
    """Read the table and add `file_no`, which numbers its files from 1 in order of minimum key."""
    df = table.read().withColumn("_file", col("_metadata.file_path"))
    # Spark uses a sort aggregate for min over structs, so reduce the rows with a hash aggregate first.
    *leading_keys, last_key = keys
    group_mins_df = df.groupBy("_file", *leading_keys).agg(
        F.min(last_key).alias(last_key)
    )
    files_df = materialize(
        group_mins_df.groupBy("_file").agg(F.min(struct(*keys)).alias("_least"))
    )
    file_numbers_df = with_row_number(files_df, "_least", "file_no")
    file_numbers_df = file_numbers_df.select("_file", col("file_no").cast("int"))
    return df.join(broadcast_if_small(file_numbers_df), "_file").drop("_file")
