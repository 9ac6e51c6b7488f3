"""Bootstrap an environment from existing data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetwake.plans.migrations import add_yard_flag, create_tables
from fleetwake.session import run_concurrently
from fleetwake.sources.environment import Environment


def set_up_tables(env: Environment, **seed_dfs: DataFrame) -> Environment:
    """Create any missing tables and seed each named table that is still empty.

    For example, `set_up_tables(env, silver=history_df, trucks=details_df)`. Each load is atomic
    and tables that already hold data are skipped, so this is idempotent.
    """
    create_tables(env)
    table_dfs = {getattr(env, name): df for name, df in seed_dfs.items()}
    load_tasks = [
        partial(table.replace, table_dfs[table])
        for table in table_dfs
        if not table.has_files()
    ]
    if load_tasks:
        run_concurrently(env.spark, *load_tasks)
    return env


def create_temp_environment(spark: SparkSession, **seed_dfs: DataFrame) -> Environment:
    """Create a stream-ready scratch environment in the shared folder, seeded by `set_up_tables`."""
    env = set_up_tables(Environment.scratch(spark), **seed_dfs)
    add_yard_flag(env)
    return env
