"""Sync the truck dimension with the roster and expose a view joining it to current positions."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from fleetwake.operators.merge import (
    INSERTED,
    UPDATED,
    require_unique_key,
    upsert_changed,
)
from fleetwake.schemas import ATTRIBUTES, ROSTER
from fleetwake.sources.environment import Environment

log = logging.getLogger(__name__)


def preview_merge(env: Environment, roster_df: DataFrame) -> DataFrame:
    """Return the dimension merged with `roster_df`, with each truck's `action`, without writing."""
    source_df = roster_df.to(ROSTER.schema).withColumn("_updated_at", env.clock)
    return upsert_changed(env.trucks.read(), source_df, "truck_id", ATTRIBUTES)


def merge_roster(env: Environment, roster_df: DataFrame) -> dict[str, int]:
    """Upsert new and changed trucks without deleting any; return the insert and update counts."""
    require_unique_key(roster_df, "truck_id")
    merged_df = preview_merge(env, roster_df)
    count_exprs = [
        count_if(col("action") == action).alias(action)
        for action in (INSERTED, UPDATED)
    ]
    counts = merged_df.select(*count_exprs).first().asDict()
    if any(counts.values()):
        env.trucks.replace(merged_df)
    log.info("Merged the roster: %s", counts)
    return counts


def create_live_view(env: Environment) -> str:
    """Create a view joining Gold positions to the current truck attributes; return its name.

    Gold reflects a driver change only after the truck's next ping; the view reflects it
    immediately. `known` indicates whether the truck is in the dimension, and `stale` flags rows
    whose attributes in Gold are out of date. The environment must have a database.
    """
    view_name = f"`{env.database}`.`live_truck_position`"
    attribute_columns = ", ".join(f"truck.{name}" for name in ATTRIBUTES)
    stale_condition = " OR ".join(
        f"truck.{name} IS DISTINCT FROM gold.{name}" for name in ATTRIBUTES
    )
    env.spark.sql(f"""
        CREATE OR REPLACE VIEW {view_name} AS
        SELECT gold.truck_id, gold.latitude, gold.longitude, gold.event_ts, {attribute_columns},
               truck.truck_id IS NOT NULL AS known, {stale_condition} AS stale
        FROM {env.gold.sql_name} AS gold
        LEFT JOIN {env.trucks.sql_name} AS truck ON truck.truck_id = gold.truck_id
        """)
    return view_name
