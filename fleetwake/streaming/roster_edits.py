"""Upsert roster edits into the truck dimension, handling duplicate and out-of-order events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField

from fleetwake.operators.dedupe import latest_per_key
from fleetwake.operators.merge import upsert
from fleetwake.schemas import BIGINT
from fleetwake.sources.environment import Environment
from fleetwake.streaming.runner import start_stream

UPDATE_ID_FIELD = StructField(
    "update_id",
    BIGINT,
    metadata={"comment": "The edit that wrote the row, if one did."},
)


def apply_edits(trucks: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert `edits` into the dimension, setting `_updated_at` to each edit's `changed_at`.

    An edit is applied if it is newer than the row's last change, or ties with the edit that wrote
    the row and has a higher `update_id`. The result is therefore independent of arrival order.
    """

    def is_newer(target: Column, source: Column) -> Column:
        same_timestamp = source["_updated_at"] == target["_updated_at"]
        has_higher_id = source["update_id"] > target["update_id"]
        return (source["_updated_at"] > target["_updated_at"]) | (
            same_timestamp & has_higher_id
        )

    valid_edits = edits.dropna(subset=["truck_id", "changed_at"]).withColumn(
        "precedence", struct("changed_at", "update_id")
    )
    latest_edits = latest_per_key(valid_edits, ["truck_id"], "precedence")
    updates = latest_edits.withColumnRenamed("changed_at", "_updated_at")
    return upsert(trucks, updates, "truck_id", is_newer)


def start_roster_edits(
    env: Environment, edits: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Add an `update_id` column to the dimension and start upserting a stream of edits into it."""
    env.trucks.add_column(UPDATE_ID_FIELD)
    return start_stream(
        edits,
        lambda batch_df, _: env.trucks.replace(
            apply_edits(env.trucks.read(), batch_df)
        ),
        env.progress_of("roster_edits"),
        every,
        listeners=env.listeners,
    )
