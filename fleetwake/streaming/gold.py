"""Silver to Gold: upsert each truck's latest position. Late or replayed pings never revert it."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetwake.operators.merge import INSERTED, UPDATED, upsert_newer
from fleetwake.operators.tracks import current_positions
from fleetwake.schemas import LINEAGE_FIELDS, PING_FIELDS
from fleetwake.session import cached
from fleetwake.sources.environment import Environment
from fleetwake.sources.rulings import exclude_overruled
from fleetwake.sources.streams import BatchCap
from fleetwake.streaming.runner import Batch, start_stream

TRUCKS_PER_FILE = 250_000


def write_positions(
    env: Environment, positions_df: DataFrame, num_trucks: int, min_files: int = 1
) -> None:
    """Overwrite Gold with `positions_df`, sorted by truck, without reducing its file count."""
    num_files = max(
        min_files, len(env.gold.read().inputFiles()), -(-num_trucks // TRUCKS_PER_FILE)
    )
    partitioned_df = positions_df.repartitionByRange(num_files, "truck_id")
    env.gold.replace(partitioned_df.sortWithinPartitions("truck_id"))


def upsert_positions(env: Environment, pings_df: DataFrame) -> dict[str, int]:
    """Upsert trucks that have a strictly newer ping, enriched with the current truck dimension.

    Returns the `inserted` and `updated` counts. Skips the Gold write if both are zero.
    """
    updates_df = current_positions(exclude_overruled(env, pings_df), env.trucks.read())
    updates_df = updates_df.withColumn("_updated_at", env.clock)
    with cached(
        upsert_newer(env.gold.read(), updates_df, "truck_id", "event_ts")
    ) as merged_df:
        action_counts = dict(merged_df.groupBy("action").count().collect())
        change_counts = {
            action: action_counts.get(action, 0) for action in (INSERTED, UPDATED)
        }
        if any(change_counts.values()):
            write_positions(env, merged_df, sum(action_counts.values()))
    return change_counts


def start_gold(
    env: Environment,
    source: DataFrame | None = None,
    every: str | None = None,
    cap: BatchCap | None = None,
) -> StreamingQuery:
    """Start the Gold stream from `source`, which defaults to the environment's Silver table."""

    def upsert_batch(batch_df: DataFrame, _: Batch) -> dict[str, int]:
        return upsert_positions(env, batch_df)

    checkpoint = env.progress_of("gold", env.silver)
    stream_df = env.silver.stream(checkpoint) if source is None else source
    stream_df = stream_df.select(*PING_FIELDS, *(LINEAGE_FIELDS if cap else ()))
    return start_stream(
        stream_df, upsert_batch, checkpoint, every, "append", env.listeners, cap
    )


def run_gold(
    env: Environment, source: DataFrame | None = None, cap: BatchCap | None = None
) -> None:
    """Process all new Silver rows, then stop."""
    start_gold(env, source, cap=cap).awaitTermination()
