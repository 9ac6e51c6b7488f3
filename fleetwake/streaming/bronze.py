"""Landing zone to Bronze: ingest every line exactly once, as raw text."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetwake.schemas import BRONZE, RAW_PING_FIELDS
from fleetwake.sources.environment import Environment
from fleetwake.sources.landing import parse_lines, extract_rescued_number, stream_lines
from fleetwake.sources.streams import BatchCap
from fleetwake.streaming.runner import Batch, has_started, start_stream

log = logging.getLogger(__name__)


def start_bronze(
    env: Environment, every: str | None = None, cap: BatchCap | None = None
) -> StreamingQuery:
    """Start ingesting the landing directory in micro-batches limited by `cap`.

    Each batch is appended as a named load, so retries are idempotent. If the checkpoint is lost,
    all files are re-ingested: Bronze then contains duplicates, which Silver and Quarantine drop.
    """
    checkpoint = env.progress_of("bronze")
    if env.bronze.has_files() and not has_started(checkpoint):
        log.warning(
            "Bronze has data but no progress record; ingesting all of %s.", env.landing
        )

    promoted_cols = [
        name for name in env.bronze.schema.names if name not in BRONZE.columns
    ]

    def append_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
        extra_cols = {"_ingested_at": env.clock} | {
            name: extract_rescued_number(name) for name in promoted_cols
        }
        parsed_df = parse_lines(batch_df, list(RAW_PING_FIELDS)).withColumns(extra_cols)
        return {"inserted": env.bronze.append_once(parsed_df, batch.name) or 0}

    env.landing.make_folder()
    lines_df = stream_lines(env.spark, str(env.landing), cap)
    return start_stream(
        lines_df, append_batch, checkpoint, every, listeners=env.listeners
    )


def run_bronze(env: Environment, cap: BatchCap | None = None) -> None:
    """Ingest all new files, then stop."""
    start_bronze(env, cap=cap).awaitTermination()
