"""Validate Bronze rows and route them to Silver or Quarantine.

Both writes deduplicate on natural keys, so a retry, a crash between the writes or a lost checkpoint
only causes already stored rows to be reread and skipped. Pings are never dropped for being late.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from fleetwake.operators.dedupe import first_per_key
from fleetwake.operators.merge import missing_from
from fleetwake.operators.validation import validate_pings, is_valid
from fleetwake.schemas import LINEAGE_FIELDS, RAW_PING_FIELDS, REJECT_KEY
from fleetwake.session import cached
from fleetwake.sources.environment import Environment
from fleetwake.sources.rulings import added_rules, exclude_voided
from fleetwake.sources.streams import BatchCap
from fleetwake.streaming.runner import start_stream

# Keep the earliest duplicate of a ping, matching the result if each arrived in a separate batch.
ARRIVAL_ORDER = ["_ingested_at", "_source_file", "latitude", "longitude"]
# The ping key with the timestamp first: timestamps sort faster than IDs, which share a prefix.
TIME_SORT_KEY = ["event_ts", "truck_id"]


def get_new_pings(existing: DataFrame, pings: DataFrame) -> DataFrame:
    """Deduplicate pings, keeping the earliest arrival, and return those not in `existing`."""
    return missing_from(
        existing, first_per_key(pings, TIME_SORT_KEY, ARRIVAL_ORDER), TIME_SORT_KEY
    )


def new_rejects(existing: DataFrame, rejects: DataFrame) -> DataFrame:
    """Deduplicate rejects, keeping the earliest arrival, and return those not in `existing`."""
    deduplicated = first_per_key(rejects, REJECT_KEY, ["_ingested_at"])
    return missing_from(existing, deduplicated, REJECT_KEY, null_safe=True)


def insert_pings(env: Environment, pings: DataFrame) -> int:
    """Insert new valid pings into Silver, except those voided by a rollback; return the count.

    The key includes the event time, so the duplicate check only needs to read the dates and times
    covered by the incoming pings.
    """
    pings = exclude_voided(env, pings)
    new_rows = get_new_pings(env.silver.read_matching(pings), pings)
    return env.silver.append(new_rows.withColumn("_processed_at", env.clock))


def insert_rejects(env: Environment, rejects: DataFrame) -> int:
    """Insert new rejects into Quarantine, pruning the duplicate check by source file."""
    new_rows = new_rejects(env.quarantine.read_matching(rejects), rejects)
    return env.quarantine.append(new_rows.withColumn("_quarantined_at", env.clock))


def clean_batch(env: Environment, raw_df: DataFrame) -> dict[str, int]:
    """Route each Bronze row to Silver or Quarantine and return the row counts."""
    # Caching cost grows with the number of values, so keep the raw text only for rejects.
    reject = when(~is_valid(), struct(*RAW_PING_FIELDS, "_reason")).alias("reject")
    with cached(
        validate_pings(raw_df, added_rules(env)).select(
            "ping.*", *LINEAGE_FIELDS, reject
        )
    ) as validated:
        counts = validated.select(
            count("*").alias("read"), count("reject").alias("rejected")
        ).first()
        rejects = validated.filter(isnotnull("reject")).select(
            "reject.*", *LINEAGE_FIELDS
        )
        return counts.asDict() | {
            "inserted": insert_pings(
                env, validated.filter(isnull("reject")).drop("reject")
            ),
            "quarantined": insert_rejects(env, rejects),
        }


def start_silver(
    env: Environment,
    source: DataFrame | None = None,
    every: str | None = None,
    cap: BatchCap | None = None,
) -> StreamingQuery:
    """Start the Silver stream. `source` defaults to the environment's Bronze table."""
    checkpoint = env.progress_of("silver", env.bronze)
    stream = (env.bronze.stream(checkpoint) if source is None else source).select(
        *RAW_PING_FIELDS, *LINEAGE_FIELDS
    )
    return start_stream(
        stream,
        lambda raw_df, _: clean_batch(env, raw_df),
        checkpoint,
        every,
        "append",
        env.listeners,
        cap,
    )


def run_silver(
    env: Environment, source: DataFrame | None = None, cap: BatchCap | None = None
) -> None:
    """Clean all new Bronze rows, then stop."""
    start_silver(env, source, cap=cap).awaitTermination()
