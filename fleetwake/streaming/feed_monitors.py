"""Feed-level monitors: reject rate, ingestion lag, and deduplication with bounded state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date, when, window
from pyspark.sql.types import DateType

from fleetwake.functions.times import is_late_arrival
from fleetwake.operators.dedupe import dedupe_within_watermark, drop_late_rows
from fleetwake.operators.ordered import aggregate_runs, with_neighbours
from fleetwake.operators.validation import validate_pings, is_valid, valid_pings
from fleetwake.schemas import (
    BIGINT,
    BRONZE,
    PING_FIELDS,
    PING_KEY,
    TIMESTAMP,
    TableSpec,
)
from fleetwake.session import cached
from fleetwake.sources.environment import Environment
from fleetwake.streaming.monitor import Monitor
from fleetwake.streaming.runner import Batch


class RejectRate(Monitor):
    """Track the Bronze reject rate in one-hour sliding windows of ingestion time and flag spikes.

    State is only two counts per 15-minute slide, so no watermark is needed and late rows are kept.
    """

    follows = BRONZE
    spec = TableSpec(
        "reject_rate",
        {"window_start": TIMESTAMP, "row_count": BIGINT, "rejected_rows": BIGINT},
        "The counts of each sliding hour, once for every batch that raised them.",
    )
    output_mode = "update"

    def __init__(self, env: Environment, alert_percent: int = 15):
        super().__init__(env)
        self.alert_percent = alert_percent

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            validate_pings(stream_df)
            .groupBy(window("_ingested_at", "1 hour", "15 minutes"))
            .agg(
                count("*").alias("row_count"),
                count_if(~is_valid()).alias("rejected_rows"),
            )
            .withColumn("window_start", col("window.start"))
        )

    def read(self) -> DataFrame:
        row_count = F.max("row_count")
        rejected_count = F.max("rejected_rows")
        return (
            self.table.read()
            .groupBy("window_start")
            .agg(
                row_count.alias("row_count"),
                rejected_count.alias("rejected_rows"),
                (rejected_count / row_count).alias("reject_share"),
                (rejected_count * 100 > row_count * self.alert_percent).alias("alert"),
            )
        )


class LagIncidents(Monitor):
    """Group consecutive ingestion runs with too many late-arriving Silver pings into incidents.

    State is two counts per run. Incidents are recomputed from it, so they are never duplicated.
    """

    spec = TableSpec(
        "lag_incidents",
        {
            "first_run": TIMESTAMP,
            "last_run": TIMESTAMP,
            "runs": BIGINT,
            "pings": BIGINT,
            "late_pings": BIGINT,
            "cleared_at": TIMESTAMP,
        },
        "Stretches of slow ingest runs; cleared_at is null while one lasts.",
    )
    output_mode = "complete"

    def __init__(self, env: Environment, slow_percent: int = 20):
        super().__init__(env)
        self.slow_percent = slow_percent

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.groupBy(col("_ingested_at").alias("run"))
            .agg(
                count("*").alias("pings"),
                count_if(is_late_arrival()).alias("late_pings"),
            )
            .withColumn(
                "slow", col("late_pings") * 100 > col("pings") * self.slow_percent
            )
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df) as runs_df:
            neighbours_df = with_neighbours(
                runs_df, [], "run", ["run", "slow"], previous=-1, next=1
            )
            incidents_df = aggregate_runs(
                neighbours_df.filter("slow"),
                [],
                "run",
                starts=~col("previous.slow").eqNullSafe(True),
                first_run=(F.min, "run"),
                last_run=(F.max, "run"),
                runs=(F.sum, lit(1)),
                pings=(F.sum, "pings"),
                late_pings=(F.sum, "late_pings"),
                cleared_at=(F.max, when(~col("next.slow"), col("next.run"))),
            )
            self.table.replace(incidents_df)


class BoundedDedupe(Monitor):
    """Deduplicate valid Bronze pings into an append-only table, using a watermark to bound state.

    Unlike Silver, it never reads its own output, and it drops pings more than `delay` behind the
    maximum event time of earlier batches. Pings dated after their ingestion time are excluded, so
    clock skew cannot advance the watermark. `reports.lag.count_watermark_drops` reports how many
    pings a given delay would drop.
    """

    follows = BRONZE
    spec = TableSpec(
        "recent_pings",
        {**PING_FIELDS, "batch_date": DateType()},
        "Pings that came in time, once each, with the day on which they were ingested.",
        required=tuple(PING_FIELDS),
    )
    output_mode = "update"

    def __init__(self, env: Environment, delay: str = "10 minutes"):
        super().__init__(env)
        self.delay = delay

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = (
            valid_pings(validate_pings(stream_df))
            .filter(col("event_ts") <= col("_ingested_at"))
            .select(*PING_FIELDS, to_date("_ingested_at").alias("batch_date"))
        )
        return dedupe_within_watermark(valid_df, PING_KEY, "event_ts", self.delay)

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        super().update(drop_late_rows(batch_df, "event_ts", batch.watermark_ms), batch)
