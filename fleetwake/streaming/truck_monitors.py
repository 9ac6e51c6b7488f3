"""Stateful per-truck monitors on the Silver stream.

State is kept in tables rather than Spark's state store. A stateful operator would send all pings
for a hot truck to one task and, because late pings must not be dropped, could never evict state.
Each batch writes its output before its state, so on retry the output is either already committed
or can be recomputed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lead,
    lit,
    rank,
    struct,
    to_date,
    when,
)

from fleetwake.functions.geo import in_main_yard
from fleetwake.functions.times import HOUR, MINUTE, floor_timestamp, add_seconds
from fleetwake.operators.dedupe import latest_per_key
from fleetwake.operators.joins import join_dimension, union_by_name
from fleetwake.operators.ordered import with_preceding_aggregates
from fleetwake.schemas import (
    BIGINT,
    BOOLEAN,
    PING_FIELDS,
    STRING,
    TIMESTAMP,
    Partitioning,
    TableSpec,
)
from fleetwake.session import cached
from fleetwake.sources.environment import Environment
from fleetwake.streaming.monitor import Monitor
from fleetwake.streaming.runner import Batch


class RegionActivity(Monitor):
    """Count pings, active trucks and trucks in the main yard per 15-minute window and region.

    Each batch appends its increment to each count. To find the trucks that are new to a window, it
    reads only the state partitions for the dates in the batch.
    """

    spec = TableSpec(
        "region_activity",
        {
            "window_start": TIMESTAMP,
            "region": STRING,
            "pings": BIGINT,
            "trucks": BIGINT,
            "yard_trucks": BIGINT,
        },
        "What each batch added to the counts of a quarter hour and region.",
    )
    state_spec = TableSpec(
        "region_activity_state",
        {"window_start": TIMESTAMP, "truck_id": STRING, "in_yard": BOOLEAN},
        "The trucks already counted in each quarter hour.",
        partitioning=Partitioning.by_day("window_start"),
    )

    def __init__(self, env: Environment):
        super().__init__(env)
        self.trucks = env.trucks

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_start = floor_timestamp("event_ts", 15 * MINUTE).alias("window_start")
        return stream.select(window_start, "truck_id", in_main_yard().alias("in_yard"))

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        keys = ["window_start", "truck_id"]
        in_yard = col("in_yard")
        counted_in_yard = col("counted_in_yard")
        by_truck = batch_df.groupBy(*keys).agg(
            count("*").alias("pings"), F.max(in_yard).alias("in_yard")
        )
        with cached(by_truck) as active_trucks:
            state_df = self.state.read_matching(active_trucks)
            counted = state_df.groupBy(*keys).agg(
                F.max(in_yard).alias("counted_in_yard")
            )
            regions = self.trucks.read().select("truck_id", "region")
            increments = (
                join_dimension(
                    active_trucks.join(counted, keys, "left"), regions, "truck_id"
                )
                .groupBy("window_start", "region")
                .agg(
                    F.sum("pings").alias("pings"),
                    count_if(counted_in_yard.isNull()).alias("trucks"),
                    count_if(in_yard & ~counted_in_yard.eqNullSafe(True)).alias(
                        "yard_trucks"
                    ),
                )
            )
            self.table.append_once(increments, batch.name)
            self.state.append(active_trucks)

    def read(self) -> DataFrame:
        totals = [
            F.sum(name).alias(name) for name in ("pings", "trucks", "yard_trucks")
        ]
        return self.table.read().groupBy("window_start", "region").agg(*totals)


class YardEvents(Monitor):
    """Emit an event each time a truck enters or exits the main yard. Events are never retracted.

    As in Gold, a ping is ignored unless it is newer than all the truck's pings from earlier runs.
    """

    spec = TableSpec(
        "yard_events",
        {**PING_FIELDS, "event": STRING, "previous_ts": TIMESTAMP},
        "Entries into the main yard and exits from it.",
    )
    state_spec = TableSpec(
        "yard_events_state",
        {"truck_id": STRING, "event_ts": TIMESTAMP, "inside": BOOLEAN},
        "The newest ping of each truck, and whether it was in the main yard.",
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *PING_FIELDS, "_ingested_at", in_main_yard().alias("inside")
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        # State rows have a null ingestion time, so they sort first and act as the earliest run.
        with cached(union_by_name([batch_df, self.state.read()])) as pings:
            arrivals = pings.withColumn("arrival", struct("_ingested_at", "event_ts"))
            latest_agg = (F.max, struct("event_ts", "inside"))
            inside = col("inside")
            previous = col("previous")
            events = (
                with_preceding_aggregates(
                    arrivals, ["truck_id"], "arrival", previous=latest_agg
                )
                .filter(
                    (col("event_ts") > previous["event_ts"])
                    & (inside != previous["inside"])
                )
                .select(
                    *PING_FIELDS,
                    when(inside, "enter").otherwise("exit").alias("event"),
                    previous["event_ts"].alias("previous_ts"),
                )
            )
            self.table.append_once(events, batch.name)
            statuses = pings.select(*self.state_spec.columns)
            self.state.replace(latest_per_key(statuses, ["truck_id"], "event_ts"))


class SilenceAlerts(Monitor):
    """Open an alert when a truck sends no pings for `hours`, and close it when pings resume.

    The current time is the maximum ingestion time seen, so an alert can fire before the truck
    resumes. Pings from before a truck's last-seen time, such as recovered rejects, have no effect.
    """

    spec = TableSpec(
        "silence_alerts",
        {
            "truck_id": STRING,
            "last_heard": TIMESTAMP,
            "due_at": TIMESTAMP,
            "resumed_at": TIMESTAMP,
        },
        "Each silence when it fell due, and again when it ended.",
    )
    state_spec = TableSpec(
        "silence_alerts_state",
        {"truck_id": STRING, "end_ts": TIMESTAMP},
        "When each truck was last heard.",
    )

    def __init__(self, env: Environment, hours: int = 2):
        super().__init__(env)
        self.seconds = hours * HOUR

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("truck_id", "_ingested_at")

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        state_df = self.state.read()
        new_intervals = (
            _aggregate_to_intervals(
                batch_df, ["truck_id"], "_ingested_at", self.seconds
            )
            .join(
                state_df.withColumnRenamed("end_ts", "known_until"), "truck_id", "left"
            )
            .filter(isnull("known_until") | (col("end_ts") > col("known_until")))
            .drop("known_until")
        )
        with cached(union_by_name([new_intervals, state_df])) as intervals:
            previous_max_ts = state_df.select(F.max("end_ts")).scalar()
            max_ts = intervals.select(F.max("end_ts")).scalar()
            window = Window.partitionBy("truck_id").orderBy("start_ts")
            gaps = intervals.select(
                "truck_id",
                col("end_ts").alias("last_heard"),
                add_seconds("end_ts", self.seconds).alias("due_at"),
                lead("start_ts").over(window).alias("resumed_at"),
            )
            due_at = col("due_at")
            resumed_at = col("resumed_at")
            newly_overdue = (due_at < max_ts) & ~(due_at < previous_max_ts).eqNullSafe(
                True
            )
            self.table.append_once(
                gaps.filter(coalesce(due_at < resumed_at, newly_overdue)), batch.name
            )
            self.state.replace(
                intervals.groupBy("truck_id").agg(F.max("end_ts").alias("end_ts"))
            )

    def read(self) -> DataFrame:
        alerts = self.table.read().groupBy("truck_id", "last_heard", "due_at")
        return alerts.agg(F.max("resumed_at").alias("resumed_at"))


class ReportingSessions(Monitor):
    """Sessionize each truck's pings, starting a new session after a gap over `gap_minutes`.

    A late ping may merge two sessions. Stored sessions are split at midnight. Each batch appends a
    new revision for every affected truck and day, and reads no other days. `read` selects the
    latest revisions and merges sessions across days.
    """

    spec = TableSpec(
        "reporting_sessions",
        {
            "truck_id": STRING,
            "start_ts": TIMESTAMP,
            "end_ts": TIMESTAMP,
            "pings": BIGINT,
            "revision": BIGINT,
        },
        "The sessions within each truck's day, once for every batch that touched it.",
        partitioning=Partitioning.by_day("start_ts"),
    )

    def __init__(self, env: Environment, gap_minutes: int = 30):
        super().__init__(env)
        self.seconds = gap_minutes * MINUTE

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("truck_id", "event_ts", to_date("event_ts").alias("day"))

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        keys = ["truck_id", "day"]
        with cached(
            _aggregate_to_intervals(batch_df, keys, "event_ts", self.seconds)
        ) as intervals:
            existing = self.table.read_matching(intervals, whole_partitions=True)
            prior_revisions = existing.filter(col("revision") < batch.number)
            affected = self._newest_revisions(prior_revisions).join(
                intervals, keys, "left_semi"
            )
            sessions = _merge_intervals(
                union_by_name([affected, intervals]), keys, self.seconds
            )
            self.table.append(sessions.withColumn("revision", lit(batch.number)))

    def read(self) -> DataFrame:
        return _merge_intervals(
            self._newest_revisions(self.table.read()), ["truck_id"], self.seconds
        )

    def compact(self) -> None:
        """Rewrite the table without superseded revisions. The stream must be stopped."""
        self.table.replace(self._newest_revisions(self.table.read()))

    @staticmethod
    def _newest_revisions(sessions: DataFrame) -> DataFrame:
        """Return the latest revision per truck and day, dropping duplicates from batch retries."""
        window = Window.partitionBy("truck_id", "day").orderBy(desc("revision"))
        return (
            sessions.withColumn("day", to_date("start_ts"))
            .withColumn("age", rank().over(window))
            .filter(col("age") == 1)
            .drop("age")
            .distinct()
        )


def _aggregate_to_intervals(
    df: DataFrame, keys: Sequence[str], time_col: str, bucket_seconds: int
) -> DataFrame:
    """Aggregate rows into one interval per key and time bucket.

    A bucket cannot contain a gap longer than `bucket_seconds`, so no such gap is lost. The row
    count per key is then bounded by the time range, regardless of ping frequency.
    """
    return (
        df.groupBy(*keys, floor_timestamp(time_col, bucket_seconds).alias("stretch"))
        .agg(
            F.min(time_col).alias("start_ts"),
            F.max(time_col).alias("end_ts"),
            count("*").alias("pings"),
        )
        .drop("stretch")
    )


def _merge_intervals(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    prior_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_gap", col("start_ts") > add_seconds(prior_max_end, gap_seconds)
        )
        .withColumn("session", count_if("after_gap").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("pings").alias("pings"),
        )
        .drop("session")
    )
