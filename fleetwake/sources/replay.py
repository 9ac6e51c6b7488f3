"""Replay archived data one delivery at a time to backfill or test a stream.

Spark stages all deliveries in a single pass. Each is then published with a rename, so a running
stream never sees a partially written file.
"""

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fleetwake.functions.text import decode_path
from fleetwake.session import get_shuffle_partitions
from fleetwake.sources.files import Location
from fleetwake.sources.streams import stream_parquet

# Matches the path suffix of a replayed file. The escaped original name is stored in the directory
# name, where it cannot cause Spark to treat the file as hidden or compressed.
_REPLAYED_FILE_PATTERN = r"/replayed/[0-9a-f]{32}/name=([^/]*)\.file/[^/]+\z"


class Replay:
    """A replay source that publishes rows to `stream`, one `delivery` value per iteration."""

    def __init__(self, rows: DataFrame, delivery: Column):
        spark = rows.sparkSession
        scratch_dir = Location.scratch(spark)
        self._waiting = scratch_dir / "waiting"
        self._inbox = scratch_dir / "inbox"
        rows.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
            str(self._waiting)
        )
        self._inbox.make_folder()
        self.stream = stream_parquet(spark, str(self._inbox), rows.schema)

    def __len__(self) -> int:
        """Return the number of pending deliveries."""
        return len(list(self._waiting.glob("delivery=*")))

    def __iter__(self) -> Iterator[str]:
        for delivery_dir in self._waiting.glob("delivery=*"):
            delivery = delivery_dir.name.removeprefix("delivery=")
            self.deliver(delivery)
            yield delivery

    def deliver(self, delivery: str) -> None:
        """Publish one delivery to the stream, if it has pending rows."""
        dir_name = f"delivery={delivery}"
        if (self._waiting / dir_name).exists():
            (self._waiting / dir_name).move_to(self._inbox / dir_name)

    def run(self, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
        """Run a query to completion after each delivery, or once if there are no deliveries."""
        for _ in self if len(self) else [None]:
            start_query(self.stream).awaitTermination()


def replay_in_halves(rows: DataFrame, order: str = "_ingested_at") -> Replay:
    """Split `rows` into two deliveries at the midpoint of the `order` range. Ties stay together."""
    order_value = col(order).cast("double")
    midpoint = rows.select(F.min(order_value) / 2 + F.max(order_value) / 2).scalar()
    return Replay(rows, when(order_value > midpoint, 2).otherwise(1))


def on_latest_day(rows: DataFrame, timestamp_col: str) -> Column:
    """Return a predicate for whether `timestamp_col` falls on the latest UTC date in `rows`."""
    return to_date(timestamp_col) == rows.select(to_date(F.max(timestamp_col))).scalar()


def land_files(lines_df: DataFrame, landing_dir: Location) -> None:
    """Write archived lines as one file per `source_file`, then publish them with one rename."""
    spark = lines_df.sparkSession
    staging_dir = Location.scratch(spark) / "files"
    (
        lines_df.withColumn("name", concat("source_file", lit(".file")))
        .repartition(get_shuffle_partitions(spark), "name")
        .sortWithinPartitions("name", "line_no")
        .select("name", "line_text")
        .write.partitionBy("name")
        .options(maxRecordsPerFile=0, compression="none")
        .text(str(staging_dir))
    )
    (landing_dir / "replayed").make_folder()
    staging_dir.move_to(landing_dir / f"replayed/{uuid.uuid4().hex}")


def restore_archived_file_name(path: Column) -> Column:
    """Return `path`, restoring the original file name (a tie-breaker) if the file was replayed."""
    # Avoid `split`: this runs for every input line, and it would recompile its regex each time.
    replay_dir = regexp_replace(path, _REPLAYED_FILE_PATTERN, "/replayed/")
    decoded_name = decode_path(regexp_extract(path, _REPLAYED_FILE_PATTERN, 1))
    undecoded_path = regexp_replace(path, _REPLAYED_FILE_PATTERN, "/replayed/$1")
    return when(path.contains("%"), concat(replay_dir, decoded_name)).otherwise(
        undecoded_path
    )


def extract_archived_file_name() -> Column:
    """Extract the original `source_file` from `_source_file` for rows replayed by `land_files`."""
    return regexp_extract("_source_file", "(?s)/landing/replayed/(.*)", 1).alias(
        "source_file"
    )
