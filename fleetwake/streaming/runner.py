"""Run batch logic on each micro-batch of a stream using `foreachBatch`."""

import hashlib
import json
import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring_index
from pyspark.sql.streaming import StreamingQuery

from fleetwake.sources.files import Location
from fleetwake.sources.streams import BatchCap
from fleetwake.streaming.caps import iter_capped_steps, select_file_refs

log = logging.getLogger(__name__)


class Batch(NamedTuple):
    """A micro-batch identifier that is stable across retries.

    Batch numbers reset when the checkpoint is lost, so the identifier also includes a digest of
    the batch's offset log entry, which contains its planning timestamp. `watermark_ms` is the
    watermark established by earlier batches, or 0 if there is none.
    """

    digest: str
    number: int
    watermark_ms: int

    @classmethod
    def recorded_in(cls, checkpoint: Location, batch_id: int) -> "Batch":
        log_entry = (checkpoint / f"offsets/{batch_id}").read_text()
        watermark_ms = json.loads(log_entry.splitlines()[1])["batchWatermarkMs"]
        return cls(
            hashlib.sha256(log_entry.encode()).hexdigest()[:16], batch_id, watermark_ms
        )

    @property
    def name(self) -> str:
        return f"{self.digest}-{self.number}"

    @staticmethod
    def number_in(name_col: Column | str) -> Column:
        """Extract the batch number from a column of batch names."""
        return substring_index(name_col, "-", -1).try_cast("bigint")


class BatchReport(NamedTuple):
    """Metrics for one micro-batch, or for one `step` of it when the batch size is capped.

    `counts`, such as `read` and `inserted`, are collected during processing without extra table
    scans. `rows` is the batch input and is valid only during the listener callback.
    """

    stream: str
    number: int
    step: int
    seconds: float
    counts: dict[str, int]
    rows: DataFrame


def start_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, Batch], dict[str, int] | None],
    checkpoint: Location,
    every: str | None = None,
    output_mode: str = "append",
    listeners: Sequence[Callable[[BatchReport], None]] = (),
    cap: BatchCap | None = None,
) -> StreamingQuery:
    """Call `handler` on each micro-batch and notify `listeners`, resuming from `checkpoint`.

    By default the query processes all available data and stops. Set `every` to a trigger interval,
    such as "10 seconds", to keep it running. Processing is at-least-once, so `handler` must be
    idempotent. `cap` requires a stream of Parquet files with lineage columns; see `caps`.
    """
    name = checkpoint.name.partition("-")[0]
    schema = stream.schema

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch.recorded_in(checkpoint, batch_id)
        step_checkpoint = checkpoint / f"steps/{batch.name}"
        for step, step_df in (
            iter_capped_steps(batch_df, schema, cap, step_checkpoint)
            if cap
            else [(0, batch_df)]
        ):
            start_time = time.monotonic()
            counts = handler(step_df, batch) or {}
            elapsed = time.monotonic() - start_time
            log.info(
                "%s: batch %d.%d took %.1f s: %s", name, batch_id, step, elapsed, counts
            )
            for listener in listeners:
                listener(BatchReport(name, batch_id, step, elapsed, counts, step_df))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        (select_file_refs(stream) if cap else stream)
        .writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=str(checkpoint))
    )


def has_started(checkpoint: Location) -> bool:
    """Return whether the checkpoint's offset log contains any batch."""
    return any(checkpoint.glob("offsets/[0-9]*"))


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Keep a query running for a `with` block, then process the remaining data and stop it."""
    try:
        yield query
        query.processAllAvailable()
    finally:
        query.stop()
