"""Time-based holdout split: evaluate on one day, and train only on data known before that day."""

from pyspark.sql import Column, DataFrame

from fleetwake.functions.times import DAY, floor_timestamp
from fleetwake.operators.tracks import latest_ingest_time


def holdout_start(pings: DataFrame) -> Column:
    """Return midnight at the start of the latest ingest day."""
    return floor_timestamp(latest_ingest_time(pings), DAY)


def split_at(
    cutoff: Column, prediction_ts: Column | str, label_ts: Column
) -> list[Column]:
    """Flag examples as `training` (label known before `cutoff`) or `held_out` (predicted that day)."""
    return [
        (label_ts < cutoff).alias("training"),
        (floor_timestamp(prediction_ts, DAY) == cutoff).alias("held_out"),
    ]
