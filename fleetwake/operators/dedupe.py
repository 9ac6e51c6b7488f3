"""Deduplication by key.

Deduplication is implemented with aggregations, so duplicates are combined map-side before the
shuffle and a heavily duplicated key does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    first,
    greatest,
    lit,
    max_by,
    struct,
    timestamp_millis,
    unix_micros,
)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ascending `order_cols`. Null keys are grouped together."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    first_row = F.min(struct(*order_cols, *other_cols)).alias("_best")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_best.*").select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the maximum `order_col` per key, breaking ties arbitrarily.

    Aggregating each column separately, rather than as a struct, lets Spark use hash aggregation
    instead of sort aggregation when the columns are fixed-width.
    """
    agg_exprs = [
        max_by(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def dedupe_within_watermark(
    stream_df: DataFrame, keys: Sequence[str], time_col: str, delay: str
) -> DataFrame:
    """Deduplicate a stream, keeping a key's state until it is `delay` behind the latest event time.

    `time_col` must be one of the keys, the stream must run in update mode, and each batch must then
    go through `drop_late_rows`. `dropDuplicates` would emit the same rows, but shuffles every
    duplicate of a key to a single task.
    """
    value_cols = [name for name in stream_df.columns if name not in keys]
    # The initial watermark is the epoch, so without this clamp even the first batch would drop
    # rows from a clock reset to 1970.
    clamped_time = greatest(time_col, timestamp_millis(lit(1)))
    return (
        stream_df.withColumns({"_time": clamped_time, "_batch": current_timestamp()})
        .withWatermark("_time", delay)
        .groupBy(*keys, "_time")
        .agg(
            *(first(name).alias(name) for name in value_cols),
            (F.min("_batch") == F.max("_batch")).alias("_first_batch"),
        )
        .filter("_first_batch")
        .select(*stream_df.columns)
    )


def drop_late_rows(batch_df: DataFrame, time_col: str, watermark_ms: int) -> DataFrame:
    """Drop rows at or before the batch's watermark. A value of 0 means no watermark is set yet.

    Spark filters late rows by the previous batch's watermark, which lags for back-to-back batches.
    """
    return (
        batch_df.filter(unix_micros(time_col) > 1000 * watermark_ms)
        if watermark_ms
        else batch_df
    )
