"""Exact window calculations that mitigate skew by splitting hot keys into slices.

A measure is an (aggregate function, input column) pair. The function must be `F.sum`, `F.min` or
`F.max`, each of which can merge its own partial aggregates.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    greatest,
    lead,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from fleetwake.operators.slices import OVERLAP_COLUMN, SLICE_COLUMN, Slices

Measure = tuple[Callable[[Column | str], Column], Column | str]

_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)
_COMBINE = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    fields: Sequence[str],
    **offsets: int,
) -> DataFrame:
    """Add a lag/lead struct of `fields` for each offset, such as `previous=-1, next=1`.

    The fields are null if no row exists at the offset. `order` must be unique within a key. This
    needs one shuffle, and the result keeps its slice column and partitioning for `aggregate_runs`.
    """
    slices = Slices(rows, keys, order, reach=max(map(abs, offsets.values())))
    slice_window = slices.window()
    neighbours = {
        name: struct(
            *(lead(field, offset).over(slice_window).alias(field) for field in fields)
        )
        for name, offset in offsets.items()
    }
    sliced_df = slices.assign_overlapping(rows).withColumns(neighbours)
    return sliced_df.filter(~col(OVERLAP_COLUMN)).drop(OVERLAP_COLUMN)


def aggregate_runs(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: str,
    starts: Column,
    **measures: Measure,
) -> DataFrame:
    """Aggregate each run of consecutive rows into one row of `keys` and measures.

    A new run begins at each row where `starts` is true. `sliced_df` comes from `with_neighbours`,
    and may since have been filtered or given additional keys. Runs are partially aggregated within
    each slice. Only a slice's first and last partial runs can cross a slice boundary, so only
    those are merged across slices.
    """
    run_id = col("_run")
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN)
    running_window = slice_window.orderBy(order).rowsBetween(*_THROUGH_CURRENT_ROW)
    partial_runs = (
        sliced_df.withColumn(
            "_run", F.max(when(starts, col(order))).over(running_window)
        )
        .groupBy(*keys, SLICE_COLUMN, "_run")
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()))
    )
    interior_slice_id = when(
        run_id < F.max(run_id).over(slice_window), col(SLICE_COLUMN)
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(
        SLICE_COLUMN, run_id.asc_nulls_first()
    )
    return (
        partial_runs.withColumn("_lane", interior_slice_id)
        .withColumn(
            "_run", F.max(run_id).over(merge_window.rowsBetween(*_THROUGH_CURRENT_ROW))
        )
        .groupBy(*keys, "_lane", "_run")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()))
        .drop("_lane", "_run")
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    then_by: Sequence[str] = (),
    **measures: Measure,
) -> DataFrame:
    """Add each measure as a running aggregate of the key's preceding rows; null if there are none.

    Each row combines the running aggregate within its slice with the totals of preceding slices.
    """
    slices = Slices(rows, keys, order)
    preceding_rows = slices.window(*then_by).rowsBetween(*_BEFORE_CURRENT_ROW)
    partial_df = slices.assign(rows).withColumns(
        {
            name: agg_fn(value).over(preceding_rows)
            for name, (agg_fn, value) in measures.items()
        }
    )
    if not slices.any_cut:
        return partial_df.drop(SLICE_COLUMN)

    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(*_BEFORE_CURRENT_ROW)
    )
    prefix_aggs = [
        agg_fn(agg_fn(value)).over(preceding_slices).alias(f"_carried_{name}")
        for name, (agg_fn, value) in measures.items()
    ]
    prefix_df = (
        slices.assign(rows, cut_keys_only=True)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*prefix_aggs)
    )
    combined_cols = [
        _COMBINE[agg_fn](col(name), col(f"_carried_{name}")).alias(name)
        for name, (agg_fn, _) in measures.items()
    ]
    joined_df = partial_df.join(broadcast(prefix_df), [*keys, SLICE_COLUMN], "left")
    return joined_df.select(*rows.columns, *combined_cols)


def with_row_number(rows: DataFrame, order: str, output_col: str) -> DataFrame:
    """Add a global 1-based row number by a unique `order`, avoiding a single-partition window."""
    counted_df = with_preceding_aggregates(
        rows, [], order, **{output_col: (F.sum, lit(1))}
    )
    return counted_df.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per key: rank ceil(percent * n / 100) of n ascending values.

    For a hot key, only the slices that contain one of those ranks are shuffled and sorted.
    """
    values_df = rows.select(*keys, value_col)
    slices = Slices(values_df, keys, value_col)
    counts_df = _find_percentile_slices(values_df, slices, percents.values())
    counts_df = counts_df.groupBy(*counts_df.columns).count()
    rank = zeroifnull("_offset") + F.sum("count").over(slices.window())
    total = coalesce(
        "_total", F.sum("count").over(Window.partitionBy(*keys, SLICE_COLUMN))
    )
    percentile_aggs = [
        F.min(
            when(_reaches_percentile(col("_position"), percent), col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    ]
    return (
        counts_df.withColumns({"_position": rank, "_total": total})
        .groupBy(*keys)
        .agg(*percentile_aggs)
    )


def _find_percentile_slices(
    values_df: DataFrame, slices: Slices, percents: Iterable[int]
) -> DataFrame:
    """Keep the rows of slices that contain a requested percentile.

    Adds the slice's `_offset` and the key's `_total` row count, both null for unsplit keys.
    """
    sliced_df = slices.assign(values_df)
    keys = slices.keys
    if not slices.any_cut:
        return sliced_df.withColumns(
            dict.fromkeys(["_total", "_offset"], lit(None).cast("bigint"))
        )

    key_window = Window.partitionBy(*keys)
    size = col("count")
    offset = col("_offset")
    has_percentile = [
        _reaches_percentile(offset + size, percent)
        & ((offset == 0) | ~_reaches_percentile(offset, percent))
        for percent in percents
    ]
    slice_stats = (
        slices.assign(values_df, cut_keys_only=True)
        .groupBy(*keys, SLICE_COLUMN)
        .count()
        .withColumn("_total", F.sum(size).over(key_window))
        .withColumn(
            "_offset", F.sum(size).over(key_window.orderBy(SLICE_COLUMN)) - size
        )
        .select(
            *keys,
            SLICE_COLUMN,
            "_total",
            "_offset",
            array_max(array(*has_percentile)).alias("_wanted"),
        )
    )
    joined_df = sliced_df.join(broadcast(slice_stats), [*keys, SLICE_COLUMN], "left")
    return joined_df.filter(coalesce("_wanted", lit(True))).drop("_wanted")


def _reaches_percentile(rank: Column, percent: int) -> Column:
    return rank * 100 >= col("_total") * percent
