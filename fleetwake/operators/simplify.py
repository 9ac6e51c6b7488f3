"""Douglas-Peucker thinning of tracks."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    to_date,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from fleetwake.operators.joins import broadcast_if_small, union_by_name
from fleetwake.operators.slices import SLICE_ROWS_CONF_KEY
from fleetwake.schemas import PING_FIELDS
from fleetwake.session import materialize

# Tasks receive the functions below as code, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PIECE_PINGS = 500_000
# A piece of a track is known by the time, in microseconds, of the ping at which it was split off.
PIECE_KEYS = ["truck_id", "day", "split_at"]
UNSPLIT_SENTINEL = -(2**63) + 1


def simplify_daily_tracks(
    pings: DataFrame, tolerance_degrees: float = 0.001
) -> DataFrame:
    """The pings needed to draw each truck's day to within a tolerance, on the plane of degrees.

    For a day too long for one task, the first levels of the recursion are aggregations. They split
    at the very pings at which a task would, so the result does not depend on the size of a piece.
    """

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _rebatch_by_piece(batches):
            first = np.flatnonzero(pieces["starts_piece"])
            last = np.append(first[1:], len(pieces)) - 1
            x = pieces["longitude"].to_numpy()
            y = pieces["latitude"].to_numpy()
            keep = douglas_peucker(x, y, first, last, tolerance_degrees)
            yield from pieces.filter(keep).to_batches()

    days = pings.select(*PING_FIELDS, to_date("event_ts").alias("day"))
    in_piece = Window.partitionBy(*PIECE_KEYS).orderBy("event_ts")
    pieces = (
        _split_oversized_pieces(
            days.withColumn("split_at", lit(UNSPLIT_SENTINEL)), tolerance_degrees
        )
        .withColumn("starts_piece", row_number().over(in_piece) == 1)
        .sortWithinPartitions(*PIECE_KEYS, "event_ts")
        .drop("day")
    )
    # The ping at a split ends one piece and starts the next.
    is_own = unix_micros("event_ts") != col("split_at")
    return pieces.mapInArrow(thin, pieces.schema).filter(is_own).select(*PING_FIELDS)


def _split_oversized_pieces(pieces: DataFrame, tolerance: float) -> DataFrame:
    """Split each oversized piece at its farthest ping, or keep just its ends if none is far."""
    limit = max(
        2,
        int(pieces.sparkSession.conf.get(SLICE_ROWS_CONF_KEY, None) or MAX_PIECE_PINGS),
    )
    time = unix_micros("event_ts")
    fix = struct("event_ts", "latitude", "longitude")
    distance = _distance_from_chord(col("first"), col("last"))
    farthest = F.max(struct(distance.alias("distance"), (-time).alias("earliness")))
    split = when(farthest["distance"] > tolerance, -farthest["earliness"]).alias(
        "split"
    )
    is_end = (fix == col("first")) | (fix == col("last"))
    homes = array(
        when(coalesce(time <= col("split"), is_end), col("split_at")),
        when(time >= col("split"), col("split")),
    )
    fitting = []
    while True:
        chords = pieces.groupBy(*PIECE_KEYS).agg(
            count("*").alias("pings"),
            F.min(fix).alias("first"),
            F.max(fix).alias("last"),
        )
        oversized = materialize(chords.filter(col("pings") > limit))
        if oversized.isEmpty():
            return union_by_name([*fitting, pieces])
        oversized = broadcast_if_small(oversized)
        fitting.append(pieces.join(oversized, PIECE_KEYS, "left_anti"))
        measured = pieces.join(oversized, PIECE_KEYS)
        pieces = materialize(
            measured.join(measured.groupBy(*PIECE_KEYS).agg(split), PIECE_KEYS)
            .withColumn("split_at", explode(array_compact(homes)))
            .select(*pieces.columns)
        )


def _distance_from_chord(first: Column, last: Column) -> Column:
    """`_distance_to_segment` for the row's position, step for step, so that both round alike."""
    along_x, along_y = (last[name] - first[name] for name in ("longitude", "latitude"))
    offset_x, offset_y = (col(name) - first[name] for name in ("longitude", "latitude"))
    projection = offset_x * along_x + offset_y * along_y
    share = zeroifnull(try_divide(projection, along_x * along_x + along_y * along_y))
    share = least(greatest(share, lit(0.0)), lit(1.0))
    off_x = offset_x - share * along_x
    off_y = offset_y - share * along_y
    return sqrt(off_x * off_x + off_y * off_y)


def _rebatch_by_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no piece of a track is split between two."""
    unfinished: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch["starts_piece"])
        if len(starts) and (unfinished or starts[-1]):
            yield pa.Table.from_batches([*unfinished, batch[: starts[-1]]])
            unfinished = [batch[starts[-1] :]]
        else:
            unfinished.append(batch)
    if unfinished:
        yield pa.Table.from_batches(unfinished)


def douglas_peucker(
    x: np.ndarray, y: np.ndarray, first: np.ndarray, last: np.ndarray, tolerance: float
) -> np.ndarray:
    """Which points to keep of the lines that run from each index in `first` to its `last`.

    All lines are split together, one level of the recursion per pass. Ties go to the earliest.
    """
    keep = np.zeros(len(x), dtype=bool)
    keep[first] = keep[last] = True
    while (has_inner := last - first > 1).any():
        first, last = first[has_inner], last[has_inner]
        sizes = last - first - 1
        starts = np.cumsum(sizes) - sizes
        line = np.repeat(np.arange(len(first)), sizes)
        inner = np.arange(len(line)) - starts[line] + first[line] + 1
        distance = _distance_to_segment(x, y, inner, first[line], last[line])
        worst = np.maximum.reduceat(distance, starts)
        farthest = np.minimum.reduceat(
            np.where(distance == worst[line], inner, len(x)), starts
        )
        split = worst > tolerance
        keep[farthest[split]] = True
        first = np.concatenate([first[split], farthest[split]])
        last = np.concatenate([farthest[split], last[split]])
    return keep


def _distance_to_segment(
    x: np.ndarray, y: np.ndarray, points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    along_x = x[end] - x[start]
    along_y = y[end] - y[start]
    offset_x = x[points] - x[start]
    offset_y = y[points] - y[start]
    squared_length = along_x**2 + along_y**2
    share = (offset_x * along_x + offset_y * along_y) / np.where(
        squared_length, squared_length, 1
    )
    share = np.clip(share, 0, 1)
    return np.sqrt(
        (offset_x - share * along_x) ** 2 + (offset_y - share * along_y) ** 2
    )
