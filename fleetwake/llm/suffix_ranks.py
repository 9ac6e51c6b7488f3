"""Executor-side steps of prefix doubling, operating on run-length encoded ranks.

The rank of a position at depth `d` is the smallest position that starts with the same `d` bytes.
Within a duplicate passage, consecutive positions have consecutive ranks, so a run
`(position, rank, length)` encodes `length` (position, rank) pairs. Unique positions are omitted.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetwake.llm.arrays import (
    GOLDEN_RATIO_64,
    group_start_mask,
    hash_pair,
    rolling_reduce,
    parent_indices,
    concat_ranges,
)

# Runs of rank pairs are split at multiples of this size to limit how many distinct runs overlap.
RANK_BLOCK = 256
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Runs(NamedTuple):
    """Runs of consecutive `value`s, each covering `[start, start + length)` within its `row`."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    value: np.ndarray


def minimizer_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> Runs:
    """Group each text's windows into runs by minimizer, using its hash as a constant `value`.

    A window's minimizer is its k-gram with the smallest hash, where k is a third of the window
    length. Identical windows have the same minimizer at the same offset, so all windows within a
    run are distinct.
    """
    kgram_size = max(1, window // 3)
    hashes = rolling_reduce(
        hash_pair, (data + np.uint64(1)) * GOLDEN_RATIO_64, kgram_size
    )
    indexed_hashes = (hashes & ~LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = rolling_reduce(np.minimum, indexed_hashes, window - kgram_size + 1)
    start = np.union1d(
        np.flatnonzero(group_start_mask(minimizers)), offsets[offsets < len(minimizers)]
    )
    row = np.searchsorted(offsets, start, "right") - 1
    length = (
        np.minimum(np.append(start, len(data))[1:], offsets[row + 1] - window + 1)
        - start
    )
    row, start, length = (column[length > 0] for column in (row, start, length))
    return Runs(
        row,
        start - offsets[row],
        length,
        hashes[minimizers[start] & LOW_32_BITS_MASK].view(np.int64),
    )


def merge_adjacent_runs(runs: Runs, slope: int = 1) -> tuple[Runs, np.ndarray]:
    """Merge sorted, contiguous runs. Return the merged runs and the input run count of each."""
    is_group_start = group_start_mask(runs.row, runs.value - slope * runs.start)
    is_group_start[1:] |= runs.start[1:] != (runs.start + runs.length)[:-1]
    indices = np.flatnonzero(is_group_start)
    merged = Runs(
        runs.row[indices],
        runs.start[indices],
        np.add.reduceat(runs.length, indices),
        runs.value[indices],
    )
    return merged, np.diff(indices, append=len(is_group_start))


def union_of_ranges(
    start: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ranges that overlap or are adjacent, returning the new starts and lengths."""
    max_end = np.maximum.accumulate(start + length)
    has_gap = start[1:] > max_end[:-1]
    merged_start = start[np.append(True, has_gap)]
    return merged_start, max_end[np.append(has_gap, True)] - merged_start


def split_runs_by_block(
    start: np.ndarray, length: np.ndarray, block_size: int
) -> tuple[np.ndarray, ...]:
    """Split ranges at multiples of `block_size` into parts of (source index, start, length)."""
    n_parts = (start + length - 1) // block_size - start // block_size + 1
    source = parent_indices(n_parts)
    block_start = concat_ranges(start // block_size, n_parts) * block_size
    part_start = np.maximum(block_start, start[source])
    return (
        source,
        part_start,
        np.minimum(block_start + block_size, (start + length)[source]) - part_start,
    )


def rank_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    depth: int,
    bucket: np.ndarray,
    min_positions: np.ndarray,
    counts: np.ndarray,
) -> Runs:
    """Compute initial ranks from distinct text pieces sorted by minimizer `bucket`.

    `counts` and `min_positions` hold each piece's occurrence count and first position. Windows are
    compared byte by byte.
    """
    n_windows = np.diff(offsets) - depth + 1
    is_bucket_start = group_start_mask(bucket)
    is_singleton = is_bucket_start & np.append(is_bucket_start[1:], True)
    n_cells = np.where(is_singleton, 1, n_windows)
    row = parent_indices(n_cells)
    start = concat_ranges(0, n_cells)
    windows = sliding_window_view(data, depth)[offsets[row] + start]
    class_ids = np.unique(
        windows.view(f"V{depth * data.itemsize}").ravel(), return_inverse=True
    )[1]
    return _rank_duplicate_cells(
        Runs(row, start, np.where(is_singleton, n_windows, 1)[row], class_ids),
        min_positions,
        counts,
    )


def pair_ranks(runs: Runs, offset: int) -> tuple[np.ndarray, ...]:
    """Pair each position's rank with the rank `offset` positions later.

    `runs` must be sorted by position. Returns runs of pairs as (position, length, first rank,
    second rank minus first rank). A position is dropped if either half is unique, since its longer
    prefix must then be unique too.
    """
    _, position, length, rank = merge_adjacent_runs(runs)[0]
    end, shift = position + length, rank - position
    first_overlap = np.searchsorted(end, position + offset, "right")
    n_overlaps = np.searchsorted(position, end + offset) - first_overlap
    left = parent_indices(n_overlaps)
    right = concat_ranges(first_overlap, n_overlaps)
    start = np.maximum(position[left], position[right] - offset)
    length = np.minimum(end[left], end[right] - offset) - start
    pair_index, first_rank, length = split_runs_by_block(
        start + shift[left], length, RANK_BLOCK
    )
    left, right = left[pair_index], right[pair_index]
    return (
        first_rank - shift[left],
        length,
        first_rank,
        offset + shift[right] - shift[left],
    )


def rank_pairs(
    gap: np.ndarray,
    rank: np.ndarray,
    length: np.ndarray,
    min_positions: np.ndarray,
    counts: np.ndarray,
) -> Runs:
    """Compute the next ranks from distinct runs of pairs sorted by `gap` and first `rank`.

    Two runs contain identical pairs where they have the same gap and their first ranks overlap.
    """
    start = (
        np.cumsum(group_start_mask(gap, rank // RANK_BLOCK)) * RANK_BLOCK
        + rank % RANK_BLOCK
    )
    bounds = np.union1d(start, start + length)
    first_cell = np.searchsorted(bounds, start)
    n_cells = np.searchsorted(bounds, start + length) - first_cell
    row = parent_indices(n_cells)
    cell = concat_ranges(first_cell, n_cells)
    return _rank_duplicate_cells(
        Runs(row, bounds[cell] - start[row], np.diff(bounds)[cell], cell),
        min_positions,
        counts,
    )


def _rank_duplicate_cells(
    cells: Runs, min_positions: np.ndarray, counts: np.ndarray
) -> Runs:
    """Rank duplicate cells and drop unique ones. A cell's `value` is its equivalence class id."""
    is_duplicate = np.bincount(cells.value, counts[cells.row]) > 1
    rank = np.full(len(is_duplicate), np.iinfo(np.int64).max)
    np.minimum.at(rank, cells.value, min_positions[cells.row] + cells.start)
    row, start, length, class_ids = (
        column[is_duplicate[cells.value]] for column in cells
    )
    return merge_adjacent_runs(Runs(row, start, length, rank[class_ids]))[0]
