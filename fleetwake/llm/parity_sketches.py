"""Shingle sets and parity sketches: the executor-side kernels of the Jaccard join.

Each shingle is XORed into one bucket of a sketch. Shingles shared by two sets cancel out, so the
Hamming distance between their sketches (the number of differing buckets) is a lower bound on the
size of their symmetric difference. 64-bit buckets, called segments, are selective enough to use as
join keys. 1-bit buckets make the distance cheap to compute.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetwake.llm import arrays

# Size bands are identified by their limit: the maximum symmetric difference with a larger match.
BAND_LIMITS = np.array(
    [*accumulate(range(56), lambda limit, _: max(limit + 1, limit * 3 // 2))]
)
BITS_PER_SHINGLE = 6


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the row offsets."""
    data, offsets = arrays.flat_bytes(pc.ascii_lower(texts))
    words, offsets = arrays.hash_fields(data, offsets, arrays.is_blank(data))
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes = np.zeros_like(words)
    hashes[: max(0, len(words) - width + 1)] = arrays.rolling_reduce(
        arrays.hash_pair, words, width
    )
    for short_width in range(1, width):
        starts = offsets[:-1][n_words == short_width]
        short_texts = words[starts + np.arange(short_width)[:, None]]
        hashes[starts] = arrays.rolling_reduce(
            arrays.hash_pair, short_texts, short_width
        )[0]
    shingles = arrays.sort_within_rows(
        hashes[arrays.concat_ranges(offsets[:-1], counts)], counts
    )
    distinct = np.flatnonzero(
        arrays.group_start_mask(arrays.parent_indices(counts), shingles)
    )
    return shingles[distinct], np.searchsorted(
        distinct, arrays.lengths_to_offsets(counts)
    )


def build_banded_sketches(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> pa.Array:
    """Return each set's `limit` and segment `keys` for every size band that could hold a match.

    Two similar sets are joined in the smaller set's band, where they differ in at most `limit`
    segments. Sketches have 25% more segments than the `limit + 1` required by the pigeonhole
    principle, so the join can skip the most frequent keys, such as those of empty segments.
    """
    sizes, (numer, denom) = np.diff(offsets), threshold.as_integer_ratio()

    def band_index(size: np.ndarray) -> np.ndarray:
        return np.searchsorted(BAND_LIMITS, size * (denom - numer) // numer)

    min_band = band_index(-(-sizes * numer // denom))
    n_bands = np.where(sizes > 0, band_index(sizes) - min_band + 1, 0)
    limit = BAND_LIMITS[arrays.concat_ranges(min_band, n_bands)]
    widths = limit + 1 + -(-limit // 4)
    segments = _compute_parities(
        *arrays.gather(shingles, offsets, arrays.parent_indices(n_bands)), widths
    )
    segment_ids = arrays.concat_ranges(limit << 32, widths).astype(np.uint64)
    keys = arrays.hash_pair(segment_ids, segments).view(np.int64)
    sketches = [
        limit.astype(np.int32),
        arrays.to_list_array(keys, arrays.lengths_to_offsets(widths)),
    ]
    banded = pa.StructArray.from_arrays(sketches, ["limit", "keys"])
    return arrays.to_list_array(banded, arrays.lengths_to_offsets(n_bands))


def build_bit_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one fixed-width row of 64-bit words per set, in which each shingle toggles one bit."""
    n_sets = len(offsets) - 1
    n_words = BITS_PER_SHINGLE * len(shingles) // n_sets // 64 + 1
    bit_positions = _bit_positions(shingles, offsets, np.full(n_sets, 64 * n_words))
    words = np.zeros(n_sets * n_words, np.uint64)
    word_starts = np.flatnonzero(arrays.group_start_mask(bit_positions >> 6))
    bit_masks = np.uint64(1) << (bit_positions & 63).astype(np.uint64)
    words[bit_positions[word_starts] >> 6] = np.bitwise_xor.reduceat(
        bit_masks, word_starts
    )
    return words.reshape(n_sets, n_words)


def find_spanning_links(
    shingles: np.ndarray,
    offsets: np.ndarray,
    side: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield verified row pairs that form a spanning forest of the similarity graph.

    Rows are compared across the two values of `side`, or all-pairs if it has only one value. Rows
    with the same value in `labels` are treated as already connected.
    """
    sizes, (numer, denom) = np.diff(offsets), threshold.as_integer_ratio()
    sets = np.split(shingles, offsets[1:-1])
    sketches = build_bit_sketches(shingles, offsets)
    component = labels.copy()
    small_side, large_side = sorted(
        (np.flatnonzero(side), np.flatnonzero(~side)), key=len
    )
    for row in small_side if len(small_side) else large_side:
        others = large_side if len(small_side) else large_side[:row]
        others = others[component[others] != component[row]]
        max_diff = (sizes[row] + sizes[others]) * (denom - numer) // (denom + numer)
        slack = max_diff - np.bitwise_count(sketches[others] ^ sketches[row]).sum(
            1, np.int32
        )
        candidates = others[slack >= 0][np.argsort(-slack[slack >= 0])]
        while len(candidates):
            other, candidates = candidates[0], candidates[1:]
            probed = sets[row].take(sets[row].searchsorted(sets[other]), mode="clip")
            overlap = np.count_nonzero(probed == sets[other])
            if overlap * denom >= numer * (sizes[row] + sizes[other] - overlap):
                yield row, other
                component[component == component[other]] = component[row]
                candidates = candidates[component[candidates] != component[row]]


def compute_link_counts(
    shingles: np.ndarray,
    offsets: np.ndarray,
    side: np.ndarray | None,
    copy_counts: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Sum `copy_counts` over each row's matches on the other `side`, or all if `side` is None.

    Pairs are verified on their deltas from the majority set, which are small for near-duplicates.
    """
    sizes, (numer, denom) = np.diff(offsets), threshold.as_integer_ratio()
    sketches = build_bit_sketches(shingles, offsets)
    counts = np.zeros(len(sizes), np.int64)
    values, frequencies = np.unique(shingles, return_counts=True)
    majority = values[2 * frequencies > len(sizes)]
    deltas = [
        np.setxor1d(row_set, majority, True)
        for row_set in np.split(shingles, offsets[1:-1])
    ]
    delta_sizes = np.array([*map(len, deltas)])
    flat_deltas = np.concatenate(deltas), arrays.lengths_to_offsets(delta_sizes)
    for row in range(len(sizes)) if side is None else np.flatnonzero(side):
        others = np.arange(row) if side is None else np.flatnonzero(~side)
        max_diff = (sizes[row] + sizes[others]) * (denom - numer) // (denom + numer)
        is_candidate = (
            np.bitwise_count(sketches[others] ^ sketches[row]).sum(1, np.int32)
            <= max_diff
        )
        candidates = others[is_candidate]
        other_deltas, delta_offsets = arrays.gather(*flat_deltas, candidates)
        overlap = np.diff(
            arrays.lengths_to_offsets(np.isin(other_deltas, deltas[row]))[delta_offsets]
        )
        matches = candidates[
            delta_sizes[row] + delta_sizes[candidates] - 2 * overlap
            <= max_diff[is_candidate]
        ]
        counts[row] += copy_counts[matches].sum()
        counts[matches] += copy_counts[row]
    return counts


def _bit_positions(
    shingles: np.ndarray, offsets: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Map each shingle to its bucket index in the concatenated sketches, preserving sort order."""
    sizes = np.diff(offsets)
    local_index = (shingles >> 32) * np.repeat(widths.astype(np.uint64), sizes) >> 32
    return np.repeat(arrays.lengths_to_offsets(widths)[:-1], sizes) + local_index.view(
        np.int64
    )


def _compute_parities(
    shingles: np.ndarray, offsets: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    bucket_sizes = np.bincount(
        _bit_positions(shingles, offsets, widths), minlength=widths.sum()
    )
    bucket_offsets = arrays.lengths_to_offsets(bucket_sizes)
    prefix_xor = np.append(np.uint64(0), np.bitwise_xor.accumulate(shingles))[
        bucket_offsets
    ]
    return prefix_xor[1:] ^ prefix_xor[:-1]
