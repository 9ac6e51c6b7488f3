"""NumPy and Arrow helpers for the work inside tasks.

Texts and lists are held flat: all values end to end, and `offsets` with one more entry than there
are rows, so that row `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Odd multipliers with well-mixed bits: the golden ratio, and one from SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings or binaries that hold no null, without copying the bytes."""
    _, offset_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a list column. A null list counts as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`."""
    buffers = [
        None,
        *map(pa.py_buffer, (offsets.astype(np.int32), np.ascontiguousarray(data))),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Columns without nulls, as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches, one by one."""
    for batch in batches:
        yield from batch.to_pylist()


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each value of rows of these lengths, its row."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of every range `[start, start + length)`, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather(
    values: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The values and offsets of the chosen rows."""
    lengths = offsets[rows + 1] - offsets[rows]
    return values[concat_ranges(offsets[rows], lengths)], lengths_to_offsets(lengths)


def sort_within_rows(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The values with each row in ascending order."""
    values = values.copy()
    for start, end in pairwise(lengths_to_offsets(lengths).tolist()):
        values[start:end].sort()
    return values


def group_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before in any key."""
    differs = np.ones(len(keys[0]), bool)
    differs[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return differs


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Successive stretches of rows that weigh less than `limit` without their last row."""
    starts = np.flatnonzero(group_start_mask(lengths_to_offsets(weights)[:-1] // limit))
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(weights)]))


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about `limit` bytes in a text column."""
    for batch in batches:
        lengths = np.diff(flat_bytes(batch[column])[1])
        yield from (batch[part] for part in chunk_by_weight(lengths, limit))


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Batches sorted by `keys`, cut anew so that no group of equal keys is spread over two."""
    held = []
    for batch in batches:
        batch = pa.concat_batches([*held, batch])
        last_group = np.flatnonzero(group_start_mask(*columns_to_numpy(batch, *keys)))[
            -1
        ]
        if last_group:
            yield batch[:last_group]
        held = [batch[last_group:]]
    yield from held


def rolling_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """One value for each `width` values in a row, from ever wider, overlapping parts."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of unsigned 64-bit numbers."""
    mixed = first * GOLDEN_RATIO_64
    mixed += second
    mixed ^= mixed >> np.uint64(29)
    mixed *= HASH_MIX_MULTIPLIER
    return mixed


def is_blank(data: np.ndarray) -> np.ndarray:
    """The bytes that end a word: a space, or one from tab to carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_fields(
    data: np.ndarray, offsets: np.ndarray, is_separator: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each non-empty field between separators, and each text's offsets in them."""
    opens = np.append(True, is_separator)
    closes = np.append(is_separator, True)
    opens[offsets] = closes[offsets] = True
    starts = np.flatnonzero(opens[:-1] & ~is_separator)
    ends = np.flatnonzero(closes[1:] & ~is_separator) + 1
    fields = to_binary_array(
        data[~is_separator], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    distinct = fields.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[fields.indices.to_numpy()], np.searchsorted(starts, offsets)
