"""Vectorised segmentation of a batch of words, using a suffix array of their concatenation.

Binary search maps each vocabulary piece to a range of suffixes. These occurrences form the edges of
a lattice, which are sorted by position and relaxed from left to right across all words at once.

In a unigram model, an edge's weight is its piece's score. BPE scores only define merge priority and
are not additive. Instead, a path is the BPE encoding if and only if every adjacent pair of pieces
is unchanged when re-encoded in isolation (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). A BPE edge therefore has zero weight after a compatible piece and is
disallowed after any other.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fleetwake.llm import arrays
from fleetwake.llm.piece_model import PieceModel

# Number of slots (a prime) in the cache of piece-pair compatibility results.
VERDICT_SLOTS = 1_048_573


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first `depth` bytes, with zero padding."""
    padded = np.append(data, np.zeros(8, np.uint8))
    keys = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    order, prefix_len = np.argsort(keys), 8
    while prefix_len < depth:
        rank = np.zeros(len(data) + prefix_len, np.int64)
        rank[order] = np.cumsum(np.diff(keys[order], prepend=keys.dtype.type(0)) > 0)
        keys = rank[:-prefix_len] << 32 | rank[prefix_len:]
        order = np.argsort(keys)
        prefix_len = 2 * prefix_len
    return order


class Segmenter:
    """Encodes words as SentencePiece token ids."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._lengths = np.array([len(surface) for surface in model.surfaces])
        self._width = width = self._lengths[model.matchable].max() + 1
        # 0xFF never occurs in UTF-8, so all suffixes starting with a piece lie within these bounds.
        pieces = [model.surfaces[piece] for piece in model.matchable]
        self._bounds = np.array(
            pieces + [piece + b"\xff" for piece in pieces], f"S{width}"
        )
        self._verdicts = np.full(VERDICT_SLOTS, -1)

    def __call__(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.flat_bytes(words)
        start, piece = self._edges(data)
        word_index = arrays.parent_indices(np.diff(offsets))[start]
        end = start + self._lengths[piece]
        within_word = end <= offsets[word_index + 1]
        start = start[within_word]
        end = end[within_word]
        piece = piece[within_word]
        # Every path visits positions that no edge spans, so even unspaced text has short chunks.
        is_boundary = _uncovered_mask(start + 1, end, len(data) + 1)
        boundaries = np.flatnonzero(is_boundary)
        depth = start - np.repeat(boundaries[:-1], np.diff(boundaries))[start]
        edge_order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max())), stable=True
        )
        step_offsets = np.unique(arrays.lengths_to_offsets(np.bincount(depth)))
        last_piece = self._relax(
            start[edge_order], piece[edge_order], step_offsets, len(data)
        )
        ends = self._trace_back(last_piece, is_boundary)
        return arrays.to_list_array(
            last_piece[ends[1:]].astype(np.int32), ends.searchsorted(offsets)
        )

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every piece match, with byte fallback for uncovered bytes."""
        suffixes = suffix_array(data, self._width - 1)
        low, high = np.split(self._places_of_bounds(data, suffixes), 2)
        start = suffixes[arrays.concat_ranges(low, high - low)]
        piece = np.repeat(self._model.matchable, high - low)
        uncovered = np.flatnonzero(
            _uncovered_mask(start, start + self._lengths[piece], len(data))
        )
        return np.append(start, uncovered), np.append(
            piece, self._model.byte_ids[data[uncovered]]
        )

    def _places_of_bounds(self, data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Count the suffixes that sort before each bound, using a vectorised binary search."""
        padded = np.append(data, np.zeros(self._width, np.uint8))
        prefixes = sliding_window_view(padded, self._width).view(self._bounds.dtype)[
            :, 0
        ]
        ranks = np.zeros(len(self._bounds), np.int64)
        for bit in reversed(range(len(data).bit_length())):
            probe = np.minimum(ranks + (1 << bit), len(data))
            ranks = np.where(prefixes[suffixes[probe - 1]] < self._bounds, probe, ranks)
        return ranks

    def _relax(
        self,
        start: np.ndarray,
        piece: np.ndarray,
        step_offsets: np.ndarray,
        n_bytes: int,
    ) -> np.ndarray:
        """Return the last piece on the best path to each position, stepping chunks in lockstep."""
        best_score = np.full(n_bytes + 1, -np.inf)
        last_piece = np.zeros(n_bytes + 1, np.int64)
        end = start + self._lengths[piece]
        weight = (
            np.zeros(len(piece)) if self._model.merges else self._model.scores[piece]
        )
        for step in (slice(*bounds) for bounds in pairwise(step_offsets.tolist())):
            source = start[step]
            target = end[step]
            ids = piece[step]
            score = weight[step]
            if step.start:
                score = score + best_score[source]
                if self._model.merges:
                    score[~self._may_follow(last_piece[source], ids)] = -np.inf
            better = np.flatnonzero(score > best_score[target])
            best_score[target[better]], last_piece[target[better]] = (
                score[better],
                ids[better],
            )
        return last_piece

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * len(self._lengths) + right
        entries = self._verdicts[pair_keys % VERDICT_SLOTS]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            missing_keys, inverse = np.unique(
                pair_keys[cache_misses], return_inverse=True
            )
            compatible = self._model.merges.stay_apart(
                *np.divmod(missing_keys, len(self._lengths))
            )
            new_entries = missing_keys << 1 | compatible
            self._verdicts[missing_keys % VERDICT_SLOTS] = new_entries
            entries[cache_misses] = new_entries[inverse]
        return entries & 1 == 1

    def _trace_back(
        self, last_piece: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return all positions on the best path by backtracking from the end of each chunk."""
        on_path = is_boundary.copy()
        positions = np.flatnonzero(is_boundary)[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[last_piece[positions]]
            positions = positions[~on_path[positions]]
        return np.flatnonzero(on_path)


def _uncovered_mask(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the indices below `size` that fall outside every `[start, end)` range."""
    coverage_delta = np.bincount(start, minlength=size + 1) - np.bincount(
        end, minlength=size + 1
    )
    return np.cumsum(coverage_delta)[:size] == 0
