"""A BM25 inverted index that uses block-max WAND to find all entries that reach a score threshold.

Blocks are ranges of entry ids, shared by all terms. Summing a query's block maxima prunes most
blocks up front (Dimopoulos, Nepomnyachiy and Suel, 2013). In the remaining blocks, WAND cursors
skip to the first entry whose upper bound reaches the threshold (Ding and Suel, 2011). All queries
in a batch advance in lockstep, so the work stays vectorized in NumPy.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from fleetwake.llm.arrays import (
    group_start_mask,
    lengths_to_offsets,
    parent_indices,
    chunk_by_weight,
    concat_ranges,
)

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 8
MAX_CURSORS = 1 << 19
# Fixed-point scale of an entry's self-score. Integer weights keep sums and bounds exact.
FULL_SCORE = 1 << 20

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class CollectionStats(NamedTuple):
    """The entry count, total entry length, and document frequency of each term (`holders`)."""

    n_entries: int
    length: int
    holders: np.ndarray


class Bm25Index:
    """An index over entries, each a non-empty array of term ids below `n_terms`.

    Scores are normalized by the entry's self-score (its score when queried with its own terms), so
    one threshold works for both long and short entries. If the entries are part of a larger
    collection, pass its `stats` to get the same scores as an index of the full collection.
    """

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        n_terms: int,
        stats: CollectionStats | None = None,
    ):
        self._n_entries = n = len(entries)
        self._n_blocks = -(-n // BLOCK_ENTRIES)
        lengths = np.array([len(entry) for entry in entries])
        occurrences = np.concatenate(entries).astype(np.int64) * n + parent_indices(
            lengths
        )
        self._postings, term_freq = np.unique(occurrences, return_counts=True)
        term, entry = np.divmod(self._postings, n)
        n_total, total_length, doc_freq = stats or CollectionStats(
            n, lengths.sum(), np.bincount(term)
        )
        idf = np.log1p((n_total - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        length_norm = K1 * (1 - B + B * lengths[entry] / (total_length / n_total))
        weight = idf * term_freq * (K1 + 1) / (term_freq + length_norm)
        self._weight = np.ceil(FULL_SCORE * weight / np.bincount(entry, weight)[entry])
        self._entry, self._frequency = entry, term_freq

        # A section is the part of a term's posting list that falls in one block.
        section_starts = np.flatnonzero(group_start_mask(term, entry // BLOCK_ENTRIES))
        self._section_offsets = np.append(section_starts, len(entry))
        self._section_block = entry[section_starts] // BLOCK_ENTRIES
        self._section_max = np.maximum.reduceat(self._weight, section_starts)
        self._n_sections = np.bincount(term[section_starts], minlength=n_terms)
        self._first_section = lengths_to_offsets(self._n_sections)

    def least_shares(self, n_matches: np.ndarray) -> np.ndarray:
        """Return each entry's score lower bound for a query matching `n_matches` of its tokens."""
        entry = np.repeat(self._entry, self._frequency)
        weight = np.repeat(self._weight // self._frequency, self._frequency)
        lengths = np.bincount(entry)
        lowest_idx = np.lexsort((weight, entry))[
            concat_ranges(0, lengths) < np.repeat(n_matches, lengths)
        ]
        return (
            np.bincount(entry[lowest_idx], weight[lowest_idx], self._n_entries)
            / FULL_SCORE
        )

    def search(
        self, query: np.ndarray, term: np.ndarray, min_score: float | np.ndarray
    ) -> Hits:
        """Return the query, entry and normalized score of every hit scoring at least `min_score`.

        The `(query, term)` pairs must be distinct and sorted by query. `min_score` is a scalar or
        an array with one threshold per entry.
        """
        entry_thresholds = np.broadcast_to(
            np.maximum(min_score * FULL_SCORE, 1), self._n_entries
        )
        block_thresholds = np.minimum.reduceat(
            entry_thresholds, np.arange(0, self._n_entries, BLOCK_ENTRIES)
        )
        query_starts = np.flatnonzero(group_start_mask(query))
        query_offsets = np.append(query_starts, len(query))
        cost = np.add.reduceat(self._n_sections[term], query_starts) + self._n_blocks
        hits = [(query[:0], query[:0], np.zeros(0))]
        for chunk in chunk_by_weight(cost, MAX_CURSORS):
            offsets = query_offsets[chunk.start : chunk.stop + 1]
            cursors = self._live_sections(
                parent_indices(np.diff(offsets)),
                term[offsets[0] : offsets[-1]],
                block_thresholds,
            )
            for lane, entry, score in self._wand(
                *cursors, entry_thresholds, block_thresholds
            ):
                normalized_score = np.minimum(score / FULL_SCORE, 1)
                hits.append(
                    (query[offsets[lane // self._n_blocks]], entry, normalized_score)
                )
        return tuple(map(np.concatenate, zip(*hits, strict=True)))

    def _live_sections(
        self, query: np.ndarray, term: np.ndarray, block_thresholds: np.ndarray
    ) -> tuple:
        """Return the lanes and sections that remain after block-max pruning.

        A lane is a (query, block) pair. It is kept if its section maxima sum to at least the
        block's threshold.
        """
        counts = self._n_sections[term]
        section = concat_ranges(self._first_section[term], counts)
        lane = np.repeat(query * self._n_blocks, counts) + self._section_block[section]
        upper_bounds = np.bincount(lane, self._section_max[section])
        candidates = np.flatnonzero(
            upper_bounds[lane] >= block_thresholds[self._section_block[section]]
        )
        return lane[candidates], section[candidates]

    def _wand(
        self,
        lane: np.ndarray,
        section: np.ndarray,
        entry_thresholds: np.ndarray,
        block_thresholds: np.ndarray,
    ) -> Iterator[Hits]:
        cursor = self._section_offsets[section]
        while len(lane):
            order = np.argsort(
                lane * BLOCK_ENTRIES + self._entry[cursor] % BLOCK_ENTRIES
            )
            lane, section, cursor = lane[order], section[order], cursor[order]
            lane_starts = np.flatnonzero(group_start_mask(lane))
            group = parent_indices(np.diff(lane_starts, append=len(lane)))
            entry = self._entry[cursor]

            # The pivot is the first cursor where a lane's summed upper bounds reach the threshold.
            bounds = np.append(0, np.cumsum(self._section_max[section]))
            threshold = block_thresholds[lane[lane_starts] % self._n_blocks]
            pivot = np.searchsorted(bounds, bounds[lane_starts] + threshold) - 1
            has_pivot = (pivot < np.append(lane_starts[1:], len(lane)))[group]
            unique_lanes = lane[lane_starts]
            pivot_entry = entry[np.minimum(pivot, len(lane) - 1)]
            lane, section, cursor, group, entry = (
                x[has_pivot] for x in (lane, section, cursor, group, entry)
            )

            lagging = np.flatnonzero(entry < pivot_entry[group])
            seek_keys = (
                self._postings[cursor[lagging]]
                - entry[lagging]
                + pivot_entry[group[lagging]]
            )
            cursor[lagging] = np.searchsorted(self._postings, seek_keys)
            end = self._section_offsets[section + 1]
            on_pivot = self._entry.take(cursor, mode="clip") == pivot_entry[group]
            matched = np.flatnonzero((cursor < end) & on_pivot)
            score = np.bincount(
                group[matched], self._weight[cursor[matched]], len(lane_starts)
            )
            is_hit = score >= entry_thresholds[pivot_entry]
            yield unique_lanes[is_hit], pivot_entry[is_hit], score[is_hit]
            cursor[matched] += 1
            lane, section, cursor = (
                lane[cursor < end],
                section[cursor < end],
                cursor[cursor < end],
            )
