"""Word-level tokenization cache that avoids re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetwake.llm import arrays

MAX_CACHE_BYTES = 24 << 20


class WordCache:
    """Caching wrapper for an encoder that tokenizes each word independently of its context.

    `word_starts` flags the byte positions where a text can be split. `encode_words` maps an array
    of binary words to an array of lists of 32-bit token IDs. Words are cached up to
    `MAX_CACHE_BYTES` with no eviction: common words appear early, and the rest are encoded on demand.
    """

    def __init__(
        self,
        word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.Array],
    ):
        self._word_starts = word_starts
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and the offsets that delimit each text."""
        data, offsets = arrays.flat_bytes(texts)
        is_boundary = np.append(self._word_starts(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = arrays.flatten_lists(
            self._lookup(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _lookup(self, words: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = [self._encode_words(misses)] if len(misses) else []
        ids = pa.concat_arrays([self._ids, *new_ids])
        if ids.nbytes + self._words.nbytes + misses.nbytes <= MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)
