"""Language-agnostic text features for the quality ranker."""

import string

import numpy as np
import pyarrow as pa

from fleetwake.llm import arrays

# Byte classes whose relative frequency in a text is used as a feature.
BYTE_KINDS = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "shout": b"!?",
    "pause": b".,;:",
    "markup": b"{}[]()=_/\\~^@+`",
    "line_feed": b"\n",
    "non_ascii": bytes(range(0xC0, 0x100)),
}


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: byte class ratios, repetition ratios and length stats."""
    data, offsets = arrays.flat_bytes(texts)
    is_whitespace = arrays.is_blank(data)
    word_hashes, word_offsets = arrays.hash_fields(data, offsets, is_whitespace)
    line_hashes, line_offsets = arrays.hash_fields(data, offsets, data == 0x0A)
    n_bytes, n_words, n_lines = map(np.diff, (offsets, word_offsets, line_offsets))
    n_trigrams = np.maximum(n_words - 2, 0)
    trigram_hashes = arrays.rolling_reduce(arrays.hash_pair, word_hashes, 3)
    bytes_by_text = np.split(data, offsets[1:-1])
    byte_counts = np.array(
        [np.bincount(text_bytes, minlength=256) for text_bytes in bytes_by_text]
    )
    ratios = [
        *(
            _safe_ratio(byte_counts[:, list(byte_class)].sum(axis=1), n_bytes)
            for byte_class in BYTE_KINDS.values()
        ),
        *_repetition_ratios(
            trigram_hashes[arrays.concat_ranges(word_offsets[:-1], n_trigrams)],
            n_trigrams,
        ),
        *_repetition_ratios(word_hashes, n_words),
        *_repetition_ratios(line_hashes, n_lines),
    ]
    length_stats = [
        n_words,
        _safe_ratio(n_bytes, n_words),
        _safe_ratio(n_words, n_lines),
    ]
    return np.column_stack([*np.sqrt(ratios), *np.log1p(length_stats)]).astype(
        np.float32
    )


def _repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-text fractions of items repeating any earlier item and the most common one."""
    text_index = arrays.parent_indices(counts)
    group_starts = np.flatnonzero(
        arrays.group_start_mask(text_index, arrays.sort_within_rows(hashes, counts))
    )
    n_repeats = np.diff(group_starts, append=len(text_index)) - 1
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, text_index[group_starts], n_repeats)
    return _safe_ratio(
        np.bincount(text_index[group_starts], n_repeats, len(counts)), counts
    ), _safe_ratio(max_repeats, counts)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
