"""Wrapper around `tokenizers` that caches word encodings when doing so cannot change token ids."""

import json
import os
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetwake.llm import arrays
from fleetwake.llm.word_cache import WordCache

# Batch size for uncached words, since each tokenizer call costs as much as encoding one word.
WORDS_PER_CALL = 64


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> WordCache:
    """Build an encoder from a tokenizer JSON string, shared across tasks in a Python worker."""
    # Default to single-threaded tokenization, since Spark already assigns one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    if not _is_plain_byte_level(json.loads(definition)):
        return WordCache(
            lambda data: np.zeros(len(data), bool), partial(_encode_texts, tokenizer)
        )

    # A byte-level vocabulary represents each byte as one character, except in added tokens.
    vocabulary = tokenizer.get_vocab()
    n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        n_bytes[token_id] = len(token.content.encode())
    return WordCache(_word_boundary_mask, partial(_encode_words, tokenizer, n_bytes))


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether each word is encoded independently, into tokens covering exactly its bytes."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not definition.get("normalizer")
        and "merges" in model
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark spaces and line feeds that follow visible ASCII or a Latin, Greek or Cyrillic letter."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xD3)
    is_boundary = (data == 0x20) | (data == 0x0A)
    is_boundary[1:] &= is_visible[:-1]
    return is_boundary


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    def encode_text(text: pa.Scalar) -> list[int]:
        return tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)[
            0
        ].ids

    return pa.array(
        map(encode_text, texts.cast(pa.string())), pa.list_(pa.int32()), size=len(texts)
    )


def _encode_words(
    tokenizer: Tokenizer, n_bytes: np.ndarray, words: pa.Array
) -> pa.Array:
    """Encode words in concatenated chunks, then split the ids by word using token byte lengths.

    Words are concatenated only at boundaries where the tokenizer would split the text anyway.
    """
    data, offsets = arrays.flat_bytes(words)
    is_chunk_start = ~_word_boundary_mask(data)[offsets[:-1]]
    is_chunk_start[::WORDS_PER_CALL] = True
    chunks = arrays.to_binary_array(data, offsets[np.append(is_chunk_start, True)])
    ids = _encode_texts(tokenizer, chunks).flatten().to_numpy()
    return arrays.to_list_array(
        ids, np.searchsorted(arrays.lengths_to_offsets(n_bytes[ids]), offsets)
    )
