"""Shuffle-free SentencePiece encoding and decoding of DataFrames.

Token ids match those of the `sentencepiece` library without depending on it: `piece_model` parses
the model file and `piece_lattice` performs the segmentation.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col

from fleetwake.llm import arrays
from fleetwake.llm.columns import select_id_and_text
from fleetwake.llm.piece_lattice import Segmenter
from fleetwake.llm.piece_model import SPACE_MARK, PieceModel
from fleetwake.llm.word_cache import WordCache
from fleetwake.llm.workspace import Batches, ship_package_to_executors, map_batches

# Segmentation chunk size. The lattice uses a few hundred bytes of memory per indexed byte.
INDEXED_BYTES = 384 << 10


def encode_pieces(
    docs_df: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Tokenize documents into `doc_id`, `ids` and `n_tokens`. Null or empty texts produce no ids.

    If `verify` is set, the ids are also decoded and `round_trips` reports whether the result equals
    the input. It does unless the text contains U+2581, which SentencePiece treats as a space.
    """
    ship_package_to_executors(docs_df.sparkSession)
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(PieceCodec(model))

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids = broadcast_codec.value.encode(batch["text"])
            n_tokens = ids.value_lengths().cast(pa.int64())
            columns = {"doc_id": batch["doc_id"], "ids": ids, "n_tokens": n_tokens}
            if verify:
                columns["round_trips"] = pc.equal(
                    broadcast_codec.value.decode(ids), batch["text"]
                )
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, ids array<int>, n_tokens long" + ", round_trips boolean" * verify
    )
    return map_batches(select_id_and_text(docs_df), encode_batches, schema)


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`.

    Null arrays, null ids and control ids produce no text, and invalid UTF-8 decodes to U+FFFD. An
    id outside the model's vocabulary raises an error.
    """
    ship_package_to_executors(encoded_df.sparkSession)
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(PieceCodec(model))

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = broadcast_codec.value.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids = array_compact(col("ids").cast("array<int>")).alias("ids")
    ids_df = encoded_df.select(col("doc_id").cast("long"), ids)
    return map_batches(ids_df, decode_batches, "doc_id long, text string")


class PieceCodec:
    """SentencePiece codec for Arrow arrays. Lookup tables are built lazily on first use."""

    def __init__(self, model: PieceModel):
        self._model = model

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self._model.dummy_prefix:
            prefixed = pc.binary_join_element_wise("", texts, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return arrays.to_list_array(*self._words.encode(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.flatten_lists(id_lists)
        data, piece_offsets = arrays.flat_bytes(self._surfaces.take(ids))
        texts = arrays.to_binary_array(data, piece_offsets[offsets])
        if self._model.dummy_prefix and len(data):
            first_nonempty = (
                piece_offsets[:-1].searchsorted(piece_offsets[offsets[:-1]] + 1) - 1
            )
            has_prefix = self._opens_word[ids[first_nonempty]]
            texts = pc.if_else(
                has_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
            )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self._model.surfaces, pa.binary())

    @cached_property
    def _opens_word(self) -> np.ndarray:
        is_word_start = np.zeros(len(self._surfaces), bool)
        piece_ids = self._model.matchable
        is_word_start[piece_ids] = [
            self._model.surfaces[piece_id].startswith(b" ") for piece_id in piece_ids
        ]
        return is_word_start

    @cached_property
    def _words(self) -> WordCache:
        segmenter = Segmenter(self._model)

        def encode_words(words: pa.Array) -> pa.Array:
            chunks = arrays.chunk_by_weight(
                pc.binary_length(words).to_numpy(), INDEXED_BYTES
            )
            return pa.concat_arrays([segmenter(words[chunk]) for chunk in chunks])

        return WordCache(_word_start_mask, encode_words)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark the first byte of each run of spaces as a word start.

    Splitting there is safe because no piece contains a space after a non-space character.
    """
    mask = data == 0x20
    mask[1:] &= ~mask[:-1]
    return mask
