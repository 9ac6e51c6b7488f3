"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fleetwake.llm import word_cache
from fleetwake.llm.piece_lattice import suffix_array
from fleetwake.llm.piece_model import PieceModel
from fleetwake.llm.queries import PIECE_MODEL_FILE, vocabulary_path
from fleetwake.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from fleetwake.session import create_local_df
from tests.llm.corpus import create_docs_df, make_edge_case_docs, generate_text
from tests.support import assert_rows_equal

hypothesis_settings = settings(
    max_examples=40, deadline=None, derandomize=True, database=None
)
EDGE_CASE_TEXTS = [
    " ",
    " " * 70 + "x",
    "a" * 3000,
    "=" * 99,
    "1234567",
    "a▁b",
    "x;\r\ny",
    "<s> <0x41>",
]
EDGE_CASE_TEXTS += ["漢字の文" * 50_000]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(vocabulary_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def codec(model) -> PieceCodec:
    return PieceCodec(model)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL_FILE))


def write_model_with_overrides(output_dir: Path, overrides: bytes) -> str:
    """Copy the model file, append protobuf fields that override its values, and return the path."""
    (output_dir / "model").write_bytes(
        Path(vocabulary_path(PIECE_MODEL_FILE)).read_bytes() + overrides
    )
    return str(output_dir / "model")


def test_dataframe_encoding_matches_library_and_round_trips(spark, model, library):
    docs = [*enumerate(EDGE_CASE_TEXTS), *make_edge_case_docs()]
    texts = [(doc_id, text or "") for doc_id, text in docs]
    encoded_df = encode_pieces(create_docs_df(spark, docs), model, verify=True)
    assert_rows_equal(
        encoded_df,
        [(i, ids := library.encode(t), len(ids), "▁" not in t) for i, t in texts],
    )
    assert_rows_equal(
        decode_pieces(encoded_df, model), [(i, t.replace("▁", " ")) for i, t in texts]
    )


def test_decode_handles_nulls_control_ids_and_invalid_utf8(spark, model, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, word_id, None, word_id, 2],
        [word_id, lead_byte_id],
        [0],
        [1],
    ]
    encoded_df = create_local_df(
        spark, enumerate(id_lists), "doc_id long, ids array<int>"
    )
    expected_texts = ["", "", "word word", "word\ufffd", library.decode([0]), ""]
    assert_rows_equal(
        decode_pieces(encoded_df.coalesce(1), model), enumerate(expected_texts)
    )


@hypothesis_settings
@given(st.lists(st.text() | st.text("aeinrst ▁\n=é"), min_size=1, max_size=30))
def test_encode_matches_library_for_arbitrary_text(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_library_for_random_pieces_when_cache_is_full(
    model, library, monkeypatch
):
    monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", 400_000)
    rng, codec = random.Random(0), PieceCodec(model)
    for _ in range(3):
        texts = [
            library.decode(rng.choices(range(259, 32_000), k=9)) for _ in range(1500)
        ]
        assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path):
    model = PieceModel.load(write_model_with_overrides(tmp_path, b"\x12\x02\x18\x01"))
    scores = {model.surfaces[piece]: model.scores[piece] for piece in model.matchable}

    @cache
    def compute_best_score(text: bytes) -> float:
        prefix_ends = (end for end in range(1, len(text) + 1) if text[:end] in scores)
        return max(
            (
                scores[text[:end]] + compute_best_score(text[end:])
                for end in prefix_ends
            ),
            default=0,
        )

    codec = PieceCodec(model)
    words = generate_text("unigram", 300).split()
    encoded = codec.encode(pa.array(words))
    assert codec.decode(encoded).to_pylist() == words
    total_scores = [model.scores[ids].sum() for ids in encoded.to_pylist()]
    assert total_scores == [compute_best_score(f" {word}".encode()) for word in words]


def test_rejects_model_that_normalises_text(tmp_path):
    with pytest.raises(ValueError, match="normalises text"):
        PieceModel.load(write_model_with_overrides(tmp_path, b"\x1a\x02\x20\x01"))


@hypothesis_settings
@given(st.text("ab\0", min_size=1, max_size=60))
def test_suffix_array_is_sorted(text):
    order = suffix_array(np.frombuffer(text.encode(), np.uint8), 64)
    suffixes = [text[start:].ljust(64, "\0") for start in order]
    assert suffixes == sorted(suffixes) and sorted(order) == list(range(len(text)))
