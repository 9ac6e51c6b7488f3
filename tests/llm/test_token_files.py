"""Tests for the token shard format, with round trips checked against the tokenizers library."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetwake.llm import stream_vbyte
from fleetwake.llm.queries import BYTE_BPE_FILE, vocabulary_path
from fleetwake.llm.token_encoder import encoder_for
from fleetwake.llm.token_files import RANKS_FILE, read_token_files, write_token_files
from tests.llm.corpus import create_docs_df, make_edge_case_docs, generate_text
from tests.support import sort_rows, setting

hypothesis_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def byte_bpe() -> tuple:
    tokenizer_json = Path(vocabulary_path(BYTE_BPE_FILE)).read_text(encoding="utf-8")
    return encoder_for(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def test_stream_vbyte_stores_lengths_in_leading_control_bytes():
    encoded = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert encoded == bytes([0b11_10_01_00, 0, *range(1, 12)])


@hypothesis_settings
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65_535, 65_536, 2**24])
    )
)
def test_stream_vbyte_round_trips_uint32_values(values):
    encoded = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(encoded, len(values)).tolist() == values


@hypothesis_settings
@given(
    st.lists(
        st.text() | st.text("as'é1. \n\t\u00a0\u0085\u2003"), min_size=1, max_size=30
    )
)
def test_per_word_encoding_matches_full_text_encoding(byte_bpe, texts):
    encoder, tokenizer = byte_bpe
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("vocabulary", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_shards_store_all_token_ids_in_document_order(spark, tmp_path, vocabulary):
    docs = [
        (i * 37 % 101, generate_text(i, 30)) for i in range(101)
    ] + make_edge_case_docs()
    docs.append((2**62, "a <|endoftext|> b"))
    path = str(tmp_path / "to kens")
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
            write_token_files(
                create_docs_df(spark, docs), path, vocabulary_path(vocabulary), end_id=2
            )
    rows = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)

    expected = [
        (i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2])
        for i, t in docs
    ]
    assert sort_rows((row.doc_id, row.ids) for row in rows) == sort_rows(expected)
    non_null_doc_ids = sorted(doc_id for doc_id, _ in docs if doc_id is not None)
    assert [row.doc_id for row in rows] == [None, None, *non_null_doc_ids]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4")) for row in rows)
    assert len(list(Path(path).glob("shard-*"))) > 1

    token_counts = Counter(token for row in rows for token in row.ids)
    ranked_tokens = np.fromfile(f"{path}/{RANKS_FILE}", "<u4").tolist()
    assert ranked_tokens == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


def test_rejects_overwrite_and_detects_corrupt_shard(spark, tmp_path):
    docs_df = create_docs_df(spark, [(1, "some words")])
    path = str(tmp_path / "tokens")
    write_token_files(docs_df, path, vocabulary_path(BYTE_BPE_FILE), end_id=2)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, path, vocabulary_path(BYTE_BPE_FILE), end_id=2)
    # Simulate corruption by overwriting the shard's last byte.
    (shard,) = Path(path).glob("shard-*")
    shard.write_bytes(shard.read_bytes()[:-1] + b"\x7f")
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, path).collect()
