"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from fleetwake.llm import suffix_dedup
from fleetwake.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.brute_force import find_duplicate_passages, without_repeats
from tests.llm.corpus import (
    create_docs_df,
    replace_random_words,
    make_edge_case_docs,
    generate_text,
)
from tests.support import sort_rows


def assert_spans_match_reference(spark, docs: list[tuple], min_bytes: int) -> dict:
    rows = remove_duplicate_substrings(create_docs_df(spark, docs), min_bytes).collect()
    actual = [
        (r.doc_id, r.n_bytes, [*map(tuple, r.spans)], bytes(r.kept)) for r in rows
    ]
    results = without_repeats([text for _, text in docs], min_bytes)
    expected = [
        (i, len((t or "").encode()), *result) for (i, t), result in zip(docs, results)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    return {doc_id: spans for doc_id, _, spans, _ in actual}


def assert_passages_match_reference(spark, docs: list[tuple], n_words: int) -> dict:
    rows = remove_duplicate_substrings(
        create_docs_df(spark, docs), passage_words=n_words
    ).collect()
    actual = [(r.doc_id, [*map(tuple, r.passages)]) for r in rows]
    results = find_duplicate_passages([text for _, text in docs], n_words)
    assert sort_rows(actual) == sort_rows(
        [(i, result) for (i, _), result in zip(docs, results)]
    )
    return dict(actual)


def test_removes_exact_byte_spans_of_duplicate_substrings(spark):
    passage = generate_text("passage", 200).replace("é", "e").replace("ü", "u")
    base_text = generate_text("base", 400)
    long_text = generate_text("longer than a region", 22_000)
    texts = [
        f"<{passage[:400]}>",
        f"[[{passage[:400]}]]",
        f"<{passage[500:899]}>",
        f"[{passage[500:899]}]",
        passage[1000:1250],
        passage[1250:1500],
        passage[1000:1500],
        "a" * 400,
        "b" * 401,
        "né " * 900,
        f"{generate_text(1, 70)} and again {generate_text(1, 70)}",
        f"é{generate_text(2, 70)}é",
        f"©{generate_text(2, 70)}è",
        long_text,
        replace_random_words(long_text, "once", 1),
        *(replace_random_words(base_text, seed, seed % 9) for seed in range(40)),
    ]
    spans = assert_spans_match_reference(
        spark, [*enumerate(texts), *make_edge_case_docs()], 400
    )
    assert [spans[i] for i in range(9)] == [
        [(1, 401)],
        [(2, 402)],
        *[[]] * 6,
        [(0, 401)],
    ]


@pytest.mark.parametrize("min_bytes", [1, 67])
def test_spans_match_reference_across_thresholds_with_skewed_minimizers(
    spark, monkeypatch, min_bytes
):
    monkeypatch.setattr(suffix_dedup, "MAX_BUCKET_PIECES", 3)
    rng = random.Random(0)
    parts = ["ab" * 9, "a" * 13, "abcab" * 3, "cbbcaacbabcacbcabbac", "c"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(60)]
    assert_spans_match_reference(spark, list(enumerate([*texts, "xyz"])), min_bytes)


def test_reports_exact_word_spans_of_duplicate_passages(spark):
    words = generate_text("passage", 200).split()
    base_text = generate_text("base", 400)
    long_text = generate_text("longer than a region", 70_000)
    texts = [
        " ".join(["<", *words[:51], ">"]),
        " \r\n\t".join(["[", "[", *words[:51], "]"]),
        " ".join(["<", *words[60:110], ">"]),
        " ".join(["[", *words[60:110], "]"]),
        " ".join(words[120:150]),
        " ".join(words[150:180]),
        " ".join(words[120:180]),
        "a " * 51,
        "b " * 52,
        long_text,
        f"before {long_text}",
        *(replace_random_words(base_text, seed, seed % 9) for seed in range(40)),
    ]
    passages = assert_passages_match_reference(
        spark, [*enumerate(texts), *make_edge_case_docs()], 51
    )
    assert [passages[i] for i in range(9)] == [
        [(1, 52)],
        [(2, 53)],
        *[[]] * 6,
        [(0, 52)],
    ]


@pytest.mark.parametrize("n_words", [51, 67])
def test_passages_match_reference_across_lengths_with_skewed_minimizers(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(suffix_dedup, "MAX_BUCKET_PIECES", 3)
    rng = random.Random(0)
    parts = ["ab" * 9, "a" * 13, "abcab" * 3, "cbbcaacbabcacbcabbac", "c"]
    texts = [
        " ".join("".join(rng.choices(parts, k=rng.randrange(25)))) for _ in range(60)
    ]
    assert any(
        assert_passages_match_reference(spark, list(enumerate(texts)), n_words).values()
    )


def test_rejects_zero_passage_words(spark):
    with pytest.raises(ValueError, match="passage_words"):
        remove_duplicate_substrings(create_docs_df(spark, []), passage_words=0)


def test_rejects_zero_min_bytes(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_duplicate_substrings(create_docs_df(spark, []), 0)
