"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from fleetwake.llm import jaccard_join
from fleetwake.llm.jaccard_join import drop_near_duplicates, jaccard_components
from fleetwake.llm.parity_sketches import (
    build_banded_sketches,
    build_bit_sketches,
    build_shingle_sets,
)
from tests.llm.brute_force import (
    compute_jaccard_groups,
    count_jaccard_neighbors,
    shingles,
)
from tests.llm.corpus import (
    create_docs_df,
    replace_random_words,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def make_edge_case_texts() -> list[str]:
    """Build texts covering varied similarities, transitive matches, small sets and a shared passage."""
    words = generate_text("chain", 400).split()
    passage = generate_text("passage", 150)
    return [
        *(
            replace_random_words(generate_text("crowd", 150), seed, seed % 7)
            for seed in range(150)
        ),
        *(
            replace_random_words(generate_text(size, size), seed, seed)
            for size in (12, 30, 70, 900)
            for seed in range(4)
        ),
        *(" ".join(words[start : start + 100]) for start in range(150, 300, 4)),
        *(" ".join(words[:size]) for size in [*range(1, 14), 22, 24, 47, 52, 84, 104]),
        *(f"{passage} {generate_text(seed, 3 * seed)}" for seed in range(15)),
        *(
            "Two WORDS",
            " two\twords\n",
            "words two",
            "É",
            "é",
            "a a a a a a a",
            "a a a a a a",
        ),
    ]


@pytest.mark.parametrize(
    "width, threshold, block", [(3, "0.9", 9_000), (5, "0.8", 1 << 20)]
)
def test_components_match_brute_force(spark, monkeypatch, width, threshold, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    random.Random(0).shuffle(texts := make_edge_case_texts())
    docs = [*enumerate(texts), *make_edge_case_docs(), (None, texts[0])]
    components_df = jaccard_components(
        create_docs_df(spark, docs), width, float(threshold)
    )
    assert_rows_equal(components_df, compute_jaccard_groups(docs, width, threshold))


def test_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 9_000)
    texts = make_edge_case_texts()
    docs = [*enumerate(texts + texts[::5]), *make_edge_case_docs()]
    counts = count_jaccard_neighbors([text for _, text in docs], 5, "0.8")
    expected = [
        (*row, n) for row, n in zip(compute_jaccard_groups(docs, 5, "0.8"), counts)
    ]
    assert_rows_equal(
        jaccard_components(create_docs_df(spark, docs), count_links=True), expected
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text("original", 200)
    docs = [
        (3, text),
        (2, replace_random_words(text, 1, 2)),
        (None, text),
        (4, replace_random_words(text, 2, 40)),
        *make_edge_case_docs(),
    ]
    deduplicated_df = drop_near_duplicates(create_docs_df(spark, docs))
    assert_rows_equal(
        deduplicated_df,
        collect_sorted_rows(
            create_docs_df(spark, [docs[1], docs[3], *set(make_edge_case_docs())])
        ),
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_sketches_have_no_false_negatives(threshold):
    texts = make_edge_case_texts()[100:]
    hashed_shingles = build_shingle_sets(pa.array(texts), 3)
    shingle_sets = [shingles(text, 3) for text in texts]
    bit_sketches = build_bit_sketches(*hashed_shingles)
    bands = [
        {band["limit"]: band["keys"] for band in doc_bands}
        for doc_bands in build_banded_sketches(*hashed_shingles, threshold).to_pylist()
    ]
    for i, j in zip(*np.triu_indices(len(texts), 1)):
        assert np.bitwise_count(bit_sketches[i] ^ bit_sketches[j]).sum() <= len(
            shingle_sets[i] ^ shingle_sets[j]
        )
        if len(shingle_sets[i] & shingle_sets[j]) >= threshold * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            shared_limits = bands[i].keys() & bands[j].keys()
            assert any(
                np.not_equal(bands[i][n], bands[j][n]).sum() <= n for n in shared_limits
            )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(create_docs_df(spark, []), threshold=0)
