"""Tests for quality signals (against plain Python) and the false rejection bound, on synthetic text."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from fleetwake.llm.quality_rules import (
    FalseRejectionBound,
    binomial_cdf,
    calibrate,
    filter_by_quality,
    compute_text_signals,
)
from fleetwake.session import create_local_df
from tests.llm.brute_force import compute_base_signals
from tests.llm.corpus import (
    create_docs_df,
    create_labels_df,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows

BASE_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def make_labelled_rows(
    lang: str | None, n_docs: int, quality: int, symbols: int = 0
) -> list[tuple]:
    """Build (text, stratum, label) rows, each with 100 words and the given number of symbols."""
    return [
        (generate_text((lang, symbols, i), 100) + "#" * symbols, lang, quality)
        for i in range(n_docs)
    ]


def create_labelled_corpus(spark, rows: list[tuple], unlabelled: list[tuple] = ()):
    docs = [(i, text, lang) for i, (text, lang, _) in enumerate(rows)]
    labels = [(i, quality) for i, (*_, quality) in enumerate(rows)] * 2 + [
        (None, 1),
        (0, None),
    ]
    return create_docs_df(
        spark, [*docs, *unlabelled], ", lang string"
    ), create_labels_df(spark, labels)


def test_signals_match_python_reference(spark):
    rng = random.Random(0)
    parts = [*"ab#<é😀\r\t\x0b\x1c\u0085", " ", " ", " ", "\n", "\n", "a b c", "A"]
    half_repeated = [*generate_text(1, 50).split(), *"x" * 50]
    texts = [
        *("".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(300)),
        *(" ".join("a" * n) for n in range(1, 6)),
        *(
            " ".join(words)
            for words in (half_repeated, half_repeated[1:], half_repeated[:49])
        ),
        "the same line\n" * 30_000,
    ]
    docs = [(*doc, None) for doc in [*enumerate(texts), *make_edge_case_docs()]]
    signals_df = compute_text_signals(create_docs_df(spark, docs, ", lang string"))
    expected = [(doc_id, *compute_base_signals(text)) for doc_id, text, _ in docs]
    assert_rows_equal(signals_df.select("doc_id", *BASE_COLUMNS), expected)


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 90), (3, 200), (7, 7), (900, 20_000)]
    cases_df = create_local_df(spark, cases, "k long, n long")
    for k, n, actual in cases_df.withColumn(
        "p", binomial_cdf(col("k"), col("n"), 0.05)
    ).collect():
        expected = Fraction(
            sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


def test_cutoffs_satisfy_false_rejection_bound_per_stratum(spark):
    rows = [
        *make_labelled_rows("plain", 200, 1),
        *make_labelled_rows("plain", 10, 0, symbols=45),
        # Here any cutoff that rejects the bad documents also rejects over 5% of the good ones.
        *make_labelled_rows("code", 185, 1),
        *make_labelled_rows("code", 15, 1, symbols=46),
        *make_labelled_rows("code", 40, 0, symbols=45),
        *make_labelled_rows(None, 200, 1),
        *make_labelled_rows(None, 10, 0, symbols=75),
        # Enough labels for a single test at 95% confidence, but not after correcting for 40 tests.
        *make_labelled_rows("rare", 100, 1),
        *make_labelled_rows("rare", 10, 0, symbols=300),
    ]
    unlabelled = [(*doc, "unlabelled") for doc in make_edge_case_docs()]
    docs_df, labels_df = create_labelled_corpus(spark, rows, unlabelled)
    cutoffs_df = calibrate(
        compute_text_signals(docs_df), labels_df, FalseRejectionBound()
    )
    assert_rows_equal(
        cutoffs_df.select("stratum", "cutoffs.symbols", "n_good", "n_good_rejected"),
        [("plain", 0.4, 200, 0), ("code", 1.0, 200, 0), (None, 0.7, 200, 0)],
    )

    filtered_df = filter_by_quality(docs_df, labels_df)
    rejected_texts = {
        text for text, lang, quality in rows if lang in ("plain", None) and not quality
    }
    expected = [
        row
        for row in collect_sorted_rows(docs_df)
        if not (row[1] in rejected_texts or compute_base_signals(row[1])[-1])
    ]
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df, expected)
