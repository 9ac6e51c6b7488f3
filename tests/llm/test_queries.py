"""Tests for the corpus queries and pipeline on the smallest sample and on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fleetwake.llm import queries, secret_scan, workspace
from fleetwake.llm.decontamination import terms_of
from fleetwake.llm.license_scan import scan_licenses
from fleetwake.llm.secret_scan import MASK
from fleetwake.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    create_docs_df,
    replace_random_words,
    create_labels_df,
    make_edge_case_docs,
    generate_text,
)
from tests.support import (
    FORBIDDEN_PLAN_OPERATORS,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
)


def licenses_by_source(spark, sf_dir: str):
    return scan_licenses(
        queries.read_corpus(spark, sf_dir).withColumnRenamed("source", "path")
    )


BUILT_IN_ONLY = [queries.secret_findings, queries.quality_verdicts, licenses_by_source]
ALL_QUERIES = [
    corpus_pipeline.run,
    queries.near_duplicate_groups,
    queries.substring_dedup,
    queries.sentence_pieces,
    queries.quality_ranking,
    queries.token_shards,
    queries.warc_round_trip,
    queries.benchmark_leaks,
    *BUILT_IN_ONLY,
]


@pytest.fixture(scope="module")
def sample(sample_dir) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )


def test_empty_tables_produce_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages"):
        empty_table = pq.read_table(f"{sample_dir}/{name}.parquet")[:0]
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(6) as pool:
        assert not any(
            pool.map(lambda query: query(spark, str(tmp_path)).collect(), ALL_QUERIES)
        )


@pytest.mark.parametrize("query", BUILT_IN_ONLY)
def test_built_in_queries_run_entirely_in_jvm(spark, sample_dir, monkeypatch, query):
    plans, original_write = [], workspace.write_table

    def capture_plan_and_write(df, *args):
        plans.append(get_physical_plan(df))
        original_write(df, *args)

    for module in (workspace, secret_scan):
        monkeypatch.setattr(module, "write_table", capture_plan_and_write)
    plan_text = get_physical_plan(query(spark, sample_dir)) + "".join(plans)
    assert [
        operator
        for operator in [*FORBIDDEN_PLAN_OPERATORS, "Python", "Arrow", "RDD"]
        if operator in plan_text
    ] == []


def test_substring_dedup_matches_brute_force(spark, sample_dir, sample):
    results = brute_force.without_repeats([text for _, text in sample], 400)
    passages = brute_force.find_duplicate_passages([text for _, text in sample], 51)
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        + (sum(end - start for start, end in doc_passages), len(doc_passages))
        for (doc_id, text), (spans, retained_bytes), doc_passages in zip(
            sample, results, passages
        )
    ]
    assert_rows_equal(queries.substring_dedup(spark, sample_dir), expected)


def test_substring_dedup_counts_passages_below_removal_threshold(spark, tmp_path):
    # Synthetic passages of 51 and 50 words, both far below 400 bytes.
    long_passage, short_passage = (
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in [("a", 51), ("b", 50)]
    )
    texts = [
        f"one {long_passage} two",
        f"three four {long_passage}",
        f"five {short_passage} six",
        f"{short_passage} seven",
    ]
    create_docs_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, len(text), 0, 0, sha256(text.encode()).hexdigest(), *counts)
        for (doc_id, text), counts in zip(
            enumerate(texts), [(51, 1), (51, 1), (0, 0), (0, 0)]
        )
    ]
    assert_rows_equal(queries.substring_dedup(spark, str(tmp_path)), expected)


def test_secret_findings_reports_base_pattern_spans_and_counts(
    spark, sample_dir, sample
):
    expected = []
    for doc_id, text in sample:
        findings = brute_force.find_base_secrets(text)
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = [spans.count(kind) for kind in brute_force.BASE_SECRET_PATTERNS]
        expected.append((doc_id, *counts, sha256(spans.encode()).hexdigest(), spans))
    assert_rows_equal(queries.secret_findings(spark, sample_dir), expected)


def test_benchmark_leaks_finds_items_quoted_in_documents(spark, sample_dir, sample):
    items = collect_sorted_rows(pq.read_table(f"{sample_dir}/benchmark.parquet"))
    docs, items = (
        [(i, " ".join(terms_of(text))) for i, text in rows] for rows in (sample, items)
    )
    expected = [
        (doc_id, item_id)
        for doc_id, doc in docs
        for item_id, item in items
        if item in doc
    ]
    assert expected
    assert_rows_equal(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id"), expected
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_text = generate_text("clean", 200)
    benchmark_text = generate_text("item", 30)
    confidential_text = generate_text("confidential", 80)
    texts = {
        1: "buy now " * 100,
        2: clean_text,
        3: replace_random_words(clean_text, "copy", 2),
        4: f"{generate_text('leak', 80)} {benchmark_text}",
        # Fake password, used only in this test.
        5: f"{confidential_text} password=madeup123",
    }
    rows = [(*doc, None, None) for doc in [*texts.items(), *make_edge_case_docs()]]
    tables = {
        "documents": create_docs_df(spark, rows, ", lang string, n_chars long"),
        "labels": create_labels_df(spark, []),
        "benchmark": create_local_df(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    processor = SentencePieceProcessor(
        model_file=queries.vocabulary_path(queries.PIECE_MODEL_FILE)
    )
    retained_docs = [(2, clean_text), (5, f"{confidential_text} {MASK}")]
    retained_docs += [
        doc
        for doc in set(make_edge_case_docs())
        if not brute_force.compute_base_signals(doc[1])[-1]
    ]
    expected = [
        (doc_id, ids := processor.encode(text), len(ids), True)
        for doc_id, text in retained_docs
    ]
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), expected)
