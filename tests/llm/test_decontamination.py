"""Test BM25 retrieval against exhaustive scoring, and leak detection on synthetic benchmarks."""

import math
from collections import Counter

import numpy as np
import pytest

from fleetwake.llm import bm25
from fleetwake.llm.bm25 import Bm25Index
from fleetwake.llm.decontamination import (
    LeakCriteria,
    decontaminate,
    find_leaks,
    terms_of,
)
from fleetwake.session import create_local_df
from tests.llm.corpus import (
    create_docs_df,
    replace_random_words,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.mark.parametrize("min_share", [0.11, 0.47, 0.83])
def test_wand_finds_exactly_the_entries_above_the_threshold(monkeypatch, min_share):
    monkeypatch.setattr(bm25, "MAX_CURSORS", 2000)
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 200 for _ in range(101)]
    queries = [set((rng.zipf(1.3, 70) % 210).tolist()) for _ in range(60)]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean([len(entry) for entry in entries])
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            term: math.log(1 + (101.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        for query, terms in enumerate(queries):
            normalized_score = sum(weights.get(term, 0) for term in terms) / sum(
                weights.values()
            )
            if normalized_score >= min_share:
                expected[3 * query, entry_id] = normalized_score

    pairs = np.array(
        [(3 * query, term) for query, terms in enumerate(queries) for term in terms]
    )
    query, entry, normalized_score = Bm25Index(entries, 210).search(*pairs.T, min_share)
    assert len(query) == len(expected) > 0
    assert dict(zip(zip(query, entry), normalized_score)) == pytest.approx(
        expected, abs=1e-4
    )


def test_finds_leaks_regardless_of_position_formatting_or_small_edits(spark):
    items = [
        generate_text(("item", item_id), 20 + 3 * item_id) for item_id in range(50)
    ]
    item = items[10]
    filler = generate_text("filler", 400).split()
    contaminated = [
        *(
            " ".join([*filler[:offset], item, *filler[offset:]])
            for offset in range(0, 400, 7)
        ),
        item.upper().replace(" ", " | "),
        replace_random_words(item, "reworded", 3),
        f"{generate_text('long', 50_000)} “{item}”",
    ]
    clean = [" ".join(sorted(item.split())), " ".join(item.split()[:8] + filler)]
    docs = [
        *enumerate([*contaminated, items[49], *clean]),
        *make_edge_case_docs(),
        (None, item),
    ]
    rows = [
        *enumerate(items),
        (10, item),
        (50, None),
        (51, ""),
        (52, "one"),
        (None, items[49]),
    ]
    benchmark = create_local_df(spark, rows, "item_id long, text string")

    expected = [(i, 10) for i in [*range(len(contaminated)), None]]
    expected += [(len(contaminated), 49), (len(contaminated), None)]
    for max_index_bytes in (10**6, 25_000):
        leaks = find_leaks(
            create_docs_df(spark, docs), benchmark, max_index_bytes=max_index_bytes
        )
        assert_rows_equal(leaks.select("doc_id", "item_id"), expected)
    clean_df = decontaminate(create_docs_df(spark, docs), benchmark)
    assert_rows_equal(
        clean_df,
        collect_sorted_rows(create_docs_df(spark, docs[len(contaminated) + 1 : -1])),
    )


def test_questions_and_answers_are_verified_separately(spark):
    question = generate_text("question", 20)
    answer = "forty two"
    essay = generate_text("essay", 60)
    items = [
        (1, question, answer),
        (2, "Why?", essay),
        (3, "哪一座山是世界上最高的", None),
    ]
    benchmark = create_local_df(
        spark, items, "item_id long, question string, answer string"
    )
    texts = [
        f"Q: {question} A: Forty-two.",
        question,
        answer,
        essay,
        "请问哪一座山是世界上最高的呢",
    ]
    leaks = find_leaks(create_docs_df(spark, list(enumerate(texts))), benchmark)
    assert_rows_equal(
        leaks.select("doc_id", "item_id", "question_overlap", "answer_overlap"),
        [(0, 1, 1.0, 1.0), (1, 1, 1.0, 0.0), (3, 2, 0.0, 1.0), (4, 3, 1.0, None)],
    )


def make_contaminated_corpus() -> tuple[list[str], list[str]]:
    """Build synthetic items and documents quoting their start, middle, end or scattered phrases."""
    filler = terms_of(generate_text("filler", 150))
    shared_prefix = terms_of(generate_text("wording", 24))
    items = [
        terms_of(generate_text(("item", n), n)) for n in (6, 9, 13, 24, 40, 64, 90, 200)
    ]
    # The shared prefix is half of each item but has a low IDF, so it adds little to the score.
    items += [
        shared_prefix + [f"own{i}x{j}" for j in range(len(shared_prefix))]
        for i in range(8)
    ]
    excerpts = []
    for item in items:
        half = -(-len(item) // 2)
        for length in (half - 1, half, half + 3):
            max_start = len(item) - length
            excerpts += [
                item[start : start + length] for start in (0, max_start // 2, max_start)
            ]
        excerpts.append(
            [term for i in range(0, half + 4, 4) for term in item[i : i + 4] + filler]
        )
    return [" ".join(item) for item in items], [
        " ".join(filler + excerpt) for excerpt in excerpts
    ]


def find_leaks_brute_force(
    items: list[str], texts: list[str], criteria: LeakCriteria
) -> list[tuple]:
    """Find leaks by comparing every document with every benchmark item, without an index."""

    def count_matched_terms(segment: list[str], text: str) -> int:
        width = min(4, len(segment))
        starts = range(len(segment) - width + 1)
        match_starts = (
            i for i in starts if f" {' '.join(segment[i : i + width])} " in f" {text} "
        )
        return len({i + offset for i in match_starts for offset in range(width)})

    leaks = []
    for item_id, terms in enumerate(map(str.split, items)):
        question_len = len(terms) * 3 // 4
        for doc_id, text in enumerate(texts):
            question_hits = count_matched_terms(terms[:question_len], text)
            answer_hits = count_matched_terms(terms[question_len:], text)
            meets_min_overlap = question_hits + answer_hits >= max(
                6, criteria.min_overlap * len(terms)
            )
            if meets_min_overlap or question_hits >= max(
                6, criteria.min_question_overlap * question_len
            ):
                leaks.append(
                    (
                        doc_id,
                        item_id,
                        question_hits / question_len,
                        answer_hits / (len(terms) - question_len),
                    )
                )
    return leaks


@pytest.mark.parametrize(
    "criteria",
    [
        LeakCriteria(),
        LeakCriteria(min_overlap=0.2),
        LeakCriteria(min_question_overlap=0.3),
    ],
)
def test_find_leaks_matches_brute_force(spark, criteria):
    items, texts = make_contaminated_corpus()
    benchmark = create_local_df(
        spark, list(enumerate(items)), "item_id long, text string"
    )
    leaks = find_leaks(
        create_docs_df(spark, list(enumerate(texts))), benchmark, criteria
    )
    assert_rows_equal(
        leaks.select("doc_id", "item_id", "question_overlap", "answer_overlap"),
        find_leaks_brute_force(items, texts, criteria),
    )


def test_scores_do_not_depend_on_index_shard_count(spark):
    items, texts = make_contaminated_corpus()
    benchmark = create_local_df(
        spark, list(enumerate(items)), "item_id long, text string"
    )
    docs = create_docs_df(spark, list(enumerate(texts)))
    unsharded = find_leaks(docs, benchmark).drop("doc_key")
    sharded = find_leaks(docs, benchmark, max_index_bytes=1500).drop("doc_key")
    assert not unsharded.filter("bm25_share < 1").isEmpty()
    assert sorted(sharded.collect()) == sorted(unsharded.collect())


def test_empty_benchmark_keeps_all_documents(spark):
    docs = create_docs_df(spark, make_edge_case_docs())
    benchmark = create_local_df(spark, [], "item_id long, text string")
    assert decontaminate(docs, benchmark).count() == docs.count()
