"""Tests for the Bradley-Terry quality ranker: fitting, threshold selection and held-out accuracy."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from fleetwake.llm import queries
from fleetwake.llm.quality_ranker import (
    BIN_WIDTH,
    Ranker,
    preferences_from_labels,
    rank_quality,
)
from fleetwake.llm.queries import quality_ranking, read_corpus
from fleetwake.session import create_local_df
from tests.llm.corpus import (
    create_docs_df,
    create_labels_df,
    make_edge_case_docs,
    generate_text,
)
from tests.support import collect_sorted_rows


def create_preferences_df(spark, pairs):
    return create_local_df(spark, pairs, "winner long, loser long")


def test_fit_recovers_strengths_from_noisy_preferences():
    rng = np.random.default_rng(0)
    left, right = rng.uniform(0, 1, (2, 20_000, 2))
    left_wins = (rng.logistic(size=20_000) < 3 * (left[:, 0] - right[:, 0]))[:, None]
    ranker = Ranker.fit(
        np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    low, high, control = ranker.strengths(
        np.array([[0.2, 0.2], [0.8, 0.2], [0.2, 0.8]])
    )
    assert (high - low, control - low) == pytest.approx((1.8, 0), abs=0.15)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    labels_df = read_corpus(spark, str(data_dir), "labels")
    scores_df = quality_ranking(spark, str(data_dir))
    held_out_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (
        len(held_out_pdf) > 50
        and (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.95
    )
    assert (held_out_pdf.predicted == (held_out_pdf.score >= 0.3)).all()

    flipped_label = when(col("held_out"), 1 - col("quality")).otherwise(col("quality"))
    relabelled_df = labels_df.join(scores_df, "doc_id").select(
        "doc_id", flipped_label.alias("quality")
    )
    relabelled_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    assert collect_sorted_rows(
        quality_ranking(spark, str(tmp_path))
    ) == collect_sorted_rows(scores_df)


def test_rejects_requested_fraction_and_scores_edge_case_rows(spark):
    docs = [
        (i, generate_text(i, 80) + " $$$" * (i % 50)) for i in range(88)
    ] + make_edge_case_docs()
    pairs = [(i, i + 30) for i in range(20)] + [(None, 1), (1, 999), (-8, 49)]
    rows = rank_quality(
        create_docs_df(spark, docs), create_preferences_df(spark, pairs), 0.25
    ).collect()
    assert len(rows) == 100 and all(0 <= row.score <= 1 for row in rows)
    assert 22 <= sum(not row.passes for row in rows) <= 25
    assert len({row.score for row in rows if row.doc_id == -7}) == 1
    assert all(row.passes for row in rows if row.doc_id in range(10))


def make_graded_docs() -> list[tuple]:
    """Build documents whose amount of synthetic noise increases with their ID."""
    return [(i, generate_text(i, 80) + " $$$" * (i // 4)) for i in range(200)]


def assert_optimal_threshold(
    strength: np.ndarray, passes: np.ndarray, is_good: np.ndarray
):
    bins = np.round(strength / BIN_WIDTH)
    assert (passes != is_good).sum() == min(
        ((bins >= threshold) != is_good).sum() for threshold in bins
    )


def test_threshold_uses_labels_outside_training_sample(spark, tmp_path, monkeypatch):
    sample_preferences = partial(preferences_from_labels, max_examples=8)
    monkeypatch.setattr(queries, "preferences_from_labels", sample_preferences)
    labels_df = create_labels_df(spark, [(i, int(i < 100)) for i in range(200)])
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    create_docs_df(spark, make_graded_docs()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    train_pdf = quality_ranking(spark, str(tmp_path)).where("NOT held_out").toPandas()
    assert_optimal_threshold(
        train_pdf.strength, train_pdf.predicted == 1, train_pdf.doc_id < 100
    )


def test_threshold_uses_pairs_outside_training_sample(spark):
    pairs = [(i, i + 100) for i in range(100)] + [(999, i) for i in range(100)]
    ranked_df = rank_quality(
        create_docs_df(spark, make_graded_docs()),
        create_preferences_df(spark, pairs),
        max_pairs=4,
    )
    ranked_pdf = ranked_df.toPandas()
    assert_optimal_threshold(
        ranked_pdf.strength, ranked_pdf.passes, ranked_pdf.doc_id < 100
    )


def test_all_documents_tie_and_pass_without_preferences(spark):
    ranked_df = rank_quality(
        create_docs_df(spark, make_edge_case_docs()), create_preferences_df(spark, [])
    )
    assert collect_sorted_rows(ranked_df.select("strength", "passes").distinct()) == [
        (0.0, True)
    ]


def test_preferences_from_labels_returns_bounded_number_of_pairs(spark):
    rows = [(1, 1), (1, 1), (2, 1), (3, 0), (4, 0), (4, 1), (5, None), (None, 0)]
    assert collect_sorted_rows(
        preferences_from_labels(create_labels_df(spark, rows))
    ) == [(1, 3), (2, 3)]
    large_labels_df = create_labels_df(spark, [(i, i % 2) for i in range(500)])
    assert preferences_from_labels(large_labels_df, max_examples=40).count() < 40
    assert preferences_from_labels(create_labels_df(spark, [(1, 1)])).isEmpty()
