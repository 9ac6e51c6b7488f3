"""A Bradley-Terry quality classifier trained on pairwise preferences.

A document's strength is a function of its text, and the probability that it is preferred to another
is the sigmoid of their difference in strength. Strengths are only defined up to a constant, so the
decision threshold is chosen after training, as a quantile of the strengths of all documents.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, greatest, least, lit, xxhash64

from fleetwake.llm import arrays
from fleetwake.llm.columns import hint_shuffle_hash, select_id_and_text
from fleetwake.llm.text_features import extract_text_features
from fleetwake.llm.workspace import Batches, map_batches, staging, store

MAX_EXAMPLES = 50_000
# Each feature is modelled as piecewise linear, with knots at these quantiles of the training data.
KNOT_QUANTILES = (0.0, 0.02, 0.1, 0.3, 0.6, 0.8, 0.9, 0.98, 1.0)
# L2 penalty per training pair, and the minimum pair count used to scale it.
RIDGE, RIDGE_PAIRS = 1e-3, 1000
# Quantiles come from an exact histogram of strengths, with this bin width and clipping bound.
BIN_WIDTH, MAX_STRENGTH = 1 / 256, 64


@dataclass(frozen=True)
class Ranker:
    """A piecewise-linear strength model with one weight per interval between knots (`joints`)."""

    joints: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, winners: np.ndarray, losers: np.ndarray) -> "Ranker":
        """Minimise the logistic loss on pairwise feature differences using Newton's method."""
        knots = np.quantile(np.vstack([winners, losers]), KNOT_QUANTILES, axis=0).T
        differences = _piecewise_linear_basis(winners, knots) - _piecewise_linear_basis(
            losers, knots
        )
        ridge = RIDGE * max(len(differences), RIDGE_PAIRS)
        weights = np.zeros(differences.shape[1])
        for _ in range(50):
            error_prob = np.exp(-np.logaddexp(0, differences @ weights))
            hessian = differences.T * (error_prob * (1 - error_prob)) @ differences
            neg_grad = differences.T @ error_prob - ridge * weights
            weights += (
                step := np.linalg.solve(
                    hessian + ridge * np.eye(len(weights)), neg_grad
                )
            )
            if np.abs(step).max() < 1e-8:
                break
        return cls(knots, weights)

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Predict strengths, rounded so identical texts tie exactly wherever they are scored."""
        return (
            (_piecewise_linear_basis(features, self.joints) * self.weights)
            .sum(axis=1)
            .round(9)
        )


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    basis = (features[:, :, None] - knots[:, :-1]) / np.maximum(np.diff(knots), 0.05)
    return np.clip(basis, 0, 1, out=basis).reshape(len(features), -1)


def preferences_from_labels(
    labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Build `winner` (`quality` 1) and `loser` (`quality` 0) pairs from up to `max_examples` ids.

    Ids are sampled and paired in hash order. The minority class is oversampled round-robin so every
    sampled id is used. Rows with nulls and ids with conflicting labels are dropped.
    """
    ordered_df = _targets_from_labels(labels).orderBy(xxhash64("doc_id"), "doc_id")
    examples = ordered_df.limit(max_examples).toArrow()
    ids = examples["doc_id"].to_numpy()
    is_good = examples["good"].to_numpy().astype(bool)
    ids_by_side = {"winner": ids[is_good], "loser": ids[~is_good]}
    n_pairs = (
        max(map(len, ids_by_side.values()))
        if all(map(len, ids_by_side.values()))
        else 0
    )
    pairs = pa.table(
        {side: np.resize(side_ids, n_pairs) for side, side_ids in ids_by_side.items()}
    )
    return labels.sparkSession.createDataFrame(pairs)


def rank_quality(
    docs: DataFrame,
    preferences: DataFrame,
    drop_fraction: float | None = None,
    pass_mark: float = 0.5,
    max_pairs: int = MAX_EXAMPLES,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return each document's `doc_id`, `strength`, `score` (0 to 1) and `passes` flag.

    The model is trained on a hash-based sample of up to `max_pairs` (`winner`, `loser`) id pairs
    from `preferences`. The score increases with strength and equals `pass_mark` at the
    `drop_fraction` quantile of all documents; ties at the threshold pass. The default quantile
    minimises misclassifications over all `labels` (`doc_id`, `quality`) or, without labels, over
    all winners and losers, including those not sampled.

    Null and empty texts are scored normally. Pairs with a null or unknown id are ignored, and an id
    with several texts is represented by one of them. With no pairs, all documents tie and pass.
    """
    with staging(docs.sparkSession) as stage:
        features_df = stage(
            map_batches(
                select_id_and_text(docs),
                _extract_features,
                "doc_id long, features binary",
            )
        )
        pairs = _sample_training_pairs(features_df, preferences, max_pairs)
        if len(pairs):
            ranker = Ranker.fit(
                _to_feature_matrix(pairs["winner_features"]),
                _to_feature_matrix(pairs["loser_features"]),
            )
            strengths_df = store(_predict_strengths(features_df, ranker))
            cdf, bin_edges = _compute_quantiles(strengths_df)
            if drop_fraction is None:
                if labels is None:
                    targets = _targets_from_pairs(preferences, strengths_df)
                else:
                    targets = _targets_from_labels(labels)
                drop_fraction = cdf[
                    np.argmin(_count_misclassified(strengths_df, targets, bin_edges))
                ]
            cutoff = float(bin_edges[np.searchsorted(cdf, drop_fraction, "right") - 1])
        else:
            strengths_df, cutoff = (
                store(features_df.select("doc_id", lit(0.0).alias("strength"))),
                -1.0,
            )
    log_odds = col("strength") - cutoff + math.log(pass_mark / (1 - pass_mark))
    scored_df = strengths_df.withColumn("score", 1 / (1 + exp(-log_odds)))
    return scored_df.withColumn("passes", col("score") >= pass_mark)


def _extract_features(batches: Batches) -> Batches:
    for batch in batches:
        features = [row.tobytes() for row in extract_text_features(batch["text"])]
        yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(features.to_pylist()), np.float32).reshape(
        len(features), -1
    )


def _sample_training_pairs(
    features_df: DataFrame, preferences: DataFrame, max_pairs: int
) -> pa.Table:
    features_by_id = features_df.groupBy("doc_id").agg(F.min("features"))
    return (
        preferences.select("winner", "loser")
        .join(features_by_id.toDF("winner", "winner_features"), "winner")
        .join(features_by_id.toDF("loser", "loser_features"), "loser")
        .orderBy(xxhash64("winner", "loser"), "winner", "loser")
        .limit(max_pairs)
        .toArrow()
    )


def _predict_strengths(features_df: DataFrame, ranker: Ranker) -> DataFrame:
    def predict_batches(batches: Batches) -> Batches:
        for batch in batches:
            strengths = ranker.strengths(_to_feature_matrix(batch["features"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "strength": strengths})

    return map_batches(features_df, predict_batches, "doc_id long, strength double")


def _strength_bin() -> Column:
    clipped = least(greatest("strength", lit(-MAX_STRENGTH)), lit(MAX_STRENGTH))
    return F.round(clipped / BIN_WIDTH)


def _compute_quantiles(strengths_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the fraction of documents below each non-empty bin, and the bin's lower edge."""
    counts = strengths_df.groupBy(_strength_bin().alias("bin")).count()
    bins = counts.toArrow().sort_by("bin")
    cum_counts = arrays.lengths_to_offsets(bins["count"].to_numpy())
    return cum_counts[:-1] / cum_counts[-1], (bins["bin"].to_numpy() - 0.5) * BIN_WIDTH


def _targets_from_labels(labels: DataFrame) -> DataFrame:
    """Return a boolean `good` target per `doc_id`, dropping ids with conflicting labels."""
    return (
        labels.select(col("doc_id").cast("long"), (col("quality") == 1).alias("good"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("good").alias("good"), F.max("good").alias("ever_good"))
        .filter("good = ever_good")
        .drop("ever_good")
    )


def _targets_from_pairs(preferences: DataFrame, strengths_df: DataFrame) -> DataFrame:
    """Return distinct `good` targets from pairs of known ids: true for winners, false for losers."""
    pairs = preferences.select("winner", "loser")
    for side in ("winner", "loser"):
        pairs = pairs.join(
            hint_shuffle_hash(strengths_df.select(col("doc_id").alias(side))),
            side,
            "semi",
        )
    winners = pairs.select(col("winner").alias("doc_id"), lit(True).alias("good"))
    return winners.union(pairs.select("loser", lit(False))).distinct()


def _count_misclassified(
    strengths_df: DataFrame, targets: DataFrame, cutoffs: np.ndarray
) -> np.ndarray:
    """Count false negatives plus false positives at each cutoff. Cutoffs must be bin edges."""
    bins = (
        strengths_df.groupBy("doc_id")
        .agg(F.min(_strength_bin()).alias("bin"))
        .join(hint_shuffle_hash(targets), "doc_id")
        .groupBy("bin")
        .agg(count_if("good").alias("n_good"), count_if(~col("good")).alias("n_bad"))
        .toArrow()
        .sort_by("bin")
    )
    cum_good, cum_bad = (
        arrays.lengths_to_offsets(bins[name].to_numpy()) for name in ("n_good", "n_bad")
    )
    n_bins_below = np.searchsorted(bins["bin"].to_numpy() * BIN_WIDTH, cutoffs)
    return cum_good[n_bins_below] + cum_bad[-1] - cum_bad[n_bins_below]
