"""Train a PII detector: fit gradient-boosted trees on annotated candidates and calibrate a threshold per kind."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, explode_outer, lit, pmod, xxhash64

from clinlake.llm.expressions import text_or_empty
from clinlake.llm.pii.candidates import PII_KINDS, featurize_candidates
from clinlake.llm.pii.detector import Detector, Tree
from clinlake.llm.training import sigmoid

_SPLITS_PER_FEATURE = 24
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0
_CALIBRATION_STRIDE = 4


def fit_detector(
    annotated: DataFrame,
    *,
    precision: float = 0.99,
    trees: int = 60,
    depth: int = 4,
    max_candidates: int = 50_000,
) -> Detector:
    """Fit a detector on ``text`` and ground-truth ``spans`` (structs of ``start, end, kind``; null means none).

    A candidate is positive if it exactly matches a ground-truth span. At most ``max_candidates`` are sampled by
    hash. Candidates from a quarter of the texts are held out from training and used to set each kind's threshold
    as low as the target ``precision`` allows. A kind with no positives in this calibration set adds no spans.
    """
    candidate = col("candidate")

    def matches_candidate(span: Column) -> Column:
        same_start, same_end, same_kind = (
            span[name] == candidate[name] for name in ("start", "end", "kind")
        )
        return same_start & same_end & same_kind

    exploded = explode_outer(featurize_candidates(text_or_empty())).alias("candidate")
    candidates = annotated.select(
        xxhash64(text_or_empty()).alias("text_hash"), "spans", exploded
    )
    examples = candidates.filter(candidate.isNotNull()).select(
        xxhash64("text_hash", candidate).alias("lot"),
        pmod("text_hash", lit(_CALIBRATION_STRIDE)) == 0,
        candidate["kind"],
        exists("spans", matches_candidate).eqNullSafe(True).alias("is_right"),
        candidate["features"],
    )
    if not (rows := examples.orderBy("lot").take(max_candidates)):
        return Detector([], {})
    _, calibration_mask, kinds, labels, features = map(np.array, zip(*rows))
    ensemble, log_odds = fit_boosted_trees(
        features, labels, ~calibration_mask, trees, depth
    )

    thresholds = {}
    for kind in PII_KINDS:
        kind_mask = calibration_mask & (kinds == kind)
        if (
            threshold := calibrate_threshold(
                log_odds[kind_mask], labels[kind_mask], precision
            )
        ) is not None:
            thresholds[kind] = threshold
    return Detector(ensemble, thresholds)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    trees: int,
    depth: int,
) -> tuple[list[Tree], np.ndarray]:
    """Run Newton boosting with logistic loss on the ``train_mask`` rows. Return the trees and all rows' log odds."""
    quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE, endpoint=False)
    splits = [
        (feature, int(threshold))
        for feature, values in enumerate(features.T)
        for threshold in np.unique(np.quantile(values, quantiles, method="lower"))
    ]
    goes_right = np.column_stack(
        [features[:, feature] > threshold for feature, threshold in splits]
    ).astype(np.float32)

    ensemble, log_odds = [], np.zeros(len(labels))
    for _ in range(trees):
        predicted = sigmoid(log_odds)
        derivatives = (
            np.stack([labels - predicted, predicted * (1 - predicted)]) * train_mask
        ).astype(np.float32)
        leaf_index, tree_splits = np.zeros(len(labels), int), []
        for level in range(depth):
            by_leaf = derivatives[:, None, :] * (
                leaf_index == np.arange(2**level)[:, None]
            )
            right = by_leaf @ goes_right
            left = by_leaf.sum(axis=2, keepdims=True) - right
            best = (
                sum(
                    residual**2 / (hessian + _L2_PENALTY)
                    for residual, hessian in (right, left)
                )
                .sum(axis=0)
                .argmax()
            )
            leaf_index = 2 * leaf_index + goes_right[:, best].astype(int)
            tree_splits.append(splits[best])
        residual, hessian = (
            np.bincount(leaf_index, values, 2**depth) for values in derivatives
        )
        leaf_values = _LEARNING_RATE * residual / (hessian + _L2_PENALTY)
        log_odds += leaf_values[leaf_index]
        ensemble.append(Tree(*zip(*tree_splits), leaf_values.tolist()))
    return ensemble, log_odds


def calibrate_threshold(
    log_odds: np.ndarray, labels: np.ndarray, precision: float
) -> float | None:
    """Return the probability threshold that maximises recall at the target precision, or None if it is unreachable.

    The threshold lies halfway, in log odds, between the lowest accepted positive and the next lower score.
    """
    negated_scores, score_index = np.unique(-log_odds, return_inverse=True)
    positives = np.bincount(score_index, labels)
    totals = np.bincount(score_index)
    feasible = np.flatnonzero(
        (positives > 0) & (positives.cumsum() >= precision * totals.cumsum())
    )
    return (
        float(sigmoid(-negated_scores[feasible[-1] : feasible[-1] + 2].mean()))
        if len(feasible)
        else None
    )
