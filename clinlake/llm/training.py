"""Shared classifier training utilities: fold assignment, bounded sampling of labelled texts, and an optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from clinlake.llm.expressions import text_or_empty
from clinlake.sinks.scratch import materialize


def in_fold(folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, is ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``doc_id, label`` row per id, ignoring nulls and labels other than 0 and 1. Conflicts resolve to 1."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    per_label: bool = False,
) -> tuple[pa.Array, np.ndarray]:
    """Collect untruncated texts and their labels, sampled and ordered by a hash of the id.

    The sample is capped at ``max_documents`` and ``max_bytes``, in total or for each label if ``per_label`` is set.
    For duplicate ids, the lexicographically smallest text is used.
    """
    labels = binary_labels(labels).withColumn("lot", xxhash64("doc_id"))
    strata = (
        [labels.filter(col("label") == label) for label in (0, 1)]
        if per_label
        else [labels]
    )
    sampled_labels = reduce(
        DataFrame.union,
        [stratum.orderBy("lot").limit(max_documents) for stratum in strata],
    )

    sampled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = (
        sampled_docs.groupBy("lot", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("bytes", octet_length("text"))
    )
    texts = materialize(texts.filter(col("bytes") <= max_bytes), "examples")
    stratum_window = Window.partitionBy(col("label") * int(per_label)).orderBy("lot")
    within_budget = texts.select(
        "lot", F.sum("bytes").over(stratum_window).alias("total")
    ).filter(col("total") <= max_bytes)
    table = (
        texts.join(broadcast(within_budget), "lot", "left_semi")
        .toArrow()
        .sort_by("lot")
    )
    return table["text"].combine_chunks(), table["label"].to_numpy()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS, starting at zero. ``objective`` returns its value and gradient."""
    x, history = np.zeros(size), deque(maxlen=10)
    value, grad = objective(x)
    for _ in range(max_iter):
        step = -_times_inverse_hessian(grad, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * grad @ step and np.abs(
            step
        ).max() > 1e-12:
            step /= 2
        if value - trial[0] <= 1e-7 * max(abs(value), 1):
            break
        if step @ (trial[1] - grad) > 0:
            history.append((step, trial[1] - grad))
        x, (value, grad) = x + step, trial
    return x


def _times_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    result, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result


def fit_logistic(
    features: np.ndarray, positives: np.ndarray, totals: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit ridge logistic regression on rows that each aggregate ``totals`` examples, ``positives`` of them positive."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        loss = (
            totals @ np.logaddexp(0, log_odds)
            - positives @ log_odds
            + penalty / 2 * weights @ weights
        )
        return (
            loss,
            (totals * sigmoid(log_odds) - positives) @ features + penalty * weights,
        )

    return minimise(objective, features.shape[1])
