"""Training utilities shared by the two classifiers: bounded sampling of labelled texts and numerical optimisation."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.expressions import columns
from meterlake.llm.frames import store_and_measure


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_documents`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, and those with no matching document, are
    ignored. Rows are deduplicated by id, keeping the maximum label and the maximum text.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*columns(label="max(int(label))"))
    )
    matched_labels = valid_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = sample_by_hash(matched_labels, "doc_id", max_documents)
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(*columns(text="max(text)"))


def sample_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the smallest hashes of the ``key`` columns.

    Rows are pre-filtered by a hash threshold, so the final step merges a small multiple of ``limit`` rows in total
    rather than ``limit`` rows from every partition.
    """
    materialized, metrics = store_and_measure(df, rows="count(*)")
    hash_fraction = F.expr(f"shiftrightunsigned(xxhash64({key}), 11) / pow(2, 53)")
    return (
        materialized.filter(hash_fraction * metrics["rows"] < 2 * limit + 100)
        .orderBy(hash_fraction)
        .limit(limit)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int = 80,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. ``objective`` must return its value and gradient."""
    x = x0
    value, gradient = objective(x)
    history = deque(maxlen=20)
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(gradient, history)
        step = 1.0
        while (trial := objective(x + step * direction))[0] > value + 1e-4 * step * (
            gradient @ direction
        ):
            step /= 4
            if step < 1e-10:
                return x
        delta_x = step * direction
        delta_grad = trial[1] - gradient
        improvement = value - trial[0]
        x, (value, gradient) = x + delta_x, trial
        if improvement <= 1e-7 * max(1.0, abs(value)):
            break
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    vector, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ vector / (delta_x @ delta_grad))
        vector -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    vector *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        vector += (alpha - delta_grad @ vector / (delta_x @ delta_grad)) * delta_x
    return vector
