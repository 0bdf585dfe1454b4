"""Shared classifier training utilities: bounded stratified sampling and an L-BFGS optimizer."""

from collections import Counter, deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from innledger.scratch import materialize, materialize_with_count

LBFGS_HISTORY_SIZE = 8


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    *columns: str,
) -> list[dict]:
    """Collect a stratified sample with each document's ``label``, full ``text`` and ``columns``.

    ``labels`` must have ``doc_id`` and ``label`` columns. The ``max_documents`` and ``max_bytes``
    limits are split equally across labels. Sampling is by text hash, so duplicates count once and
    the result is independent of ids and partitioning. Rows with no id, text or label are skipped.
    """
    hashed_docs = documents.select(
        "doc_id", "text", *columns, xxhash64("text").alias("draw")
    )
    candidates = materialize(
        hashed_docs.select("doc_id", "draw", octet_length("text").alias("size"))
        .filter(col("size") > 0)
        .join(labels.select("doc_id", "label").dropna().distinct(), "doc_id")
        .groupBy("label", "draw")
        .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
    )
    class_sizes, class_count = materialize_with_count(
        candidates.groupBy("label").count()
    )
    if class_count > max_documents:
        raise ValueError(
            f"There are more labels than the {max_documents} documents allowed"
        )

    # Hashes are uniform, so quantile times class size estimates a row's rank within its class.
    quantile = col("draw") / 2.0**64 + 0.5
    with_class_sizes = candidates.join(broadcast(class_sizes), "label")
    bytes_by_label, sampled_rows = Counter(), []
    for row in with_class_sizes.orderBy(quantile * col("count"), "draw", "label").take(
        max_documents
    ):
        if bytes_by_label[row.label] + row.size <= max_bytes / class_count:
            bytes_by_label[row.label] += row.size
            sampled_rows.append(row)
    if not sampled_rows:
        return []

    for name in ("doc_id", "draw"):
        hashed_docs = hashed_docs.filter(
            f"{name} IN ({', '.join(str(int(row[name])) for row in sampled_rows)})"
        )
    docs_by_hash = {
        row.draw: row.asDict() for row in hashed_docs.dropDuplicates(["draw"]).collect()
    }
    return [docs_by_hash[row.draw] | {"label": row.label} for row in sampled_rows]


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimize a convex ``objective``, which returns its value and gradient, using L-BFGS."""
    x = x0
    value, gradient = objective(x)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction = -_inverse_hessian_times(gradient, history)
        slope = gradient @ direction
        if -slope <= 1e-7 * max(1.0, abs(value)):
            break
        for step_size in 0.5 ** np.arange(30):
            step = step_size * direction
            next_value, next_gradient = objective(x + step)
            if next_value <= value + 1e-4 * step_size * slope:
                break
        else:
            break
        if step @ (grad_delta := next_gradient - gradient) > 0:
            history.append((step, grad_delta))
        x = x + step
        value = next_value
        gradient = next_gradient
    return x


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        result += (alphas.pop() - grad_delta @ result / (step @ grad_delta)) * step
    return result
