"""Shared classifier training utilities: bounded sampling of labelled texts and L-BFGS."""

from collections import Counter, deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tallymill.arguments import require_positive
from tallymill.llm.rows import quoted_col, clean_text_col
from tallymill.plans.scratch import materialize
from tallymill.plans.shaping import create_local_df

_SAMPLE_HASH_RANGE = 1 << 52
_LBFGS_HISTORY_SIZE = 10
_MIN_STEP_SIZE = 1e-8


class Sample(NamedTuple):
    """Deterministically shuffled texts, their labels, and per-class row counts before sampling."""

    texts: pa.Array
    labels: np.ndarray
    class_rows: tuple[int, int]


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    *,
    key: str,
    text: str,
    max_rows: int,
    max_bytes: int,
    balanced: bool = False,
) -> Sample:
    """Sample up to ``max_rows`` distinct labelled texts, totalling at most ``max_bytes``.

    Texts are never truncated. ``balanced`` allocates half of each limit to each class. Labels other
    than 0 and 1, null keys and keys with conflicting labels are excluded. The sample is independent
    of row order and partitioning. Keys are sampled first, so only the sampled texts are shuffled.
    """
    require_positive(max_rows=max_rows, max_bytes=max_bytes)
    texts_df = docs.select(
        quoted_col(key).alias("key"), clean_text_col(text).alias("text")
    )
    valid_df = materialize(
        _get_unanimous_labels(labels, key, label).join(texts_df, "key", "left_semi")
    )
    class_counts = tuple(
        valid_df.agg(*(count_if(col("label") == c) for c in (0, 1))).first()
    )

    population_sizes = (
        [2 * count for count in class_counts] if balanced else [sum(class_counts)] * 2
    )
    rank = (
        pmod(xxhash64("key"), lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
        * lit(population_sizes)[col("label")]
    )
    keys_df = valid_df.filter(rank < max_rows).orderBy(rank, "key").limit(max_rows)
    sampled_df = texts_df.join(broadcast(keys_df), "key").select("text", "label")
    sampled_df = materialize(sampled_df.withColumn("draw", xxhash64("text", "label")))

    selected_hashes = _select_within_byte_budget(
        sampled_df, max_rows, max_bytes, balanced
    )
    selected_df = create_local_df(
        docs.sparkSession, {"draw": selected_hashes}, "draw bigint"
    )
    table = (
        sampled_df.join(broadcast(selected_df), "draw")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return Sample(
        table["text"].combine_chunks(), table["label"].to_numpy(), class_counts
    )


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iterations: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise ``objective``, which returns its value and gradient, using L-BFGS."""
    x, history = x0, deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(x)
    for _ in range(max_iterations):
        direction = -_lbfgs_direction(gradient, history)
        step_size = 1.0
        while True:
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
            step_size /= 2
            if step_size < _MIN_STEP_SIZE:
                return x
        delta_x = step_size * direction
        delta_grad = new_gradient - gradient
        improvement = value - new_value
        if delta_x @ delta_grad > 1e-12:
            history.append((delta_x, delta_grad))
        x = x + delta_x
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * max(abs(value), 1.0):
            break
    return x


def _get_unanimous_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    numeric_df = labels.select(
        quoted_col(key).alias("key"),
        quoted_col(label).try_cast("double").alias("label"),
    )
    means_df = (
        numeric_df.filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(avg("label").alias("label"))
    )
    return means_df.filter(col("label").isin(0, 1)).withColumn(
        "label", col("label").cast("int")
    )


def _select_within_byte_budget(
    sampled_df: DataFrame, max_rows: int, max_bytes: int, balanced: bool
) -> list[int]:
    """Greedily select ``draw`` hashes in order within the byte budget (per class if balanced)."""
    sizes_df = sampled_df.select("draw", "label", octet_length("text")).distinct()
    budget = max_bytes // 2 if balanced else max_bytes
    used_bytes = Counter()
    selected_hashes = []
    for row_hash, label, size in sizes_df.orderBy("draw").limit(max_rows).collect():
        budget_key = label if balanced else None
        if used_bytes[budget_key] + size <= budget:
            used_bytes[budget_key] += size
            selected_hashes.append(row_hash)
    return selected_hashes


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        direction += (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
    return direction
