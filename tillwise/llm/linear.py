"""Shared utilities for linear text classifiers: sparse features, bounded sampling and L-BFGS."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import stored, utf8_bytes
from tillwise.llm.ragged import Ragged

FEATURES_SCHEMA = "slots array<int>, amounts array<float>"

# Maps parameters to the loss and its gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class Features(NamedTuple):
    """Sparse matrix in CSR layout, with feature indices in ``slots`` and values in ``amounts``.

    A feature index may occur more than once in a row.
    """

    slots: Ragged
    amounts: np.ndarray

    @classmethod
    def of_entries(cls, n_rows: int, *entries: tuple[np.ndarray, ...]) -> "Features":
        """Build a matrix from COO triples of row indices, feature indices and values."""
        row_indices, feature_indices, values = map(np.concatenate, zip(*entries))
        order = np.argsort(row_indices, kind="stable")
        feature_indices = Ragged.by_owner(
            feature_indices[order].astype(np.int32), row_indices[order], n_rows
        )
        return cls(feature_indices, values[order].astype(np.float32))

    @classmethod
    def of_table(cls, table: pa.Table) -> "Features":
        return cls(
            Ragged.of_lists(table["slots"]), Ragged.of_lists(table["amounts"]).values
        )

    def columns(self) -> dict[str, pa.Array]:
        values = self.slots.holding(self.amounts)
        return {"slots": self.slots.to_lists(), "amounts": values.to_lists()}

    def times(self, weights: np.ndarray) -> np.ndarray:
        non_empty = self.slots.lengths > 0
        terms = weights[self.slots.values]
        terms *= self.amounts
        sums = np.zeros(self.slots.rows)
        sums[non_empty] = np.add.reduceat(terms, self.slots.offsets[:-1][non_empty])
        return sums

    def transposed_times(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        terms = np.repeat(row_weights, self.slots.lengths)
        terms *= self.amounts
        sums = np.zeros(n_features)
        np.add.at(sums, self.slots.values, terms)
        return sums


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threading is slower here and affects rounding."""
    return np.einsum("i,i", left, right)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``limit`` documents, sampled by id hash.

    Only the sampled ids are broadcast, so the corpus is scanned but not shuffled. Null labels are
    ignored. If an id has multiple labels or texts, the maximum is used.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", utf8_bytes("text").alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return stored(texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")))


def minimise(
    objective: Objective, initial_params: np.ndarray, steps: int = 100
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search (Nocedal, 1980)."""
    params, (loss, grad) = initial_params, objective(initial_params)
    history = deque(maxlen=8)
    for _ in range(steps):
        update = -_apply_inverse_hessian(grad, history)
        for _ in range(30):
            new_loss, new_grad = objective(params + update)
            if new_loss <= loss + 1e-4 * dot(grad, update):
                break
            update /= 2
        if not loss - new_loss > 1e-7 * max(abs(loss), 1):
            break
        if dot(update, grad_diff := new_grad - grad) > 0:
            history.append((update, grad_diff))
        params = params + update
        loss = new_loss
        grad = new_grad
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return grad / max(dot(grad, grad) ** 0.5, 1)
    direction, alphas = grad.copy(), []
    for update, grad_diff in reversed(history):
        alphas.append(dot(update, direction) / dot(update, grad_diff))
        direction -= alphas[-1] * grad_diff
    update, grad_diff = history[-1]
    direction *= dot(update, grad_diff) / dot(grad_diff, grad_diff)
    for (update, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - dot(grad_diff, direction) / dot(update, grad_diff)
        ) * update
    return direction
