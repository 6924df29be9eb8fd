"""Shared classifier training utilities: bounded sampling of labelled texts, a sparse matrix and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.llm.batches import Columns, map_slices, sizes_to_offsets

_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``height`` rows, in coordinate (COO) format and sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, height: int, rows: np.ndarray, columns: np.ndarray
    ) -> "SparseRows":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        packed_indices, counts = np.unique(rows << 32 | columns, return_counts=True)
        return cls(height, packed_indices >> 32, packed_indices & 0xFFFFFFFF, counts)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, weights[self.columns] * self.values, self.height)

    def transposed_times(self, residuals: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(
            self.columns, residuals[self.rows] * self.values, num_columns
        )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of at most ``max_rows`` documents, sampled by a hash of their id.

    Null labels and ids are skipped. Ids are deduplicated, keeping the highest label and the last text in sort order.
    """
    labels_df = (
        labels.filter(F.isnotnull(label_col))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    matched_labels_df = labels_df.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = matched_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    repartitioned_df = texts_df.repartition(
        documents.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
    return repartitioned_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def collect_features(
    sample_df: DataFrame, feature_fn: Callable[[pa.Array], SparseRows]
) -> tuple[SparseRows, np.ndarray]:
    """Featurize :func:`sample_labelled_documents` output on the executors and collect features and labels in id order."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features = feature_fn(batch["text"])
        offsets = sizes_to_offsets(
            np.bincount(features.rows, minlength=features.height)
        )
        columns, values = (
            pa.ListArray.from_arrays(offsets, entries)
            for entries in (features.columns, features.values)
        )
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "columns": columns,
            "values": values,
        }

    schema = "doc_id bigint, label int, columns array<int>, values array<float>"
    table = map_slices(sample_df, featurize_batch, schema).toArrow().sort_by("doc_id")
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    coo_arrays = (
        array.to_numpy()
        for array in (
            columns.value_parent_indices(),
            columns.flatten(),
            values.flatten(),
        )
    )
    return SparseRows(len(table), *coo_arrays), table["label"].to_numpy()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize with L-BFGS (Nocedal, 1980) and backtracking line search. ``objective`` returns the loss and gradient."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction *= (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / (1 + np.linalg.norm(gradient))
        )
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) > 1e-12:
            history.append((direction, trial[1] - gradient))
        params = params + direction
        improvement = loss - trial[0]
        loss, gradient = trial
        if improvement <= 1e-8 * (1 + abs(loss)):
            break
    return params
