"""Least squares from sufficient statistics. Spark aggregates the cross products, so NumPy only sees small matrices."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_group_moments(
    df: DataFrame, key: str, variables: Sequence[Column]
) -> DataFrame:
    """Return the row count (``listings``), variable ``means`` and flattened, centred ``scatter`` matrix per key."""
    indexes = range(len(variables))
    projected = df.select(
        key,
        *[
            variable.cast("double").alias(f"v{i}")
            for i, variable in enumerate(variables)
        ],
    )
    means = ", ".join(f"avg(v{i})" for i in indexes)
    scatter = ", ".join(
        f"sum(v{min(i, j)} * v{max(i, j)}) - sum(v{i}) * sum(v{j}) / count(*)"
        for i in indexes
        for j in indexes
    )
    return projected.groupBy(key).agg(
        F.count("*").alias("listings"),
        F.expr(f"array({means}) AS means"),
        F.expr(f"array({scatter}) AS scatter"),
    )


def solve_ridge(scatter: np.ndarray, penalty: float) -> np.ndarray:
    """Return the ridge coefficients of the last variable on the others, for one scatter matrix or a batch of them."""
    penalised_gram = scatter[..., :-1, :-1] + penalty * np.eye(scatter.shape[-1] - 1)
    return np.linalg.solve(penalised_gram, scatter[..., :-1, -1:])[..., 0]
