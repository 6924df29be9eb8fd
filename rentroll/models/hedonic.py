"""Per-area hedonic regression, with interpretable coefficients for floor area, rooms and each amenity."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.models.regression import compute_group_moments, solve_ridge
from rentroll.sources.catalog import TABLES
from rentroll.sources.warehouse import Warehouse

_FEATURES = {
    "b_log_sqm": "ln(sqm)",
    "b_rooms": "rooms",
    "b_garage": "has_garage",
    "b_cave": "is_cave",
    "b_lift": "has_lift",
}


def fit(
    warehouse: Warehouse,
    listings: DataFrame,
    min_listings: int = 30,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit, store and return a ridge regression of log rent for each area with at least ``min_listings`` listings.

    The intercept is not penalised. Each area's listings are pre-aggregated into a small scatter matrix
    before the shuffle, regardless of the area's size, and the matrices are solved in batches.
    """
    num_vars = len(_FEATURES) + 1

    def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scatter = np.stack(batch["scatter"]).reshape(-1, num_vars, num_vars)
            means = np.stack(batch["means"])
            slopes = solve_ridge(scatter, penalty)
            squared_errors = scatter[:, -1, -1] - (
                slopes * (scatter[:, :-1, -1] + penalty * slopes)
            ).sum(axis=1)
            yield batch[["freguesia", "listings"]].assign(
                intercept=means[:, -1] - (slopes * means[:, :-1]).sum(axis=1),
                **dict(zip(_FEATURES, slopes.T, strict=True)),
                rmse=np.sqrt(squared_errors.clip(0) / batch["listings"]),
            )

    moments = compute_group_moments(
        listings, "freguesia", [*map(F.expr, _FEATURES.values()), F.log("price")]
    )
    fitted = moments.where(F.col("listings") >= min_listings).mapInPandas(
        solve_batches, TABLES["hedonic_coefficients"].schema
    )
    return warehouse["hedonic_coefficients"].replace(fitted)
