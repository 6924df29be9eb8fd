"""Fair rent model: market-wide coefficients for size, amenities and time, plus an intercept (level) per area.

The coefficients are estimated from within-area variation, so that expensive areas with large homes
do not confound the effect of size. Area intercepts are shrunk towards the market intercept, more
strongly for areas with fewer listings. Unseen areas fall back to the market intercept.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.models.regression import compute_group_moments, solve_ridge
from rentroll.models.storage import record_metrics
from rentroll.sources.scratch import materialize
from rentroll.sources.warehouse import Warehouse

_FEATURES = {
    "log_sqm": "ln(sqm)",
    "log_rooms": "log1p(rooms)",
    "garage": "double(has_garage)",
    "cave": "double(is_cave)",
    "lift": "double(has_lift)",
    "years": "unix_date(date(first_seen)) / 365.25D",
}
_MARKET_LEVEL = "market_level"
_AREA_LEVEL = "area_level"
_RIDGE_PENALTY = 1.0
# Shrinkage strength: the market intercept counts as this many listings in each area.
_MARKET_WEIGHT = 1.0


def train(warehouse: Warehouse, listings: DataFrame) -> None:
    """Fit the model in one pass over ``listings`` and overwrite the ``rent_model`` table."""
    num_vars = len(_FEATURES) + 1
    moments = materialize(
        compute_group_moments(
            listings, "freguesia", [*map(F.expr, _FEATURES.values()), F.log("price")]
        )
    )
    market = moments.agg(
        F.sum("listings").alias("listings"),
        F.array(
            *[
                F.expr(f"sum(means[{i}] * listings) / sum(listings)")
                for i in range(num_vars)
            ]
        ).alias("means"),
        F.array(
            *[F.expr(f"sum(scatter[{i}])") for i in range(num_vars * num_vars)]
        ).alias("scatter"),
    ).first()
    if not market.listings:
        raise ValueError("there are no listings to learn rents from")
    slopes = solve_ridge(
        np.reshape(market.scatter, (num_vars, num_vars)), _RIDGE_PENALTY
    ).tolist()
    market_level = market.means[-1] - float(np.dot(slopes, market.means[:-1]))

    raw_level = F.col("means")[num_vars - 1] - sum(
        F.col("means")[i] * slope for i, slope in enumerate(slopes)
    )
    shrunk_level = (raw_level * F.col("listings") + market_level * _MARKET_WEIGHT) / (
        F.col("listings") + _MARKET_WEIGHT
    )
    global_params = {
        **dict(zip(_FEATURES, slopes, strict=True)),
        _MARKET_LEVEL: market_level,
    }
    global_terms = F.explode(
        F.create_map(*[F.lit(item) for pair in global_params.items() for item in pair])
    )
    warehouse["rent_model"].replace(
        moments.select(
            F.lit(_AREA_LEVEL).alias("term"), shrunk_level.alias("value"), "freguesia"
        ).union(
            warehouse.spark.range(1, numPartitions=1).select(global_terms, F.lit(None))
        )
    )


def predict(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Add ``predicted_price`` to ``listings`` using the stored model. The listings' own prices are not used."""
    model = warehouse.read("rent_model")
    global_params = dict(
        model.filter(F.col("term") != _AREA_LEVEL).select("term", "value").collect()
    )
    area_levels = model.filter(F.col("term") == _AREA_LEVEL).selectExpr(
        "freguesia", "value AS level"
    )
    log_rent = F.coalesce("level", F.lit(global_params[_MARKET_LEVEL]))
    for term, expression in _FEATURES.items():
        log_rent += F.expr(expression) * global_params[term]
    predicted_price = F.exp(log_rent).alias("predicted_price")
    return listings.join(area_levels, "freguesia", "left").select(
        *listings.columns, predicted_price
    )


def evaluate(warehouse: Warehouse, training: DataFrame, predictions: DataFrame) -> None:
    """Record the median relative error of the model and of a baseline that always predicts the training median."""
    estimates = {
        "model_error": F.col("predicted_price"),
        "baseline_error": training.select(F.percentile_approx("price", 0.5)).scalar(),
    }
    errors = predictions.select(
        *[
            F.abs(value / F.col("price") - 1).alias(name)
            for name, value in estimates.items()
        ]
    )
    medians = errors.agg(
        *[F.percentile_approx(name, 0.5).alias(name) for name in estimates]
    ).first()
    record_metrics(warehouse, "rent_model_scores", medians.asDict())
