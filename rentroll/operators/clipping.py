"""Outlier-resistant average rents, computed by iterative sigma clipping."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.operators.report import amenity_filter
from rentroll.sources.scratch import materialize


def summarise_clipped_rents(mart: DataFrame, num_stddevs: int = 4) -> DataFrame:
    """Return each area's mean rent after iteratively removing prices over ``num_stddevs`` standard deviations from it.

    The mart is scanned once and aggregated to a count per area and price. Each iteration uses those counts
    and only processes areas that still have outliers. ``rounds`` is the number of iterations an area needed.
    """
    price_counts = materialize(
        mart.filter(amenity_filter() & F.isnotnull("price"))
        .groupBy(F.col("geojson_name").alias("freguesia"), "price")
        .agg(F.count("*").cast("decimal(14, 0)").alias("copies"))
    )
    has_outlier = _is_outlier("lowest", num_stddevs) | _is_outlier(
        "highest", num_stddevs
    )
    # The prices retained by earlier iterations form a contiguous range, so the counts never need rewriting.
    is_inlier = F.expr("price BETWEEN lowest AND highest") & ~_is_outlier(
        "price", num_stddevs
    )
    iterations = [_compute_moments(price_counts)]
    while not (unconverged := iterations[-1].filter(has_outlier)).isEmpty():
        iterations.append(
            _compute_moments(
                price_counts.join(unconverged, "freguesia").filter(is_inlier)
            )
        )
    return (
        reduce(
            DataFrame.union,
            [
                moments.withColumn("passes", F.lit(i))
                for i, moments in enumerate(iterations)
            ],
        )
        .groupBy("freguesia")
        .agg(
            F.max_by("mean", "passes").alias("avg_price"),
            F.min("n").cast("long").alias("kept_rows"),
            (F.max("n") - F.min("n")).cast("long").alias("removed_rows"),
            F.max("passes").alias("rounds"),
        )
    )


def _compute_moments(price_counts: DataFrame) -> DataFrame:
    """Compute each area's exact sum and sum of squares of prices about an integer ``centre`` near the mean."""
    return materialize(
        price_counts.groupBy("freguesia")
        .agg(
            F.sum("copies").alias("n"),
            F.sum(F.expr("copies * price")).alias("total"),
            F.sum(F.expr("copies * price * price")).alias("raw_squares"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
        .selectExpr(
            "*",
            "total div n AS centre",
            "total % n AS excess",
            "double(total) / double(n) AS mean",
        )
        .withColumn("squares", F.expr("raw_squares - centre * (total + excess)"))
    )


def _is_outlier(price_col: str, num_stddevs: int) -> Column:
    """Evaluate ``(price - mean)^2 > num_stddevs^2 * variance`` in exact integer arithmetic.

    Prices can fall exactly on the threshold (e.g. one different price among sixteen equal ones), where
    floating-point error would decide the result. With ``mean = centre + excess / n``, both sides are
    multiplied by ``n``; the one remaining fraction can be rounded up without changing the outcome.
    """
    threshold_sq = int(num_stddevs) ** 2
    offset = f"({price_col} - centre)"
    ceil_term = f"(({threshold_sq + 1} * excess * excess + n - 1) div n)"
    return F.expr(
        f"n * {offset} * {offset} - 2 * {offset} * excess + {ceil_term} > {threshold_sq} * squares"
    )
