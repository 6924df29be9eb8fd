"""A market-wide repeat-rent index that controls for listing quality.

Log rent is modelled with listing and month fixed effects. Subtracting each listing's mean removes the
listing effects and leaves one normal equation per month. Spark aggregates those equations; their number
depends only on the length of the history, so NumPy can solve them exactly on the driver.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rentroll.sources.scratch import materialize


def repeat_index(monthly: DataFrame) -> DataFrame:
    """Return each month's rent index (first month = 100) and its number of listings that also appear in another month.

    The index is null for a month that is not connected to the first by a chain of shared listings.
    """
    equations = materialize(_build_normal_equations(monthly))
    index_by_month = _solve_index(equations.collect())
    lookup = F.create_map(
        *[F.lit(item) for pair in index_by_month.items() for item in pair]
    ).cast("map<date, double>")
    return equations.filter(F.col("month") == F.col("other_month")).select(
        "month", "listings", F.try_element_at(lookup, "month").alias("rent_index")
    )


def _build_normal_equations(monthly: DataFrame) -> DataFrame:
    """Return one row per pair of months that share listings, pre-aggregating listings with the same set of months."""
    return (
        monthly.withColumn("y", F.log("price"))
        .groupBy("listing_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("month", "y"))).alias("seen"),
            F.avg("y").alias("mean_y"),
        )
        .filter(F.size("seen") > 1)
        .select(F.col("seen.month").alias("months"), "mean_y", F.inline("seen"))
        .groupBy("months", "month")
        .agg(
            F.count("*").alias("listings"),
            F.sum(F.col("y") - F.col("mean_y")).alias("residual"),
        )
        .withColumn("other_month", F.explode("months"))
        .groupBy("month", "other_month")
        .agg(
            F.sum("listings").alias("listings"),
            F.sum("residual").alias("residual"),
            F.sum(F.col("listings") / F.size("months")).alias("overlap"),
        )
    )


def _solve_index(equations: list[Row]) -> dict[date, float]:
    months = sorted({row.month for row in equations})
    month_to_idx = {month: i for i, month in enumerate(months)}
    matrix = np.zeros((len(months), len(months)))
    residuals = np.zeros(len(months))
    for row in equations:
        i = month_to_idx[row.month]
        matrix[i, month_to_idx[row.other_month]] -= row.overlap
        if row.month == row.other_month:
            matrix[i, i] += row.listings
            residuals[i] = row.residual

    connected = np.arange(len(months)) == 0
    while ((reachable := connected | matrix[connected].any(axis=0)) != connected).any():
        connected = reachable
    non_base = np.flatnonzero(connected)[1:]
    effects = np.zeros(len(months))
    effects[non_base] = np.linalg.solve(
        matrix[np.ix_(non_base, non_base)], residuals[non_base]
    )
    return {
        months[i]: float(100 * np.exp(effects[i])) for i in np.flatnonzero(connected)
    }
