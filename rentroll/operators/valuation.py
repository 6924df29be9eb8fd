"""Compare listings with their peer group to find outliers, best-value listings and comparables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.functions.grouping import window_by
from rentroll.operators.market import compute_rent_quartiles, rent_per_sqm
from rentroll.sources.catalog import FLAG_COLUMNS
from rentroll.sources.scratch import materialize


def find_rent_outliers(
    current_df: DataFrame, iqr_multiplier: float = 1.5, min_listings: int = 8
) -> DataFrame:
    """Return listings whose rent is more than ``iqr_multiplier`` IQRs below their peer group's Q1 or above its Q3."""
    peer_cols = ["freguesia", "rooms"]
    listings_df = materialize(current_df.select("listing_id", *peer_cols, "price"))
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    fences_df = materialize(
        compute_rent_quartiles(listings_df)
        .filter(F.col("listings") >= min_listings)
        .select(
            *peer_cols,
            (F.col("q1") - margin).alias("low_fence"),
            (F.col("q3") + margin).alias("high_fence"),
        )
    )
    outlier_side = F.when(F.col("price") < F.col("low_fence"), "low").when(
        F.col("price") > F.col("high_fence"), "high"
    )
    return (
        listings_df.join(fences_df, peer_cols)
        .select(
            *listings_df.columns, "low_fence", "high_fence", outlier_side.alias("side")
        )
        .filter(F.isnotnull("side"))
    )


def find_best_value_listings(monthly_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` listings with the lowest rent per square metre for each area, month and room count.

    Listings with a placeholder price or floor area are excluded. Spark applies the rank limit in each task
    before the shuffle, so even a large area shuffles few rows.
    """
    group_cols = ["freguesia", "month", "rooms"]
    rank_window = window_by(*group_cols).orderBy("price_per_sqm", "price", "listing_id")
    return (
        monthly_df.filter((F.col("price") >= 100) & (F.col("sqm") <= 1000))
        .withColumn("price_per_sqm", rent_per_sqm())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(*group_cols, "place", "listing_id", "price", "sqm", "price_per_sqm")
    )


def find_comparables(current_df: DataFrame, k: int = 5) -> DataFrame:
    """Find each listing's ``k`` nearest peers by floor area and derive a suggested rent from them.

    Peers have the same area, room count and amenities; ties are broken by the smaller id. The result is
    exact without a pairwise self-join: only the first ``k + 1`` ids of each floor area can be selected,
    and only from the ``k`` nearest floor areas on either side. This candidate list is built once per
    floor area, and each listing is then excluded from its own comparables.
    """
    peer_cols = ["freguesia", "rooms", *FLAG_COLUMNS]
    listings_df = materialize(
        current_df.select("listing_id", *peer_cols, "sqm", "price"), compress=True
    )
    id_window = window_by(*peer_cols, "sqm").orderBy("listing_id")
    nearby_sqm_window = window_by(*peer_cols).orderBy("sqm").rowsBetween(-k, k)

    def with_distance(peer: Column) -> Column:
        fields = [peer[name].alias(name) for name in ("listing_id", "price", "sqm")]
        return F.struct(F.abs(peer["sqm"] - F.col("sqm")).alias("distance"), *fields)

    def sum_candidates(field: str) -> Column:
        """Return a struct with ``field`` summed over all candidates and over the first ``k``."""
        sum_all, sum_first_k = (
            f"aggregate(slice(nearest.{field}, 1, {n}), 0D, (a, b) -> a + b)"
            for n in (k + 1, k)
        )
        return F.expr(
            f"struct({sum_all} AS whole, {sum_first_k} AS first) AS {field}_sums"
        )

    def sum_comparables(field: str) -> Column:
        """Sum ``field`` over a listing's comparables, excluding the listing itself."""
        return F.expr(
            f"if(array_contains(ids, listing_id), {field}_sums.whole - {field}, {field}_sums.first)"
        )

    candidates_df = materialize(
        listings_df.withColumn("place", F.row_number().over(id_window))
        .filter(F.col("place") <= k + 1)
        .groupBy(*peer_cols, "sqm")
        .agg(F.collect_list(F.struct("listing_id", "price", "sqm")).alias("firsts"))
        .withColumn(
            "nearby", F.flatten(F.collect_list("firsts").over(nearby_sqm_window))
        )
        .withColumn(
            "nearest",
            F.slice(F.sort_array(F.transform("nearby", with_distance)), 1, k + 1),
        )
        .select(
            *peer_cols,
            "sqm",
            F.col("nearest.listing_id").alias("ids"),
            sum_candidates("price"),
            sum_candidates("sqm"),
        )
    )
    return listings_df.join(candidates_df, [*peer_cols, "sqm"]).select(
        "listing_id",
        "price",
        F.slice(F.array_remove("ids", F.col("listing_id")), 1, k).alias(
            "comparable_ids"
        ),
        F.try_divide(
            F.col("sqm") * sum_comparables("price"), sum_comparables("sqm")
        ).alias("suggested_price"),
    )
