"""Asking price history as versions with validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentroll.functions.dates import epoch_minutes
from rentroll.operators.running import build_skewed_key_filter, with_running


def price_points(observations: DataFrame) -> DataFrame:
    """Return one price per listing and timestamp, keeping the highest if a page showed several."""
    return observations.groupBy("listing_id", "scraped_at").agg(
        F.max("price").alias("price")
    )


def build_price_versions(points: DataFrame) -> DataFrame:
    """Collapse each listing's consecutive price points with the same price into one version row.

    A version is valid from its first point until the next version starts, regardless of gaps between points.
    ``points`` is scanned more than once, so it should be materialized.
    """
    is_skewed = build_skewed_key_filter(points, ["listing_id"])
    if is_skewed is None:
        return _build_versions_single_shuffle(points)
    return _build_versions_single_shuffle(points.filter(~is_skewed)).union(
        _build_versions_skew_safe(points.filter(is_skewed))
    )


def _build_versions_single_shuffle(points: DataFrame) -> DataFrame:
    listing_window = Window.partitionBy("listing_id")
    ordered_window = listing_window.orderBy("scraped_at")
    with_previous = points.withColumns(
        {
            "previous_price": F.lag("price").over(ordered_window),
            "preceded_at": F.lag("scraped_at").over(ordered_window),
            "final_at": F.max("scraped_at").over(listing_window),
        }
    )
    return with_previous.filter("NOT previous_price <=> price").select(
        "listing_id",
        F.row_number().over(ordered_window).alias("version_no"),
        "price",
        "previous_price",
        F.col("scraped_at").alias("valid_from"),
        F.coalesce(F.lead("preceded_at").over(ordered_window), "final_at").alias(
            "last_seen"
        ),
        F.lead("scraped_at").over(ordered_window).alias("valid_to"),
    )


def _build_versions_skew_safe(points: DataFrame) -> DataFrame:
    window_args = (["listing_id"], "scraped_at", epoch_minutes("scraped_at"))
    with_previous = with_running(
        points,
        *window_args,
        before={"previous": ("max", F.struct("scraped_at", "price"))},
        after={"final_at": ("max", F.col("scraped_at"))},
    )
    version_starts = with_running(
        with_previous.filter("NOT previous.price <=> price"),
        *window_args,
        before={"earlier_versions": ("sum", F.lit(1))},
        after={
            "next": (
                "min",
                F.struct(
                    "scraped_at", F.col("previous.scraped_at").alias("preceded_at")
                ),
            )
        },
    )
    return version_starts.selectExpr(
        "listing_id",
        "int(earlier_versions + 1) AS version_no",
        "price",
        "previous.price AS previous_price",
        "scraped_at AS valid_from",
        "coalesce(next.preceded_at, final_at, scraped_at) AS last_seen",
        "next.scraped_at AS valid_to",
    )
