"""Listing tag analysis: frequency, rent statistics and co-occurrence."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.operators.market import rent_aggregates
from rentroll.sources.scratch import materialize


def listing_tags(raw_df: DataFrame) -> DataFrame:
    """Return the distinct (``listing_id``, ``tag``) pairs across all raw rows, with tags lowercased."""
    return (
        raw_df.select(F.col("id").alias("listing_id"), F.explode("tags").alias("tag"))
        .filter(F.col("tag") != "")
        .withColumn("tag", F.lower("tag"))
        .distinct()
    )


def summarize_tags(current_df: DataFrame, tags_df: DataFrame) -> DataFrame:
    """Compute the listing count, share of the area's listings and rent aggregates per area and tag."""
    listings_df = materialize(
        current_df.select("listing_id", "freguesia", "price", "sqm")
    )
    area_counts_df = listings_df.groupBy("freguesia").agg(
        F.count("*").alias("area_listings")
    )
    return (
        tags_df.join(listings_df, "listing_id")
        .groupBy("freguesia", "tag")
        .agg(F.count("*").alias("listings"), *rent_aggregates())
        .join(area_counts_df, "freguesia")
        .selectExpr(
            "freguesia",
            "tag",
            "listings",
            "listings / area_listings AS share",
            "avg_price",
            "price_per_sqm",
        )
    )


def find_frequent_tag_sets(
    listings_df: DataFrame, tags_df: DataFrame, support_denominator: int = 500
) -> DataFrame:
    """Find frequent tag itemsets of any size with a support of at least ``1 / support_denominator``.

    ``lift_ratio`` is the observed support divided by the support expected if the tags were independent.
    Infrequent tags cannot appear in a frequent itemset, so they are pruned before baskets are built.
    """
    listing_ids_df = materialize(listings_df.select("listing_id").distinct())
    listing_count = listing_ids_df.count()
    min_count = max(1, -(-listing_count // support_denominator))
    listing_tags_df = materialize(
        tags_df.join(listing_ids_df, "listing_id", "left_semi")
    )
    frequent_tags_df = materialize(
        listing_tags_df.groupBy("tag")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") >= min_count)
    )
    baskets_df = materialize(
        listing_tags_df.join(frequent_tags_df, "tag", "left_semi")
        .groupBy("listing_id")
        .agg(F.collect_list("tag").alias("items"))
    )
    # Subtract 0.5 so that floating-point rounding cannot change the effective minimum count.
    min_support = min(1.0, (min_count - 0.5) / max(1, baskets_df.count()))
    itemsets_df = FPGrowth(minSupport=min_support).fit(baskets_df).freqItemsets
    return (
        itemsets_df.select(
            F.sort_array("items").alias("tag_set"),
            "freq",
            F.explode("items").alias("tag"),
        )
        .join(frequent_tags_df, "tag")
        .groupBy("tag_set", F.col("freq").alias("listings"))
        .agg(F.product(F.col("holders") / listing_count).alias("by_chance"))
        .withColumn("support", F.col("listings") / listing_count)
        .selectExpr(
            "tag_set", "listings", "support", "support / by_chance AS lift_ratio"
        )
    )
