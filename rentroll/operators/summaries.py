"""Compact summaries of the full history: distinct-count sketches, approximate percentiles and a stratified sample."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.functions.dates import month_index, truncate_to_month
from rentroll.functions.grouping import window_by
from rentroll.operators.prefilter import build_bitmap_filter
from rentroll.operators.report import amenity_filter
from rentroll.sources.catalog import FLAG_COLUMNS
from rentroll.sources.scratch import frees_its_steps, materialize

# 2^15 registers: at most 32 KB per sketch, and a standard error of about 0.6%.
_SKETCH_BITS = 15
# A percentile's rank error is at most 1/500 of its group's row count.
_PERCENTILE_ACCURACY = 500
_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_BUCKETS_PER_SAMPLE = 32


def listing_sketches(raw_df: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog ``sketch`` of listing ids per area and month."""
    return (
        raw_df.filter((F.col("id") != "") & F.isnotnull("freguesia"))
        .groupBy("freguesia", truncate_to_month("scraped_at").alias("month"))
        .agg(F.hll_sketch_agg("id", _SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_listings(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct listing counts per area from the sketches."""
    month_window = Window.partitionBy("freguesia").orderBy(month_index("month"))

    def estimate_since(start_offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(month_window.rangeBetween(start_offset, 0))
        )

    return sketches_df.select(
        "freguesia",
        "month",
        F.hll_sketch_estimate("sketch").alias("month_listings"),
        estimate_since(-2).alias("listings_3m"),
        estimate_since(Window.unboundedPreceding).alias("listings_to_date"),
    )


def estimate_rent_percentiles(mart: DataFrame) -> DataFrame:
    """Compute approximate rent percentiles per area, for each month and overall (period ``all``)."""
    group_cols = ["geojson_name", "listing_year", "listing_month"]
    estimates = F.percentile_approx(
        "price", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    ).cast("array<double>")
    period = F.when(F.isnull("listing_year"), "all").otherwise(
        F.format_string("%04d-%02d", *group_cols[1:])
    )
    return (
        mart.filter(F.isnotnull("price"))
        .groupingSets([group_cols, group_cols[:1]], *group_cols)
        .agg(F.count("*").alias("prices"), estimates.alias("estimates"))
        .select(
            "geojson_name",
            period.alias("period"),
            "prices",
            *[F.col("estimates")[i].alias(name) for i, name in enumerate(_PERCENTILES)],
        )
    )


@frees_its_steps
def stratified_sample(
    mart: DataFrame, per_group: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_group`` rows per area and amenity combination, with a ``weight`` summing to the stratum size.

    Rows are hashed into buckets by content. The first scan counts each bucket to determine its sample quota.
    The second scan keeps only buckets with a nonzero quota, a few percent of a large stratum. Duplicate rows are
    sampled as separate rows, and the result depends on the seed but not on partitioning.
    """
    columns = mart.columns
    strata_cols = ["geojson_name", *FLAG_COLUMNS]
    bucket_key = [*strata_cols, "slot"]
    bucketed_df = mart.withColumn(
        "slot", F.pmod(F.xxhash64(*columns), _BUCKETS_PER_SAMPLE * per_group)
    ).filter(amenity_filter())
    bucket_counts_df = bucketed_df.groupBy(*bucket_key).agg(
        F.count("*").alias("copies")
    )
    bucket_counts_df = bucket_counts_df.withColumn(
        "size", F.sum("copies").over(window_by(*strata_cols))
    )
    quotas_df = materialize(
        _draw(bucket_counts_df, strata_cols, bucket_key, F.lit(per_group), seed)
        .groupBy(*bucket_key, "size")
        .count()
    )

    row_counts_df = (
        bucketed_df.filter(build_bitmap_filter(quotas_df, bucket_key))
        .groupBy(*columns, "slot")
        .agg(F.count("*").alias("copies"))
    )
    sampled_df = _draw(
        row_counts_df.join(quotas_df, bucket_key),
        bucket_key,
        columns,
        F.col("count"),
        seed,
    )
    return sampled_df.select(
        *columns, (F.col("size") / F.least("size", F.lit(per_group))).alias("weight")
    )


def _draw(
    items: DataFrame, urn: list[str], identity: list[str], draws: Column, seed: int
) -> DataFrame:
    """Sample without replacement within each ``urn`` group, returning one row per sampled copy of an item.

    An item occurs ``copies`` times. Each copy gets a hash-derived exponential sort key, and the smallest keys are
    selected. An item's k-th order statistic is a sum of k scaled exponential variates, so each item explodes to at
    most ``draws`` rows however many copies it has.
    """

    def add_exponential_spacing(acc: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64("fingerprint", k), 11) + 1) / float(
            2**53
        )
        return acc - F.log(uniform) / (F.col("copies") - k + 1)

    return (
        items.withColumn("fingerprint", F.xxhash64(F.lit(seed), *identity))
        .withColumn(
            "copy",
            F.explode(F.sequence(F.lit(1), F.least("copies", draws).cast("int"))),
        )
        .withColumn(
            "wait",
            F.aggregate(
                F.sequence(F.lit(1), "copy"), F.lit(0.0), add_exponential_spacing
            ),
        )
        .withColumn(
            "place", F.row_number().over(window_by(*urn).orderBy("wait", *identity))
        )
        .filter(F.col("place") <= draws)
    )
