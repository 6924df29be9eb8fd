"""Rent levels and distributions by area, month, size, amenity and street.

``monthly`` and ``current`` are the two listing tables from :mod:`rentroll.operators.observations`.
Window functions here run over a few aggregated rows per area, never over individual listings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.functions.dates import month_index
from rentroll.functions.titles import extract_street
from rentroll.operators.quantiles import compute_exact_quantiles
from rentroll.operators.report import AMENITY_FLAGS
from rentroll.sources.scratch import materialize

UNKNOWN_MUNICIPALITY = "(unknown)"


def rent_per_sqm() -> Column:
    """Return an expression for a listing's rent per square metre."""
    return F.col("price") / F.col("sqm")


def rent_aggregates() -> list[Column]:
    """Return the ``avg_price`` and ``price_per_sqm`` (total rent / total floor area) aggregates."""
    return [
        F.avg("price").alias("avg_price"),
        (F.sum("price") / F.sum("sqm")).alias("price_per_sqm"),
    ]


def summarize_distinct_listings_by_area(
    current: DataFrame, area_names: DataFrame
) -> DataFrame:
    """Return the area summary, counting each listing once under each of its area's display names."""
    name_lookup = area_names.selectExpr("slug AS freguesia", "geojson").distinct()
    listings = materialize(
        current.join(name_lookup, "freguesia").selectExpr(
            "geojson AS freguesia", "price", "sqm"
        )
    )
    means = listings.groupBy("freguesia").agg(
        F.avg("price").alias("avg_price"), F.avg("sqm").alias("avg_sqm")
    )
    medians = compute_exact_quantiles(
        listings, ["freguesia"], F.col("price"), {"median_price": 0.5}
    )
    return means.join(medians, "freguesia").selectExpr(
        "freguesia",
        "listings AS number_of_listings",
        "avg_price",
        "avg_sqm",
        "median_price",
    )


def compute_monthly_trend(monthly: DataFrame) -> DataFrame:
    """Compute monthly rents per area, with month-over-month and year-over-year ratios and a 3-month rolling average."""
    area_window = Window.partitionBy("freguesia").orderBy(month_index("month"))
    rolling_3m_window = area_window.rangeBetween(-2, 0)

    def lagged_price_ratio(lag_months: int) -> Column:
        return F.col("avg_price") / F.max("avg_price").over(
            area_window.rangeBetween(-lag_months, -lag_months)
        )

    return (
        monthly.groupBy("freguesia", "month")
        .agg(
            F.count("*").alias("listings"),
            *rent_aggregates(),
            F.sum("price").alias("price_sum"),
        )
        .withColumns(
            {
                "month_ratio": lagged_price_ratio(1),
                "year_ratio": lagged_price_ratio(12),
                "avg_price_3m": F.sum("price_sum").over(rolling_3m_window)
                / F.sum("listings").over(rolling_3m_window),
            }
        )
        .drop("price_sum")
    )


def compute_monthly_medians(monthly: DataFrame) -> DataFrame:
    """Compute the ``listings`` count and exact ``median_per_sqm`` per month and area."""
    return compute_exact_quantiles(
        monthly, ["month", "freguesia"], rent_per_sqm(), {"median_per_sqm": 0.5}
    )


def rank_areas_by_price(monthly: DataFrame, min_listings: int = 5) -> DataFrame:
    """Rank areas by median rent per square metre within each month, and add the previous month's rank."""
    rank_window = Window.partitionBy("month").orderBy(
        F.round("median_per_sqm", 6).desc()
    )
    previous_month_window = (
        Window.partitionBy("freguesia")
        .orderBy(month_index("month"))
        .rangeBetween(-1, -1)
    )
    return (
        compute_monthly_medians(monthly)
        .filter(F.col("listings") >= min_listings)
        .withColumn("price_rank", F.rank().over(rank_window))
        .withColumn("previous_rank", F.max("price_rank").over(previous_month_window))
    )


def compute_rent_quartiles(current: DataFrame) -> DataFrame:
    """Compute the minimum, exact quartiles and maximum of rent per area and room count."""
    quantiles = {
        "min_price": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "q3": 0.75,
        "max_price": 1.0,
    }
    rent_stats = compute_exact_quantiles(
        current, ["freguesia", "rooms"], F.col("price"), quantiles
    )
    return rent_stats.withColumns(
        {name: F.col(name).cast("int") for name in ("min_price", "max_price")}
    )


def compute_quarterly_rollup(monthly: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute quarterly aggregates per area, per municipality and for the whole market."""
    municipalities = areas.groupBy(F.col("slug").alias("freguesia")).agg(
        F.min("municipality").alias("municipality")
    )
    enriched = (
        monthly.join(materialize(municipalities), "freguesia", "left")
        .fillna(UNKNOWN_MUNICIPALITY, ["municipality"])
        .withColumn("quarter", F.trunc("month", "quarter"))
    )
    keys = ["quarter", "municipality", "freguesia"]
    level = (
        F.when(F.isnull("municipality"), "all")
        .when(F.isnull("freguesia"), "municipality")
        .otherwise("area")
    )
    return (
        enriched.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            F.count("*").alias("listing_months"),
            F.count_distinct("listing_id").alias("listings"),
            *rent_aggregates(),
        )
        .select(
            "quarter",
            level.alias("level"),
            *keys[1:],
            "listing_months",
            "listings",
            "avg_price",
            "price_per_sqm",
        )
        .fillna("", keys[1:])
    )


def compute_amenity_premium(current: DataFrame) -> DataFrame:
    """Compute, per area, the ratio of rent per square metre with and without each amenity, controlling for room count."""
    log_rent = F.log(rent_per_sqm())
    amenity_stats = [
        F.struct(
            F.lit(amenity).alias("amenity"),
            F.count_if(F.col(flag)).alias("with_count"),
            F.count_if(~F.col(flag)).alias("without_count"),
            (
                F.avg(F.when(F.col(flag), log_rent))
                - F.avg(F.when(~F.col(flag), log_rent))
            ).alias("gap"),
        )
        for amenity, flag in AMENITY_FLAGS.items()
    ]
    return (
        current.groupBy("freguesia", "rooms")
        .agg(F.array(*amenity_stats).alias("sides"))
        .select("freguesia", F.inline("sides"))
        .filter(F.isnotnull("gap"))
        .groupBy("freguesia", "amenity")
        .agg(
            F.sum("with_count").alias("with_count"),
            F.sum("without_count").alias("without_count"),
            F.exp(
                F.sum(F.col("gap") * F.col("with_count")) / F.sum("with_count")
            ).alias("premium_ratio"),
        )
    )


def compute_rent_bands(
    current: DataFrame, band_width: int = 250, last_band: int = 5000
) -> DataFrame:
    """Count listings by room count per area and rent band, with the cumulative share of the area's listings."""
    band = F.least(
        F.col("price") - F.col("price") % band_width, F.lit(last_band)
    ).alias("band_start")
    counts_by_rooms = [
        F.count_if(F.col("rooms") == rooms).alias(f"t{rooms}") for rooms in range(4)
    ]
    area_window = Window.partitionBy("freguesia")
    cumulative_share = F.sum("listings").over(
        area_window.orderBy("band_start")
    ) / F.sum("listings").over(area_window)
    return (
        current.groupBy("freguesia", band)
        .agg(
            *counts_by_rooms,
            F.count_if(F.col("rooms") >= 4).alias("t4_plus"),
            F.count("*").alias("listings"),
        )
        .withColumn("cumulative_share", cumulative_share)
    )


def compute_street_rents(current: DataFrame, min_listings: int = 3) -> DataFrame:
    """Compute exact median rent and rent per square metre for streets named in at least ``min_listings`` titles."""
    street_keys = ["freguesia", "street"]
    measures = {
        "median_price": F.col("price").cast("double"),
        "median_per_sqm": rent_per_sqm(),
    }
    with_street = current.withColumns(
        {"street": extract_street("title"), **measures}
    ).filter(F.col("street") != "")
    unpivoted = with_street.unpivot(street_keys, [*measures], "measure", "x")
    return (
        compute_exact_quantiles(
            unpivoted, [*street_keys, "measure"], F.col("x"), {"median": 0.5}
        )
        .filter(F.col("listings") >= min_listings)
        .groupBy(*street_keys, "listings")
        .agg(
            *[
                F.max(F.when(F.col("measure") == name, F.col("median"))).alias(name)
                for name in measures
            ]
        )
    )
