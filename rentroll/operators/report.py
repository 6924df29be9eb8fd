"""Area report and map layer: rent, floor area and listing count per area, filtered by amenity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.functions.listing_text import format_integer
from rentroll.session import limit_split_size
from rentroll.sources.scratch import materialize

# Flag values matched by each filter setting. No setting matches a null flag.
FILTER_SETTINGS = {"any": (True, False), "yes": (True,), "no": (False,)}
AMENITY_FLAGS = {"garage": "has_garage", "lift": "has_lift", "cave": "is_cave"}
METRICS = ("avg_price", "avg_sqm", "number_of_listings")


def amenity_filter(garage: str = "any", lift: str = "any", cave: str = "any") -> Column:
    """Build a filter predicate from the three amenity settings, each Any, Yes or No (case-insensitive)."""
    predicate = F.lit(True)
    for amenity, setting in {"garage": garage, "lift": lift, "cave": cave}.items():
        if not isinstance(setting, str) or setting.lower() not in FILTER_SETTINGS:
            raise ValueError(f"{amenity} must be Any, Yes or No, not {setting!r}")
        predicate &= F.col(AMENITY_FLAGS[amenity]).isin(
            *FILTER_SETTINGS[setting.lower()]
        )
    return predicate


def summarize_by_area(
    mart: DataFrame, predicate: Column | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean rent, mean floor area and row count per display name and ``by`` for rows matching ``predicate``.

    Observations are not deduplicated, so a listing seen in three months is counted three times.
    """
    return (
        mart.filter(amenity_filter() if predicate is None else predicate)
        .groupBy(F.col("geojson_name").alias("freguesia"), *by)
        .agg(
            F.avg("price").alias("avg_price"),
            F.avg("sqm").alias("avg_sqm"),
            F.count("*").alias("number_of_listings"),
        )
        .select(*METRICS, "freguesia", *by)
    )


def summarize_by_area_and_setting(mart: DataFrame) -> DataFrame:
    """Compute the area summary for all 27 combinations of filter settings.

    The mart is pre-aggregated once, to at most eight rows per area. Only those rows are exploded
    across the settings they match.
    """
    totals = (
        mart.filter(amenity_filter())
        .groupBy("geojson_name", *AMENITY_FLAGS.values())
        .agg(
            F.sum("price").alias("price_sum"),
            F.count("price").alias("prices"),
            F.sum("sqm").alias("sqm_sum"),
            F.count("sqm").alias("sqms"),
            F.count("*").alias("sightings"),
        )
    )
    for amenity, flag in AMENITY_FLAGS.items():
        matching_setting = F.when(F.col(flag), "yes").otherwise("no")
        totals = totals.withColumn(
            amenity, F.explode(F.array(F.lit("any"), matching_setting))
        )
    return (
        totals.groupBy(*AMENITY_FLAGS, F.col("geojson_name").alias("freguesia"))
        .agg(
            F.try_divide(F.sum("price_sum"), F.sum("prices")).alias("avg_price"),
            F.try_divide(F.sum("sqm_sum"), F.sum("sqms")).alias("avg_sqm"),
            F.sum("sightings").alias("number_of_listings"),
        )
        .select(*AMENITY_FLAGS, *METRICS, "freguesia")
    )


def build_map_layer(
    summary: DataFrame,
    boundaries: DataFrame,
    metrics: str | Sequence[str] = "avg_price",
) -> DataFrame:
    """Return one labelled row per area, requested metric and boundary feature.

    Areas without a matching feature are kept with a null geometry, so that name mismatches are visible.
    """
    metrics = [metrics] if isinstance(metrics, str) else list(metrics)
    if not metrics or not set(metrics) <= set(METRICS):
        raise ValueError(f"a map shows {', '.join(METRICS)}, not {metrics!r}")
    metric_values = summary.select(
        "freguesia", *[F.col(metric).cast("double") for metric in metrics]
    )
    geometries = boundaries.selectExpr(
        "area_name AS freguesia", "feature_id", "geometry_type", "geometry"
    )
    return (
        metric_values.unpivot("freguesia", metrics, "metric", "value")
        .withColumn("label", format_integer("value"))
        .join(geometries, "freguesia", "left")
    )


def compute_control_totals(mart: DataFrame) -> DataFrame:
    """Compute monthly counts and sums for reconciling a copy of the mart against its source.

    Distinct ids are computed separately from the sums; otherwise each task would keep aggregation buffers per id.
    """
    month_keys = ["listing_year", "listing_month"]
    sums = {f"{column}_sum": F.sum(column) for column in ("price", "rooms", "sqm")}
    sums |= {
        f"{amenity}_rows": F.count_if(AMENITY_FLAGS[amenity])
        for amenity in ("garage", "cave", "lift")
    }
    area_totals = mart.groupBy(*month_keys, "geojson_name").agg(
        F.count("*").alias("row_count"),
        *[total.alias(name) for name, total in sums.items()],
    )
    combined = area_totals.unionByName(
        mart.select(*month_keys, "listing_id").distinct(), allowMissingColumns=True
    )
    totals = combined.groupBy(*month_keys).agg(
        F.sum("row_count").alias("row_count"),
        F.count("geojson_name").alias("area_count"),
        F.count("listing_id").alias("listing_count"),
        *[F.sum(name).alias(name) for name in sums],
    )
    with limit_split_size(mart.sparkSession):
        return materialize(totals)
