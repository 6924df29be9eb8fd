"""Spatial rent analysis: neighbour comparison, listing density, rent zones and imputation of missing rents.

``summary`` is the output of :func:`rentroll.operators.report.summarize_by_area`.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.operators.boundaries import (
    compute_area_sizes,
    neighbours,
    select_areas_with_polygons,
)
from rentroll.operators.components import connected_components
from rentroll.sources.scratch import materialize


def compute_neighbour_rent_gap(summary: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compare each area's average rent with the unweighted mean of the adjacent areas' average rents."""
    rents = materialize(summary.select("freguesia", "avg_price"))
    neighbour_stats = (
        neighbours(boundaries)
        .join(rents.withColumnRenamed("freguesia", "neighbour"), "neighbour")
        .groupBy(F.col("area_name").alias("freguesia"))
        .agg(
            F.count("avg_price").cast("int").alias("neighbours"),
            F.avg("avg_price").alias("neighbour_avg_price"),
        )
    )
    return (
        rents.join(neighbour_stats, "freguesia", "left")
        .fillna(0, ["neighbours"])
        .withColumn("price_ratio", F.try_divide("avg_price", "neighbour_avg_price"))
    )


def compute_listing_density(mart: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute distinct listings per square kilometre, by area and month."""
    area_month_keys = ["geojson_name", "listing_year", "listing_month"]
    return (
        mart.groupBy(*area_month_keys)
        .agg(F.count_distinct(F.nullif("listing_id", F.lit(""))).alias("listings"))
        .join(
            compute_area_sizes(boundaries).withColumnRenamed(
                "area_name", "geojson_name"
            ),
            "geojson_name",
            "left",
        )
        .withColumn(
            "listings_per_km2",
            F.when(F.col("area_km2") > 0, F.col("listings") / F.col("area_km2")),
        )
    )


def assign_rent_zones(
    summary: DataFrame, boundaries: DataFrame, class_width: int = 250
) -> DataFrame:
    """Assign each area to a zone: a connected component of adjacent areas in the same rent class."""
    rent_class = (
        F.floor(F.col("avg_price") / class_width).cast("int").alias("rent_class")
    )
    areas = materialize(
        summary.filter(F.isnotnull("avg_price")).select(
            "freguesia", rent_class, "number_of_listings"
        )
    )
    edges = (
        neighbours(boundaries)
        .toDF("a", "b")
        .join(areas.selectExpr("freguesia AS a", "rent_class"), "a")
        .join(areas.selectExpr("freguesia AS b", "rent_class"), ["b", "rent_class"])
    )
    components = connected_components(edges).withColumnRenamed("node", "freguesia")
    zoned = areas.join(components, "freguesia", "left").withColumn(
        "zone_name", F.coalesce("component", "freguesia")
    )
    zone_totals = zoned.groupBy("zone_name").agg(
        F.count("*").cast("int").alias("zone_areas"),
        F.sum("number_of_listings").alias("zone_listings"),
    )
    return zoned.join(materialize(zone_totals), "zone_name").select(
        "freguesia", "rent_class", *zone_totals.columns
    )


def impute_missing_rents(summary: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return a rent for every area with a polygon, imputing missing ones by breadth-first search from observed rents.

    An area with no rent gets the mean of its neighbours in the previous frontier; ``fill_round`` is its hop
    count from observed data. Each iteration expands only the latest frontier, and unreachable areas stay null.
    """
    polygon_areas = materialize(select_areas_with_polygons(boundaries))
    adjacency = neighbours(boundaries)
    observed = summary.selectExpr(
        "freguesia AS area_name", "avg_price AS value", "0 AS fill_round"
    ).dropna()
    frontiers = [materialize(observed.join(polygon_areas, "area_name", "left_semi"))]
    while not frontiers[-1].isEmpty():
        # Any already visited neighbour of the latest frontier must be in that frontier or the previous one.
        visited = reduce(DataFrame.union, frontiers[-2:])
        frontiers.append(
            materialize(
                adjacency.join(
                    frontiers[-1].withColumnRenamed("area_name", "neighbour"),
                    "neighbour",
                )
                .join(visited, "area_name", "left_anti")
                .groupBy("area_name")
                .agg(
                    F.avg("value").alias("value"),
                    (F.max("fill_round") + 1).alias("fill_round"),
                )
            )
        )
    return polygon_areas.join(reduce(DataFrame.union, frontiers), "area_name", "left")
