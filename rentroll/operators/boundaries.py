"""Parse GeoJSON area boundaries, and derive area sizes and adjacency from their polygons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.functions import geometry
from rentroll.sources.scratch import materialize

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def parse_features(features: DataFrame, name_property: str = "NOME") -> DataFrame:
    """Parse the name and geometry of each GeoJSON feature, and set a rejection ``reason`` on invalid ones.

    The geometry stays a JSON string, so that one column can hold every geometry type.
    """
    schema = (
        f"properties struct<`{name_property}`: variant>, geometry string, flaw string"
    )
    name = F.col("parsed.properties")[name_property]
    # The parser stops after the first JSON value, so wrap the feature in an array to detect trailing text.
    is_single_value = F.json_array_length(
        F.concat(F.lit("["), "feature", F.lit(",0]"))
    ).eqNullSafe(2)
    reason = F.when(
        ~is_single_value | F.isnotnull("parsed.flaw"), "not_a_feature"
    ).when(F.isnull("area_name"), "no_name")
    return (
        features.withColumn(
            "parsed", F.from_json("feature", schema, _STRICT_JSON_OPTIONS)
        )
        .withColumns(
            {
                "area_name": F.when(
                    F.schema_of_variant(name) == "STRING", name.cast("string")
                ),
                "geometry": F.col("parsed.geometry"),
                "geometry_type": F.get_json_object("parsed.geometry", "$.type"),
            }
        )
        .withColumns(
            {
                "positions": geometry.count_positions(
                    geometry.parse_polygons("geometry_type", "geometry")
                ),
                "reason": reason,
            }
        )
        .drop("parsed")
    )


def select_valid_features(parsed: DataFrame) -> DataFrame:
    """Return the rows of the boundary table: one per valid, named feature."""
    return parsed.filter(F.isnull("reason")).select(
        "feature_id", "area_name", "geometry_type", "positions", "geometry"
    )


def select_rejected_features(parsed: DataFrame) -> DataFrame:
    """Return the features to quarantine, with their raw JSON and rejection reason."""
    return parsed.filter(F.isnotnull("reason")).select(
        "feature_id", "feature", "reason"
    )


def select_areas_with_polygons(boundaries: DataFrame) -> DataFrame:
    """Return the distinct area names that have a polygon feature."""
    return (
        boundaries.filter(F.col("geometry_type").isin(*geometry.POLYGON_TYPES))
        .select("area_name")
        .distinct()
    )


def compute_area_sizes(boundaries: DataFrame) -> DataFrame:
    """Return ``area_km2`` for each area name, summed over its polygons."""
    area_km2 = geometry.polygon_area_km2(F.col("polygon"))
    return (
        _explode_polygons(boundaries)
        .groupBy("area_name")
        .agg(F.sum(area_km2).alias("area_km2"))
    )


def neighbours(boundaries: DataFrame) -> DataFrame:
    """Return the (``area_name``, ``neighbour``) pairs whose boundaries share an edge.

    Adjacent areas have identical coordinates along their border, so an equi-join on edges avoids
    pairwise polygon comparisons. A shared vertex alone does not count.
    """
    edges = materialize(
        _explode_polygons(boundaries)
        .select("area_name", F.explode("polygon").alias("ring"))
        .select("area_name", F.inline(geometry.ring_edges(F.col("ring"))))
        .filter(F.col("start") != F.col("end"))
        .select(
            "area_name",
            F.least("start", "end").alias("low"),
            F.greatest("start", "end").alias("high"),
        )
        .distinct()
    )
    return materialize(
        edges.join(edges.withColumnRenamed("area_name", "neighbour"), ["low", "high"])
        .filter(F.col("area_name") != F.col("neighbour"))
        .select("area_name", "neighbour")
        .distinct()
    )


def _explode_polygons(boundaries: DataFrame) -> DataFrame:
    return boundaries.select(
        "area_name",
        F.explode(geometry.parse_polygons("geometry_type", "geometry")).alias(
            "polygon"
        ),
    )
