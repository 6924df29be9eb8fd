"""The slug-to-name lookup, derived from the names in the boundary file."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.sources.scratch import materialize


def derive_area_names(
    boundaries: DataFrame, areas: DataFrame, area_names: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return each slug in ``areas``, ``area_names`` or ``raw``, with its ``area_name`` if exactly one name matches.

    ``candidates`` counts the boundary names that, after normalisation, match the slug or, as a fallback, a name the
    existing lookup maps it to. ``status`` is ``unmatched``, ``ambiguous``, ``added``, ``kept`` or ``changed``, and
    ``raw_rows`` is the number of raw listings with that slug.
    """
    boundary_names = _with_name_key(
        boundaries.select("area_name").distinct(), "area_name"
    )
    lookup = _with_name_key(area_names.distinct(), "geojson")
    slug_rows = raw.selectExpr("freguesia AS slug", "1 AS rows")
    for source_df in (areas, area_names):
        slug_rows = slug_rows.union(source_df.selectExpr("slug", "0"))
    slugs = _with_name_key(
        slug_rows.dropna().groupBy("slug").agg(F.sum("rows").alias("raw_rows")), "slug"
    )

    def match_names(keyed_df: DataFrame, alias: str) -> DataFrame:
        summary = F.struct(
            F.count("*").cast("int").alias("candidates"),
            F.min("area_name").alias("name"),
        )
        return (
            keyed_df.select("slug", "key")
            .distinct()
            .join(boundary_names, "key")
            .groupBy("slug")
            .agg(summary.alias(alias))
        )

    existing_names = lookup.groupBy("slug").agg(
        F.min("geojson").alias("lowest"), F.max("geojson").alias("highest")
    )
    for per_slug_df in (
        match_names(slugs, "by_slug"),
        match_names(lookup, "by_lookup"),
        existing_names,
    ):
        slugs = slugs.join(per_slug_df, "slug", "left")
    name_match = F.coalesce("by_slug", "by_lookup")
    status = (
        F.when(name_match.isNull(), "unmatched")
        .when(name_match["candidates"] > 1, "ambiguous")
        .when(F.isnull("lowest"), "added")
        .when(
            (F.col("lowest") == name_match["name"])
            & (F.col("highest") == name_match["name"]),
            "kept",
        )
        .otherwise("changed")
    )
    return slugs.select(
        "slug",
        F.when(name_match["candidates"] == 1, name_match["name"]).alias("area_name"),
        status.alias("status"),
        F.coalesce(name_match["candidates"], F.lit(0)).alias("candidates"),
        "raw_rows",
    )


def normalize_name(column: str) -> Column:
    """Slugify a column: strip accents, lowercase, and join the ``[a-z0-9]`` runs with hyphens. Null if there are none."""

    @F.arrow_udf("string")
    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    normalized = F.lower(F.regexp_replace(normalize_nfd(column), r"\p{M}", ""))
    return F.nullif(
        F.array_join(F.regexp_extract_all(normalized, F.lit("[a-z0-9]+"), 0), "-"),
        F.lit(""),
    )


def _with_name_key(df: DataFrame, column: str) -> DataFrame:
    return materialize(df.withColumn("key", normalize_name(column)))
