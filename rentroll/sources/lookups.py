"""I/O for area reference data: the name lookup and the boundary file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.errors import BadInputError
from rentroll.sources.catalog import INPUT_SCHEMAS


def read_area_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read the slug-to-name lookup from a UTF-8 CSV with the header ``slug,geoJSON``.

    Values are preserved verbatim, and empty fields become empty strings. The read fails on a
    mismatched header or a row with the wrong number of fields.
    """
    lookup_df = spark.read.csv(
        path,
        schema=INPUT_SCHEMAS["freguesia_map"],
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        encoding="UTF-8",
        escape='"',
        multiLine=True,
        unescapedQuoteHandling="RAISE_ERROR",
    )
    return lookup_df.fillna("")


def write_area_seed(lookup_df: DataFrame, path: str) -> None:
    """Write the slug-to-name lookup to a new directory as CSV that round-trips through :func:`read_area_seed`."""
    lookup_df.toDF("slug", "geoJSON").orderBy("slug").write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read the features of a GeoJSON FeatureCollection file as JSON strings, numbered from 1 in file order.

    A JSON document is not splittable, so a single task reads it. Any other kind of file raises an error.
    """
    collection_df = spark.read.json(
        path, schema="features array<string>", multiLine=True, mode="FAILFAST"
    )
    if collection_df.dropna().isEmpty():
        raise BadInputError(1, f"boundary file has no list of features: {path}")
    features_df = collection_df.select(
        F.posexplode("features").alias("offset", "feature")
    )
    return features_df.selectExpr("offset + 1L AS feature_id", "feature")
