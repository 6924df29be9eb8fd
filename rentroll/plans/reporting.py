"""Reporting jobs over the stored mart, and exports for consumers outside the warehouse.

Each export is written as plain Parquet to its own subdirectory of the output directory. It overwrites the
previous export there and leaves sibling paths untouched.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rentroll.functions.listing_text import format_tags
from rentroll.operators import report, summaries
from rentroll.plans.history import raw_history
from rentroll.sources.catalog import RAW_COLUMNS
from rentroll.sources.warehouse import Warehouse


def area_report(
    warehouse: Warehouse, garage: str = "any", lift: str = "any", cave: str = "any"
) -> DataFrame:
    """Return the average rent, average floor area and listing count per area. Each filter is Any, Yes or No."""
    amenity_predicate = report.amenity_filter(garage, lift, cave)
    return report.summarize_by_area(warehouse.read("mart_listings"), amenity_predicate)


def build_area_map(
    warehouse: Warehouse, metrics: str | Sequence[str] = "avg_price", **filters: str
) -> DataFrame:
    """Build a map layer from :func:`area_report` metrics, with labels and the stored boundaries."""
    return report.build_map_layer(
        area_report(warehouse, **filters), warehouse.read("boundaries"), metrics
    )


def precompute_reports(warehouse: Warehouse, mart_df: DataFrame) -> DataFrame:
    """Rebuild ``area_reports`` for all 27 filter combinations, so that dashboards do not need to query the mart."""
    return warehouse["area_reports"].replace(
        report.summarize_by_area_and_setting(mart_df)
    )


def export_mart(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Export the full mart to ``<output_dir>/mart_extract``, and return the exported rows."""
    return _export_parquet(warehouse.read("mart_listings"), output_dir, "mart_extract")


def export_sample(
    mart_df: DataFrame, output_dir: str, per_group: int = 200, seed: int = 0
) -> DataFrame:
    """Export a weighted sample of the mart to ``<output_dir>/dashboard_extract``, and return the exported rows."""
    return _export_parquet(
        summaries.stratified_sample(mart_df, per_group, seed),
        output_dir,
        "dashboard_extract",
    )


def export_raw_listings(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Export the raw history to ``<output_dir>/raw_extract`` for databases that store tags as a single string."""
    export_df = (
        raw_history(warehouse)
        .select(*RAW_COLUMNS)
        .withColumn("tags", format_tags("tags"))
    )
    return _export_parquet(export_df, output_dir, "raw_extract")


def _export_parquet(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    path = f"{output_dir}/{name}"
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
