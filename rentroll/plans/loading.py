"""Jobs that load lookups, page snapshots and historical listings from external files into the warehouse."""

from pyspark.sql import DataFrame

from rentroll.functions.listing_text import tags_parse_error, parse_tags
from rentroll.operators import area_lookup, boundaries
from rentroll.plans.history import raw_history
from rentroll.sources.inputs import read_input
from rentroll.sources.lookups import (
    read_area_seed,
    read_feature_collection,
    write_area_seed,
)
from rentroll.sources.page_files import read_manifest, read_page_files
from rentroll.sources.scratch import materialize
from rentroll.sources.warehouse import Warehouse


def load_area_seed(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Overwrite the slug-to-name lookup from a CSV file. A malformed file raises and leaves the lookup unchanged."""
    return warehouse["freguesia_map"].replace(read_area_seed(warehouse.spark, csv_path))


def propose_area_seed(
    warehouse: Warehouse,
    areas: DataFrame,
    boundary_path: str,
    seed_path: str,
    name_property: str = "NOME",
) -> DataFrame:
    """Match known slugs to GeoJSON area names, write the matches as a new seed, and return the results for all slugs.

    The active lookup is unchanged until that seed is loaded. A malformed file raises before anything is written.
    """
    features_df = boundaries.parse_features(
        read_feature_collection(warehouse.spark, boundary_path), name_property
    )
    warehouse["raw_listings"].create()
    input_dfs = (
        areas,
        warehouse["freguesia_map"].create().read(),
        raw_history(warehouse),
    )
    area_names_df = materialize(
        area_lookup.derive_area_names(
            boundaries.select_valid_features(features_df), *input_dfs
        )
    )
    write_area_seed(area_names_df.select("slug", "area_name").dropna(), seed_path)
    return area_names_df


def load_boundaries(
    warehouse: Warehouse, features_df: DataFrame, name_property: str = "NOME"
) -> DataFrame:
    """Overwrite the boundary table from GeoJSON features. Invalid features are written to ``boundary_rejects``."""
    parsed_df = boundaries.parse_features(features_df, name_property)
    warehouse["boundary_rejects"].replace(
        boundaries.select_rejected_features(parsed_df)
    )
    return warehouse["boundaries"].replace(boundaries.select_valid_features(parsed_df))


def load_page_files(
    warehouse: Warehouse, manifest_path: str, html_dir: str, batch_id: str
) -> DataFrame:
    """Append an archive of HTML files to the snapshot table, and return that table.

    The load is idempotent: an archive already stored under ``batch_id`` is not appended again.
    """
    snapshots_table = warehouse["page_snapshots"]
    snapshots_table.append(
        read_page_files(read_manifest(warehouse.spark, manifest_path), html_dir),
        batch_id,
    )
    return snapshots_table.read()


def load_raw_export(warehouse: Warehouse, path: str, batch_id: str) -> None:
    """Append raw listings from a Parquet export with tags serialized as a string, at most once per ``batch_id``.

    Rows with unparseable tags are written unchanged to ``export_rejects``, with a rejection reason.
    """
    export_df = read_input(warehouse.spark, path, "raw_export").withColumn(
        "reason", tags_parse_error("tags")
    )
    warehouse["export_rejects"].append(export_df.filter("reason IS NOT NULL"), batch_id)
    warehouse["raw_listings"].append(
        export_df.filter("reason IS NULL").withColumn("tags", parse_tags("tags")),
        batch_id,
    )
