"""Jobs that maintain the per-listing tables: monthly rows, current state and price history.

The merges are idempotent and accept batches of raw rows in any order. They recompute and write
only the listings present in the batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.operators import observations, price_history, summaries
from rentroll.operators.changes import diff_by_key
from rentroll.operators.prefilter import build_bitmap_filter
from rentroll.plans.history import raw_history
from rentroll.session import limit_split_size
from rentroll.sources.scratch import materialize, scratch_scope
from rentroll.sources.warehouse import Table, Warehouse


def build_monthly_listings(warehouse: Warehouse) -> DataFrame:
    """Rebuild ``monthly_listings`` from the full raw history."""
    observations_df = observations.get_usable_observations(
        raw_history(warehouse), through="has_lift"
    )
    return warehouse["monthly_listings"].replace(
        observations.monthly_listings(observations_df)
    )


def build_listing_sketches(warehouse: Warehouse) -> DataFrame:
    """Rebuild ``listing_sketches``, used to estimate distinct listing counts over any range of months."""
    return warehouse["listing_sketches"].replace(
        summaries.listing_sketches(raw_history(warehouse))
    )


def merge_current_listings(warehouse: Warehouse, raw: DataFrame) -> None:
    """Upsert a batch into ``current_listings``, inserting new listings and updating those it supersedes."""
    table = warehouse["current_listings"]
    incoming_df = observations.get_usable_observations(raw)
    with limit_split_size(warehouse.spark):
        if not table.exists():
            table.replace(observations.current_listings(incoming_df))
            return
        incoming_prefilter = build_bitmap_filter(
            raw.selectExpr("id AS listing_id"), ["listing_id"]
        )
        existing_df = table.read(lambda df: df.filter(incoming_prefilter))
        table.upsert(observations.get_listing_upserts(existing_df, incoming_df))


@scratch_scope()
def merge_price_history(warehouse: Warehouse, raw: DataFrame) -> None:
    """Merge a batch into ``price_history`` (SCD Type 2), opening, closing and splitting versions as needed.

    A late-arriving price can split an existing version, so the underlying ``price_points`` are also
    stored. They are written last, so retrying an interrupted merge reprocesses the batch.
    """
    history_table = warehouse["price_history"]
    points_table = warehouse["price_points"]
    observations_df = observations.get_usable_observations(raw, through="price")
    with limit_split_size(warehouse.spark):
        incoming_df = materialize(
            price_history.price_points(observations_df), compress=True
        )
    if not points_table.exists():
        history_table.replace(price_history.build_price_versions(incoming_df))
        points_table.replace(incoming_df)
        return
    key_cols = list(points_table.spec.key)
    incoming_prefilter = build_bitmap_filter(incoming_df, key_cols)
    existing_df = points_table.read(lambda df: df.filter(incoming_prefilter))
    changed_points_df = materialize(
        incoming_df.join(
            existing_df.withColumnRenamed("price", "known_price"), key_cols, "left"
        )
        .filter(F.isnull("known_price") | (F.col("price") > F.col("known_price")))
        .drop("known_price"),
        compress=True,
    )
    if changed_points_df.isEmpty():
        return
    affected_ids_df = materialize(changed_points_df.select("listing_id").distinct())
    affected_prefilter = build_bitmap_filter(affected_ids_df, ["listing_id"])

    def filter_affected_listings(df: DataFrame) -> DataFrame:
        return df.filter(affected_prefilter).join(
            affected_ids_df, "listing_id", "left_semi"
        )

    merged_points_df = materialize(
        price_history.price_points(
            points_table.read(filter_affected_listings).unionByName(changed_points_df)
        ),
        compress=True,
    )
    existing_versions_df = history_table.read(filter_affected_listings)
    history_table.upsert(
        diff_by_key(
            existing_versions_df,
            price_history.build_price_versions(merged_points_df),
            history_table.spec.key,
        )
    )
    points_table.upsert(changed_points_df)
