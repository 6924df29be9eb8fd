"""Streaming queries over incoming raw listings.

No query uses a watermark: a late row is counted at its event time, however late it arrives. Each aggregation
keeps a fixed amount of state per key and gives the same result regardless of arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentroll.functions.grouping import aggregate_by
from rentroll.operators import observations, report, staging
from rentroll.sources.catalog import DELETE_FLAG_COLUMN
from rentroll.streaming.runner import FileStreamRunner


def append_to_mart(feed: FileStreamRunner) -> StreamingQuery:
    """Append each micro-batch to the staging table, its quarantine and the mart.

    This replaces the batch build: once a micro-batch has been stored, batch builds of the mart are rejected.
    """
    staging_table = feed.warehouse["staged_rows"].create()
    mart_table = feed.warehouse["mart_listings"].create()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = staging.get_accepted_rows(
            staging_table.append_next(batch_df, batch_id)
        )
        mart_table.append_next(
            staging.join_area_names(accepted_df, feed.warehouse.read("freguesia_map")),
            batch_id,
        )

    parsed_df = staging.clear_accepted_raw_text(
        staging.parse_raw_rows(feed.read_in_portions("raw_listings"))
    )
    return feed.start(
        mart_table.name, parsed_df, write_batch, [mart_table, staging_table]
    )


def keep_area_report(feed: FileStreamRunner) -> StreamingQuery:
    """Maintain ``live_area_report``: the area report for each month."""
    mart_df = staging.compute_mart_rows(
        feed.read_in_portions("raw_listings"), feed.warehouse.read("freguesia_map")
    )
    return feed.keep_table(
        "live_area_report",
        report.summarize_by_area(mart_df, by=["listing_year", "listing_month"]),
    )


def keep_new_listings(feed: FileStreamRunner) -> StreamingQuery:
    """Maintain ``new_listings``: the first observation of each listing, updated if an earlier one arrives late."""
    observations_df = observations.get_usable_observations(
        feed.read_in_portions("raw_listings"), through="freguesia"
    )
    return feed.keep_table(
        "new_listings", observations.get_first_observations(observations_df)
    )


def keep_price_drops(feed: FileStreamRunner, percent: int = 5) -> StreamingQuery:
    """Maintain ``price_drops``: the listings whose latest rent is at least ``percent`` percent below their peak."""
    observations_df = observations.get_usable_observations(
        feed.read_in_portions("raw_listings"), through="freguesia"
    )
    price_stats_df = aggregate_by(
        observations_df,
        ["listing_id"],
        F.max(observations.observation_sort_key(observations_df)).alias("last"),
        F.min(F.struct(-F.col("price"), "scraped_at"))["scraped_at"].alias("peak_at"),
        F.max("price").alias("peak_price"),
        F.min("price").alias("lowest_price"),
    )
    threshold = F.col("peak_price").cast("long") * (100 - percent)
    # A listing whose rent never reached the threshold cannot be in the table, so it needs no delete.
    changes_df = price_stats_df.filter(
        F.col("lowest_price").cast("long") * 100 <= threshold
    ).select(
        *("listing_id", "last.freguesia", "last.price", "peak_price", "peak_at"),
        F.col("last.scraped_at").alias("last_seen"),
        ((F.col("peak_price") - F.col("last.price")) / F.col("peak_price")).alias(
            "drop_share"
        ),
        (F.col("last.price").cast("long") * 100 > threshold).alias(DELETE_FLAG_COLUMN),
    )
    return feed.keep_table("price_drops", changes_df)
