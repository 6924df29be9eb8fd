"""Streaming ingestion of page snapshots, producing the same listings as a month-end batch run.

Each page is parsed once and stored in ``streamed_pages``, because a child page may arrive before its
parent and a better attempt after a worse one. Each micro-batch then recomputes the searches it affects,
using the batch ingestion rules, and writes only the pages whose outcome changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentroll.functions.urls import strip_page_suffix
from rentroll.layout import DEFAULT_LAYOUT, SiteLayout
from rentroll.operators import frontier, ledger, pages
from rentroll.operators.changes import diff_by_key
from rentroll.plans.ingest import create_tables
from rentroll.sources.catalog import DELETE_FLAG_COLUMN
from rentroll.sources.scratch import materialize
from rentroll.sources.warehouse import Warehouse
from rentroll.streaming.runner import FileStreamRunner

_PARSED_PAGE_KEY = ["landed_in", "page_id"]


def ingest_pages(
    feed: FileStreamRunner, areas: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> StreamingQuery:
    """Maintain ``streamed_listings`` and its ledger ``streamed_jobs``, timestamped with the fetch time.

    URLs that ``scrape_jobs`` shows as completed in a month are skipped for that month. A page with a
    malformed card is logged with the reason, and listed by :func:`rentroll.plans.history.streamed_quarantine`.
    """
    warehouse = feed.warehouse
    create_tables(warehouse)
    pages_table, listings_table, jobs_table = (
        warehouse[f"streamed_{name}"].create() for name in ("pages", "listings", "jobs")
    )

    def write_batch(snapshots_df: DataFrame, batch_id: int) -> None:
        key_columns = {
            "landed_in": F.lit(batch_id),
            "page_id": F.monotonically_increasing_id(),
        }
        with pages.limit_arrow_batch_size(snapshots_df.sparkSession):
            new_pages_df = pages_table.append_next(
                pages.parse_pages(snapshots_df, layout).withColumns(key_columns),
                batch_id,
            )
        changes_df = materialize(
            _get_outcome_changes(warehouse, new_pages_df, areas, layout)
        )
        # Write the ledger last: as long as it is unchanged, a replay computes the same changes.
        listings_table.upsert(
            _get_listing_changes(warehouse, changes_df, layout), batch_id
        )
        jobs_table.upsert(changes_df, batch_id)

    return feed.start(
        "ingest",
        feed.read("page_snapshots"),
        write_batch,
        [pages_table, listings_table, jobs_table],
    )


def _get_outcome_changes(
    warehouse: Warehouse, new_pages_df: DataFrame, areas: DataFrame, layout: SiteLayout
) -> DataFrame:
    months = [row.month for row in new_pages_df.select("month").distinct().collect()]
    parent_url = strip_page_suffix("url", layout).alias("parent_url")
    affected_searches_df = materialize(
        new_pages_df.select("month", parent_url)
        .distinct()
        .join(frontier.distinct_search_urls(areas), "parent_url")
    )

    def filter_to_affected_searches(df: DataFrame) -> DataFrame:
        pruned_df = df.filter(F.col("month").isin(months))
        return pruned_df.withColumn("parent_url", parent_url).join(
            affected_searches_df, frontier.SEARCH_KEY, "left_semi"
        )

    results_df = pages.select_first_valid_attempts(
        warehouse["streamed_pages"].read(filter_to_affected_searches),
        *_PARSED_PAGE_KEY,
        layout=layout,
    )
    completed_df = ledger.get_completed_urls(
        filter_to_affected_searches(warehouse.read("scrape_jobs")), *months
    )
    outcomes_df = (
        frontier.resolve_page_outcomes(
            affected_searches_df, completed_df, results_df, layout
        )
        .withColumn("scraped_at", F.coalesce("fetched_at", "last_fetched_at"))
        .filter(F.isnotnull("scraped_at"))
    )
    return diff_by_key(
        warehouse["streamed_jobs"].read(filter_to_affected_searches),
        outcomes_df,
        frontier.PAGE_KEY,
    )


def _get_listing_changes(
    warehouse: Warehouse, changes_df: DataFrame, layout: SiteLayout
) -> DataFrame:
    """Return upserts for the cards of pages that now succeed, and deletes for positions a page no longer has."""
    listing_count = F.coalesce("listings", F.lit(0))
    stale_position = F.explode(
        F.when(
            F.col("previous.listings") > listing_count,
            F.sequence(listing_count + 1, "previous.listings"),
        )
    )
    deletes_df = changes_df.select(
        *frontier.PAGE_KEY,
        stale_position.alias("position"),
        F.lit(True).alias(DELETE_FLAG_COLUMN),
    )
    successes_df = changes_df.filter(ledger.is_success()).select(
        *_PARSED_PAGE_KEY, "scraped_at"
    )
    min_batch_id = successes_df.agg(F.min("landed_in")).first()[0]
    source_pages_df = (
        warehouse.read("streamed_pages")
        .filter(F.col("landed_in") >= F.lit(min_batch_id))
        .join(successes_df, _PARSED_PAGE_KEY)
    )
    cards_df = pages.explode_cards(
        source_pages_df, *frontier.PAGE_KEY, "scraped_at", layout=layout
    )
    return cards_df.unionByName(deletes_df, allowMissingColumns=True)
