"""Read the full ingestion history from both batch runs and the page stream.

The stream writes to separate tables because a better fetch attempt can still replace its rows.
"""

from pyspark.sql import DataFrame

from rentroll.operators.pages import broken_pages
from rentroll.sources.catalog import LEDGER_COLUMNS, RAW_COLUMNS
from rentroll.sources.warehouse import Warehouse

LISTING_TABLES = ("raw_listings", "streamed_listings")
LEDGER_TABLES = ("scrape_jobs", "streamed_jobs")


def raw_history(warehouse: Warehouse) -> DataFrame:
    """Return all batch and streamed raw listings, including the ``month`` column."""
    return _union_batch_and_stream(warehouse, *LISTING_TABLES, (*RAW_COLUMNS, "month"))


def ledger_history(warehouse: Warehouse) -> DataFrame:
    """Return all batch and streamed ledger rows, including the ``month`` column."""
    return _union_batch_and_stream(
        warehouse, *LEDGER_TABLES, (*LEDGER_COLUMNS, "month")
    )


def streamed_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return the pages that the stream quarantined for a malformed card, with the error details."""
    return broken_pages(warehouse.read("streamed_jobs"))


def _union_batch_and_stream(
    warehouse: Warehouse, batch_table: str, stream_table: str, columns: tuple[str, ...]
) -> DataFrame:
    batch_df = warehouse.read(batch_table).select(*columns)
    return (
        batch_df.union(warehouse.read(stream_table).select(*columns))
        if warehouse[stream_table].exists()
        else batch_df
    )
