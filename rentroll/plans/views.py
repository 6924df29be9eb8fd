"""Expose warehouse tables as Spark SQL temporary views."""

from rentroll.plans import history, transform
from rentroll.sources.catalog import TABLES
from rentroll.sources.warehouse import Warehouse

# Views that union or filter stored tables, as view name -> (required table, reader function).
_DERIVED_VIEWS = {
    "raw_listings": ("raw_listings", history.raw_history),
    "scrape_jobs": ("scrape_jobs", history.ledger_history),
    "streamed_quarantine": ("streamed_jobs", history.streamed_quarantine),
    "stg_cleaned_listings": ("staged_rows", transform.read_staging),
    "staging_rejects": ("staged_rows", transform.read_rejects),
}


def register_views(warehouse: Warehouse) -> list[str]:
    """Register a temporary view over the current rows of each existing table, and return the view names."""
    existing_tables = [name for name in TABLES if warehouse[name].exists()]
    views = {
        name: warehouse.read(name)
        for name in existing_tables
        if name not in _DERIVED_VIEWS
    }
    views |= {
        name: reader(warehouse)
        for name, (table, reader) in _DERIVED_VIEWS.items()
        if table in existing_tables
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
