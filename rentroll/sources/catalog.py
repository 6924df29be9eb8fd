"""Input schemas and warehouse table specifications."""

from dataclasses import dataclass

CARD_SCHEMA = (
    "id string, price string, title string, detail array<string>, tags array<string>"
)
FLAG_COLUMNS = ("has_garage", "is_cave", "has_lift")

# Tombstone column that marks a row in an upsert as a delete.
DELETE_FLAG_COLUMN = "removed"

_PROPERTY_FIELDS = "price int, rooms int, sqm int, has_garage boolean, is_cave boolean, has_lift boolean"
_PERIOD_FIELDS = "listing_year bigint, listing_month bigint"
_SUMMARY_FIELDS = "avg_price double, avg_sqm double, number_of_listings bigint"

INPUT_SCHEMAS = {
    "areas": "base_url string, municipality string, slug string",
    "page_snapshots": "url string, attempt int, html string, fetched_at timestamp_ntz",
    "raw_listings": f"{CARD_SCHEMA}, freguesia string, scraped_at timestamp_ntz",
    "scrape_jobs": "parent_url string, url string, status string, page_count int, scraped_at timestamp_ntz",
    "freguesia_map": "slug string, geojson string",
    "area_boundaries": "feature_id bigint, feature string",
}
INPUT_SCHEMAS["raw_export"] = INPUT_SCHEMAS["raw_listings"].replace(
    "tags array<string>", "tags string"
)
RAW_COLUMNS = ("id", "price", "title", "detail", "tags", "freguesia", "scraped_at")
LEDGER_COLUMNS = ("parent_url", "url", "status", "page_count", "scraped_at")


@dataclass(frozen=True)
class TableSpec:
    """Schema, partitioning and primary key of a warehouse table.

    A table with a ``key`` has one row per key and supports upserts. If ``month_from`` is set, the
    ``month`` column is derived from that timestamp column. Writers may omit the ``optional`` columns.
    """

    schema: str
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    month_from: str | None = None
    optional: tuple[str, ...] = ()


_LISTINGS_SCHEMA = (
    f"{INPUT_SCHEMAS['raw_listings']}, url string, position int, month date"
)
_LEDGER_SCHEMA = f"{INPUT_SCHEMAS['scrape_jobs']}, folded_rows bigint, month date"
_QUARANTINE_SCHEMA = "url string, attempt int, fetched_at timestamp_ntz, reason string, defect string, month date"
_METRICS_SCHEMA = "metric string, value double"
_MONTH_PARTITION_COLUMNS = ("month",)
_PERIOD_PARTITION_COLUMNS = ("listing_year", "listing_month")

TABLES = {
    # Page snapshots and lookup tables.
    "page_snapshots": TableSpec(
        f"{INPUT_SCHEMAS['page_snapshots']}, month date",
        _MONTH_PARTITION_COLUMNS,
        month_from="fetched_at",
    ),
    "freguesia_map": TableSpec(INPUT_SCHEMAS["freguesia_map"]),
    "boundaries": TableSpec(
        "feature_id bigint, area_name string, geometry_type string, positions int, geometry string"
    ),
    "boundary_rejects": TableSpec(f"{INPUT_SCHEMAS['area_boundaries']}, reason string"),
    # Ingest. A listing's url and position identify its source card.
    "raw_listings": TableSpec(
        _LISTINGS_SCHEMA,
        _MONTH_PARTITION_COLUMNS,
        month_from="scraped_at",
        optional=("url", "position"),
    ),
    "scrape_jobs": TableSpec(
        _LEDGER_SCHEMA,
        _MONTH_PARTITION_COLUMNS,
        month_from="scraped_at",
        optional=("folded_rows",),
    ),
    "export_rejects": TableSpec(f"{INPUT_SCHEMAS['raw_export']}, reason string"),
    "purged_listings": TableSpec(
        f"{_LISTINGS_SCHEMA}, superseded_at timestamp_ntz", _MONTH_PARTITION_COLUMNS
    ),
    "page_quarantine": TableSpec(_QUARANTINE_SCHEMA),
    "broken_pages": TableSpec(_QUARANTINE_SCHEMA),
    "ingest_journal": TableSpec(
        f"{_QUARANTINE_SCHEMA}, parent_url string, status string, page_count int, scraped_at timestamp_ntz, page_id bigint"
    ),
    # Transform. The verdict column partitions staged rows into the staging table and its quarantine.
    "staged_rows": TableSpec(
        f"listing_id string, {_PROPERTY_FIELDS}, freguesia string, scraped_at timestamp_ntz, price_text string,"
        f" detail array<string>, reasons array<string>, {_PERIOD_FIELDS}, verdict string",
        (*_PERIOD_PARTITION_COLUMNS, "verdict"),
    ),
    "mart_listings": TableSpec(
        f"listing_id string, {_PROPERTY_FIELDS}, {_PERIOD_FIELDS}, geojson_name string",
        _PERIOD_PARTITION_COLUMNS,
    ),
    "area_reports": TableSpec(
        f"garage string, lift string, cave string, {_SUMMARY_FIELDS}, freguesia string"
    ),
    # Listing history.
    "monthly_listings": TableSpec(
        f"listing_id string, month date, freguesia string, {_PROPERTY_FIELDS}, scraped_at timestamp_ntz, observations bigint"
    ),
    "current_listings": TableSpec(
        f"listing_id string, freguesia string, title string, {_PROPERTY_FIELDS},"
        " first_seen timestamp_ntz, last_seen timestamp_ntz",
        key=("listing_id",),
    ),
    "price_points": TableSpec(
        "listing_id string, scraped_at timestamp_ntz, price int",
        key=("listing_id", "scraped_at"),
    ),
    "price_history": TableSpec(
        "listing_id string, version_no int, price int, previous_price int,"
        " valid_from timestamp_ntz, last_seen timestamp_ntz, valid_to timestamp_ntz",
        key=("listing_id", "version_no"),
    ),
    "listing_sketches": TableSpec("freguesia string, month date, sketch binary"),
    # Models.
    "hedonic_coefficients": TableSpec(
        "freguesia string, listings bigint, intercept double, b_log_sqm double, b_rooms double,"
        " b_garage double, b_cave double, b_lift double, rmse double"
    ),
    "rent_model": TableSpec("term string, value double, freguesia string"),
    "delisting_model": TableSpec("term string, value double"),
    "segment_model": TableSpec(
        "segment int, centre array<double>, means array<double>, deviations array<double>"
    ),
    "rent_model_scores": TableSpec(_METRICS_SCHEMA),
    "delisting_model_scores": TableSpec(_METRICS_SCHEMA),
    "forecast_scores": TableSpec(_METRICS_SCHEMA),
    # Streaming.
    "streamed_pages": TableSpec(
        "url string, attempt int, fetched_at timestamp_ntz, outcome string, page_count int, has_container boolean,"
        f" cards array<struct<{CARD_SCHEMA}>>, listings int, defect string, landed_in bigint, page_id bigint, month date",
        _MONTH_PARTITION_COLUMNS,
        month_from="fetched_at",
    ),
    "streamed_listings": TableSpec(
        _LISTINGS_SCHEMA, _MONTH_PARTITION_COLUMNS, key=("month", "url", "position")
    ),
    "streamed_jobs": TableSpec(
        f"{_QUARANTINE_SCHEMA}, parent_url string, status string, page_count int, scraped_at timestamp_ntz, listings int,"
        " landed_in bigint, page_id bigint",
        _MONTH_PARTITION_COLUMNS,
        key=("month", "url"),
    ),
    "live_area_report": TableSpec(
        f"freguesia string, {_PERIOD_FIELDS}, {_SUMMARY_FIELDS}",
        key=("freguesia", "listing_year", "listing_month"),
    ),
    "crawl_progress": TableSpec(
        "host string, month date, tried_urls bigint, done_urls bigint, open_urls bigint, last_success_at timestamp_ntz",
        key=("host", "month"),
    ),
    "failure_alerts": TableSpec(
        "host string, period_start timestamp_ntz, pages bigint, failures bigint, failure_share double",
        key=("host", "period_start"),
    ),
    "new_listings": TableSpec(
        "listing_id string, first_seen timestamp_ntz, freguesia string, price int, rooms int, sqm int",
        key=("listing_id",),
    ),
    "price_drops": TableSpec(
        "listing_id string, freguesia string, price int, last_seen timestamp_ntz,"
        " peak_price int, peak_at timestamp_ntz, drop_share double",
        key=("listing_id",),
    ),
}
