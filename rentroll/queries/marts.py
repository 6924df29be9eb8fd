"""Staging, mart and export queries."""

from pyspark.sql import DataFrame, SparkSession

from rentroll.operators import report, staging
from rentroll.plans import reporting, transform
from rentroll.sources.inputs import read_table
from rentroll.sources.scratch import create_scratch_folder
from rentroll.sources.warehouse import Warehouse


def read_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows, computed on the fly."""
    return staging.compute_mart_rows(
        read_table(spark, data_dir, "raw_listings"),
        read_table(spark, data_dir, "freguesia_map"),
    )


def create_warehouse_with_mart(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse containing only the mart table."""
    warehouse = Warehouse.temporary(spark)
    warehouse["mart_listings"].replace(read_mart_rows(spark, data_dir))
    return warehouse


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging table, parsing display text into price, rooms, floor area and amenity columns."""
    return transform.build_staging(Warehouse.temporary(spark, data_dir, "raw_listings"))


TYPED_ROWS_SQL = """
WITH joined AS (
    SELECT *, CASE WHEN detail IS NOT NULL THEN coalesce(list_aggregate(detail, 'string_agg', ' '), '') END AS details
    FROM raw_listings
), digits AS (
    SELECT * RENAME (id AS listing_id, price AS price_text),
           regexp_replace(price, '[^0-9]', '', 'g') AS price_digits,
           regexp_extract(details, 'T([0-9]+)', 1) AS rooms_digits,
           regexp_extract(details, '([0-9]+) m²', 1) AS sqm_digits
    FROM joined
), typed AS (
    SELECT *, try_cast(price_digits AS INT) AS price, try_cast(rooms_digits AS INT) AS rooms,
           try_cast(sqm_digits AS INT) AS sqm, details LIKE '%Garagem%' AS has_garage,
           details LIKE '%Cave%' AS is_cave, details LIKE '%com elevador%' AS has_lift,
           year(scraped_at) AS listing_year, month(scraped_at) AS listing_month
    FROM digits
)
SELECT *, (price_text IS NULL) = (price IS NULL) AND (details IS NULL) = (rooms IS NULL)
          AND (details IS NULL) = (sqm IS NULL) AS accepted
FROM typed
"""
STAGED_LISTINGS_SQL = f"""
SELECT listing_id, price, rooms, sqm, has_garage, is_cave, has_lift, freguesia, listing_year, listing_month
FROM ({TYPED_ROWS_SQL}) WHERE accepted
"""


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging and return the quarantined raw rows that would fail a strict build, with rejection reasons."""
    warehouse = Warehouse.temporary(spark, data_dir, "raw_listings")
    transform.build_staging(warehouse)
    return transform.read_rejects(warehouse)


STAGING_REJECTS_SQL = f"""
SELECT listing_id AS id, price_text AS price, detail, freguesia, scraped_at,
       list_filter([
           CASE WHEN price_digits = '' THEN 'no_price' WHEN price_digits::DOUBLE > 2147483647 THEN 'price_overflow' END,
           CASE WHEN rooms_digits = '' THEN 'no_rooms' WHEN rooms_digits::DOUBLE > 2147483647 THEN 'rooms_overflow' END,
           CASE WHEN sqm_digits = '' THEN 'no_sqm' WHEN sqm_digits::DOUBLE > 2147483647 THEN 'sqm_overflow' END
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM ({TYPED_ROWS_SQL}) WHERE NOT accepted
"""


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging and the mart, which joins each observation to its area's display name."""
    return transform.build_marts(
        Warehouse.temporary(spark, data_dir, "raw_listings", "freguesia_map")
    )


MART_SQL = f"""
SELECT staged.* EXCLUDE (freguesia), geojson AS geojson_name
FROM ({STAGED_LISTINGS_SQL}) staged JOIN freguesia_map ON slug = freguesia
"""


def mart_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mart, overwriting an earlier export, and return control totals for the exported data."""
    warehouse = create_warehouse_with_mart(spark, data_dir)
    export_dir = create_scratch_folder(spark, "export")
    reporting.export_mart(warehouse, export_dir)
    return report.compute_control_totals(reporting.export_mart(warehouse, export_dir))


MART_TOTALS_SQL = f"""
SELECT listing_year, listing_month, count(*) AS row_count, count(DISTINCT geojson_name) AS area_count,
       count(DISTINCT listing_id) AS listing_count, sum(price)::BIGINT AS price_sum, sum(rooms)::BIGINT AS rooms_sum,
       sum(sqm)::BIGINT AS sqm_sum, count(*) FILTER (has_garage) AS garage_rows,
       count(*) FILTER (is_cave) AS cave_rows, count(*) FILTER (has_lift) AS lift_rows
FROM ({MART_SQL}) GROUP BY ALL
"""


def export_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw history with each tag array serialized as a string, and read it back."""
    warehouse = Warehouse.temporary(spark, data_dir, "raw_listings")
    return reporting.export_raw_listings(
        warehouse, create_scratch_folder(spark, "export")
    )


RAW_EXPORT_SQL = """
SELECT * REPLACE (
    CASE WHEN tags IS NOT NULL
         THEN concat('[', list_aggregate([coalesce(tag, 'null') FOR tag IN tags], 'string_agg', ', '), ']') END AS tags)
FROM raw_listings
"""
