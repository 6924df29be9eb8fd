"""Queries for the area report and its variants."""

from pyspark.sql import DataFrame, SparkSession

from rentroll.operators import clipping, report, summaries
from rentroll.plans import reporting
from rentroll.queries.marts import MART_SQL, read_mart_rows, create_warehouse_with_mart
from rentroll.sources.scratch import create_scratch_folder
from rentroll.sources.warehouse import Warehouse


def area_report(
    spark: SparkSession,
    data_dir: str,
    garage: str = "any",
    lift: str = "any",
    cave: str = "any",
) -> DataFrame:
    """Compute average rent, average floor area and listing count per area from the persisted mart."""
    return reporting.area_report(
        create_warehouse_with_mart(spark, data_dir), garage, lift, cave
    )


_SUMMARY_COLUMNS_SQL = "avg(price) AS avg_price, avg(sqm) AS avg_sqm, count(*) AS number_of_listings, geojson_name AS freguesia"
AREA_REPORT_SQL = f"""
SELECT {_SUMMARY_COLUMNS_SQL} FROM ({MART_SQL})
WHERE has_garage IS NOT NULL AND has_lift IS NOT NULL AND is_cave IS NOT NULL GROUP BY ALL
"""


def area_report_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area report for non-basement listings with a garage and a lift, in one pass over the raw rows."""
    return report.summarize_by_area(
        read_mart_rows(spark, data_dir),
        report.amenity_filter(garage="yes", lift="yes", cave="no"),
    )


FILTERED_AREA_REPORT_SQL = f"""
SELECT {_SUMMARY_COLUMNS_SQL} FROM ({MART_SQL}) WHERE has_garage AND has_lift AND NOT is_cave GROUP BY ALL
"""


def area_report_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute and persist the area report for all 27 filter combinations."""
    return reporting.precompute_reports(
        Warehouse.temporary(spark), read_mart_rows(spark, data_dir)
    )


AREA_REPORT_BY_SETTING_SQL = f"""
WITH admits(setting, flag) AS (VALUES ('any', true), ('any', false), ('yes', true), ('no', false))
SELECT g.setting AS garage, l.setting AS lift, c.setting AS cave, {_SUMMARY_COLUMNS_SQL}
FROM ({MART_SQL}) JOIN admits g ON g.flag = has_garage JOIN admits l ON l.flag = has_lift
JOIN admits c ON c.flag = is_cave GROUP BY ALL
"""


def clipped_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average rent per area after iteratively removing prices over four standard deviations from the mean."""
    return clipping.summarise_clipped_rents(read_mart_rows(spark, data_dir))


def approx_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th rent percentiles per area, by month and overall."""
    return summaries.estimate_rent_percentiles(read_mart_rows(spark, data_dir))


def dashboard_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Export a weighted sample of the mart that preserves exact counts for every filter combination."""
    return reporting.export_sample(
        read_mart_rows(spark, data_dir),
        create_scratch_folder(spark, "export"),
        seed=seed,
    )
