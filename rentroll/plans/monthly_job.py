"""The end-to-end monthly pipeline, from page snapshots to the area report."""

from datetime import datetime

from pyspark.sql import DataFrame

from rentroll.operators.report import summarize_by_area
from rentroll.plans.ingest import IngestJob
from rentroll.plans.reporting import export_mart
from rentroll.plans.transform import build_marts
from rentroll.sources.warehouse import Warehouse


def run_monthly_job(
    warehouse: Warehouse,
    areas: DataFrame,
    area_names_df: DataFrame,
    snapshots_df: DataFrame,
    run_at: datetime,
) -> DataFrame:
    """Ingest the month of ``run_at``, rebuild and export the mart, and return the area report for the export.

    Stages exchange data only through stored tables, and the job is idempotent. The export is written
    to ``exports`` under the warehouse location.
    """
    IngestJob(warehouse, areas).run(snapshots_df, run_at)
    warehouse["freguesia_map"].replace(area_names_df)
    build_marts(warehouse)
    return summarize_by_area(export_mart(warehouse, f"{warehouse.location}/exports"))
