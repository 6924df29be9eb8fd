"""Queries that import and repair the raw listing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.operators.repeated_writes import WRITE_KEY
from rentroll.plans import loading, repair
from rentroll.sources.catalog import RAW_COLUMNS
from rentroll.sources.inputs import table_path
from rentroll.sources.warehouse import Warehouse


def load_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export (tags serialized as a string) twice to exercise idempotency, and return the added rows."""
    warehouse = Warehouse.temporary(spark, data_dir, "raw_listings")
    for _ in range(2):
        loading.load_raw_export(warehouse, table_path(data_dir, "raw_export"), "export")
    return warehouse["raw_listings"].read_batches(["export"]).select(*RAW_COLUMNS)


def purge_repeated_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge duplicate page writes twice to exercise idempotency, and count kept and removed rows per write."""
    warehouse = Warehouse.temporary(spark, data_dir, "raw_listings")
    for _ in range(2):
        repair.purge_repeated_writes(warehouse)
    all_rows = warehouse.read("raw_listings").unionByName(
        warehouse.read("purged_listings"), allowMissingColumns=True
    )
    return (
        all_rows.dropna(subset="freguesia")
        .groupBy(*WRITE_KEY)
        .agg(
            F.count_if(F.isnull("superseded_at")).alias("kept_rows"),
            F.count("superseded_at").alias("removed_rows"),
            F.max("superseded_at").alias("superseded_at"),
        )
    )


PURGED_WRITES_SQL = """
WITH writes AS (
    SELECT freguesia, scraped_at, date_trunc('month', scraped_at) AS month, count(*) AS size,
           list(DISTINCT id) FILTER (id != '') AS ids
    FROM raw_listings WHERE freguesia IS NOT NULL GROUP BY ALL
), superseded AS (
    SELECT freguesia, early.scraped_at, max(late.scraped_at) AS superseded_at
    FROM writes early JOIN writes late USING (freguesia, month)
    WHERE late.scraped_at > early.scraped_at AND list_has_all(late.ids, early.ids) GROUP BY ALL)
SELECT freguesia, scraped_at, if(superseded_at IS NULL, size, 0) AS kept_rows, size - kept_rows AS removed_rows,
       superseded_at
FROM writes LEFT JOIN superseded USING (freguesia, scraped_at)
"""
