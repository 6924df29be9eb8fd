"""Page extraction and ingest queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.operators import crawl_health, frontier, ledger, pages
from rentroll.plans import ingest, monthly_job
from rentroll.sources.catalog import RAW_COLUMNS
from rentroll.sources.inputs import read_table
from rentroll.sources.warehouse import Warehouse

# Default run timestamps for the queries in this module.
MID_MONTH_RUN = datetime(2024, 1, 22)
MONTH_END_RUN = datetime(2024, 1, 31, 23, 59, 59)


def read_validated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the page snapshots, skipping card details and tags."""
    return pages.parse_pages(
        read_table(spark, data_dir, "page_snapshots"), with_lists=False
    )


def page_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured page's validation outcome, listing count, page count and card count."""
    return read_validated_pages(spark, data_dir).selectExpr(
        *pages.FETCH_KEY,
        "outcome",
        "listing_count",
        "page_count",
        "has_container",
        "listings AS cards",
    )


def extract_cards(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Extract listing cards from valid pages. A malformed card quarantines its page, or fails the job if ``strict``."""
    snapshots = read_table(spark, data_dir, "page_snapshots")
    return ingest.extract_cards(Warehouse.temporary(spark), snapshots, strict=strict)


def broken_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct fetches that extraction quarantines, each with its malformed card and the missing field."""
    return (
        pages.broken_pages(read_validated_pages(spark, data_dir))
        .drop("month")
        .distinct()
    )


def first_valid_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's outcome per month, based on the first valid attempt of the three allowed."""
    return pages.select_first_valid_attempts(
        read_validated_pages(spark, data_dir)
    ).select(
        "url",
        "month",
        "status",
        "reason",
        "attempt",
        "fetched_at",
        "page_count",
        "listings",
    )


def completed_urls(
    spark: SparkSession, data_dir: str, run_date: date = MONTH_END_RUN
) -> DataFrame:
    """Return the URLs that already succeeded in the month of ``run_date``, with their stored page counts."""
    return ledger.get_completed_urls(
        read_table(spark, data_dir, "scrape_jobs"), run_date
    ).drop("month")


COMPLETED_URLS_SQL = f"""
SELECT url, page_count, scraped_at AS completed_at FROM scrape_jobs
WHERE status = 'success' AND strftime(scraped_at, '%Y-%m') = '{MONTH_END_RUN:%Y-%m}'
QUALIFY row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, page_count DESC NULLS LAST) = 1
"""


def pending_urls(
    spark: SparkSession, data_dir: str, run_date: date = MONTH_END_RUN
) -> DataFrame:
    """Return the crawl frontier: parent and known child URLs still to fetch in the month of ``run_date``."""
    warehouse = Warehouse.temporary(spark, data_dir, "scrape_jobs")
    return ingest.IngestJob(warehouse, read_table(spark, data_dir, "areas")).pending(
        run_date
    )


PENDING_URLS_SQL = f"""
WITH done AS ({COMPLETED_URLS_SQL}),
parents AS (SELECT DISTINCT base_url || '/' || municipality || '/' || slug || '/' AS parent_url FROM areas),
children AS (SELECT parent_url, unnest(generate_series(2, page_count)) AS n FROM parents JOIN done ON url = parent_url),
known AS (
    SELECT parent_url, parent_url AS url, 1 AS page_no FROM parents
    UNION ALL SELECT parent_url, parent_url || 'pagina-' || n, n::INT FROM children)
SELECT *, string_split(url, '/')[6] AS freguesia FROM known ANTI JOIN done USING (url)
"""


def ingest_run(
    spark: SparkSession, data_dir: str, run_at: datetime = MONTH_END_RUN
) -> DataFrame:
    """Run the monthly ingest on top of the existing history and return the appended listings."""
    job = ingest.IngestJob(
        _create_warehouse_with_history(spark, data_dir),
        read_table(spark, data_dir, "areas"),
    )
    return (
        job.run(read_table(spark, data_dir, "page_snapshots"), run_at)
        .listings()
        .select(*RAW_COLUMNS)
    )


def ingest_resume(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = MID_MONTH_RUN,
    resume_at: datetime = MONTH_END_RUN,
) -> DataFrame:
    """Ingest pages fetched before ``first_run_at``, resume at ``resume_at``, and return both runs' ledger rows."""
    job = ingest.IngestJob(
        _create_warehouse_with_history(spark, data_dir),
        read_table(spark, data_dir, "areas"),
    )
    snapshots = read_table(spark, data_dir, "page_snapshots")
    first_run = job.run(snapshots, first_run_at, fetched_before=first_run_at)
    resumed_run = job.run(snapshots, resume_at)
    return first_run.ledger_rows().union(resumed_run.ledger_rows())


def ingest_restart(
    spark: SparkSession, data_dir: str, run_at: datetime = MONTH_END_RUN
) -> DataFrame:
    """Simulate a crash between the listing and ledger writes, restart and replay the run, and count the stored rows."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    areas = read_table(spark, data_dir, "areas")
    snapshots = read_table(spark, data_dir, "page_snapshots")
    ingest.IngestJob(warehouse, areas).store_listings(snapshots, run_at)

    reopened_warehouse = Warehouse(spark, warehouse.location)
    for _ in ("restart", "replay"):
        ingest.IngestJob(reopened_warehouse, areas).run(snapshots, run_at)
    return crawl_health.count_rows_per_area(
        reopened_warehouse.read("raw_listings"), reopened_warehouse.read("scrape_jobs")
    )


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse from all page snapshots and return the listing count per month and URL."""
    warehouse = Warehouse.temporary(spark)
    job = ingest.IngestJob(warehouse, read_table(spark, data_dir, "areas"))
    job.backfill(read_table(spark, data_dir, "page_snapshots"))
    listing_counts = (
        warehouse.read("raw_listings")
        .groupBy(*frontier.PAGE_KEY)
        .agg(F.count("*").alias("listings"))
    )
    return (
        warehouse.read("scrape_jobs")
        .join(listing_counts, frontier.PAGE_KEY, "left")
        .selectExpr(
            "month",
            "parent_url",
            "url",
            "status",
            "page_count",
            "coalesce(listings, 0) AS listings",
        )
    )


def pages_to_report(
    spark: SparkSession, data_dir: str, run_at: datetime = MONTH_END_RUN
) -> DataFrame:
    """Run the pipeline end to end: ingest the month's pages, rebuild the mart and return the area report."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("areas", "freguesia_map", "page_snapshots")
    )
    return monthly_job.run_monthly_job(
        _create_warehouse_with_history(spark, data_dir), *inputs, run_at
    )


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.temporary(spark, data_dir, "raw_listings", "scrape_jobs")
