"""Crawl health queries over the ledger and page snapshots."""

from pyspark.sql import DataFrame, SparkSession

from rentroll.operators import capture_health, crawl_health, pages
from rentroll.plans.ingest import compact_ledger
from rentroll.queries.ingest import read_validated_pages
from rentroll.sources.inputs import read_table
from rentroll.sources.warehouse import Warehouse

LEDGER_ROWS_SQL = """
SELECT *, date_trunc('month', scraped_at)::DATE AS month, split_part(url, '/', 3) AS host, status = 'success' AS ok
FROM scrape_jobs
"""


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captured and missing result pages per search and month."""
    return crawl_health.coverage(read_table(spark, data_dir, "scrape_jobs"))


CRAWL_COVERAGE_SQL = f"""
WITH searches AS (
    SELECT parent_url, month, bool_or(ok AND url = parent_url) AS parent_done, list(url) FILTER (ok) AS done,
           first(page_count ORDER BY scraped_at DESC, page_count DESC NULLS LAST)
               FILTER (ok AND url = parent_url) AS expected_pages,
           count(DISTINCT url) FILTER (ok) AS done_pages, count(DISTINCT url) AS tried
    FROM ({LEDGER_ROWS_SQL}) GROUP BY ALL)
SELECT parent_url, month, expected_pages, done_pages, tried - done_pages AS failed_pages,
       CASE WHEN parent_done THEN len([n FOR n IN generate_series(2, coalesce(expected_pages, 0))
                                       IF NOT list_contains(done, parent_url || 'pagina-' || n)]) END AS missing_pages,
       coalesce(missing_pages = 0, false) AS complete
FROM searches
"""


def url_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each URL's consecutive failures and recovery times, to detect dead or blocked pages."""
    return crawl_health.find_failure_streaks(read_table(spark, data_dir, "scrape_jobs"))


FAILURE_STREAKS_SQL = f"""
WITH events AS (SELECT url, scraped_at, bool_or(ok) AS ok FROM ({LEDGER_ROWS_SQL}) GROUP BY ALL),
numbered AS (SELECT *, count(*) FILTER (ok) OVER (PARTITION BY url ORDER BY scraped_at DESC) AS streak FROM events)
SELECT url, min(scraped_at) AS first_failed_at, max(scraped_at) FILTER (NOT ok) AS last_failed_at,
       count(*) FILTER (NOT ok) AS failures, max(scraped_at) FILTER (ok) AS recovered_at
FROM numbered GROUP BY url, streak HAVING failures > 0
"""


def crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the ledger into crawl runs per host, since it has no run ID."""
    return crawl_health.sessionize_runs(read_table(spark, data_dir, "scrape_jobs"))


CRAWL_RUNS_SQL = f"""
WITH gaps AS (
    SELECT *, scraped_at > lag(scraped_at) OVER (PARTITION BY host ORDER BY scraped_at) + INTERVAL 30 MINUTE AS starts
    FROM (SELECT DISTINCT * FROM ({LEDGER_ROWS_SQL}))
), numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY host ORDER BY scraped_at) AS run FROM gaps)
SELECT host, min(scraped_at) AS started_at, max(scraped_at) AS ended_at, count(*) AS pages,
       count(*) FILTER (NOT ok) AS failures, count(DISTINCT parent_url) AS parents
FROM numbered GROUP BY host, run
"""


def unledgered_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing writes with no matching ledger success, left by runs interrupted before their ledger write."""
    raw_listings = read_table(spark, data_dir, "raw_listings", spread=False)
    return crawl_health.find_unconfirmed_writes(
        raw_listings, read_table(spark, data_dir, "scrape_jobs")
    )


UNCONFIRMED_WRITES_SQL = """
WITH writes AS (
    SELECT freguesia, scraped_at, count(*) AS listing_rows FROM raw_listings WHERE freguesia IS NOT NULL GROUP BY ALL
), successes AS (
    SELECT string_split(url, '/')[6] AS slug, scraped_at AS done_at FROM scrape_jobs WHERE status = 'success')
SELECT *, (SELECT min(done_at) FROM successes WHERE slug = freguesia AND done_at > scraped_at) AS next_success_at
FROM writes ANTI JOIN successes ON slug = freguesia AND done_at BETWEEN scraped_at AND scraped_at + INTERVAL 1 SECOND
"""


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored ledger to one row per URL and month, without changing which URLs a run would skip."""
    compacted = compact_ledger(Warehouse.temporary(spark, data_dir, "scrape_jobs"))
    return compacted.select(
        "url",
        "month",
        "parent_url",
        "status",
        "page_count",
        "scraped_at",
        "folded_rows",
    )


COMPACTED_LEDGER_SQL = f"""
SELECT url, month, parent_url, status, page_count, scraped_at, count(*) OVER (PARTITION BY url, month) AS folded_rows
FROM ({LEDGER_ROWS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY url, month ORDER BY ok DESC, scraped_at DESC, page_count DESC NULLS LAST, parent_url, status) = 1
"""


def fetch_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch outcomes per site, month and attempt number, to show failure causes and retry success."""
    return capture_health.summarise_outcomes(read_validated_pages(spark, data_dir))


def advertised_vs_captured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search's advertised listing count with the distinct listings captured from its pages."""
    return capture_health.compute_listing_coverage(
        read_validated_pages(spark, data_dir), read_table(spark, data_dir, "areas")
    )


def repeated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find different URLs that returned the same cards, e.g. when a site serves page 1 in place of a later page."""
    return capture_health.find_duplicate_pages(read_validated_pages(spark, data_dir))


def markup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect CSS classes added to or removed from a site between months, which may break extraction."""
    return capture_health.detect_class_drift(
        pages.extract_css_classes(read_table(spark, data_dir, "page_snapshots"))
    )
