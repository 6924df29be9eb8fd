"""Health checks on captured pages: fetch outcomes, listing coverage, duplicate pages and CSS class drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.functions.dates import truncate_to_month
from rentroll.functions.grouping import post_join_group_key
from rentroll.functions.urls import extract_host, extract_page_number, strip_page_suffix
from rentroll.operators import frontier
from rentroll.operators.ledger import is_success
from rentroll.operators.pages import FETCH_KEY, select_first_valid_attempts
from rentroll.sources.scratch import materialize

_OUTCOME_COLUMNS = {
    "timeout": "timeouts",
    "no_count": "no_count",
    "no_card": "no_card",
    "no_detail": "no_detail",
    "valid": "valid",
}


def summarise_outcomes(pages: DataFrame) -> DataFrame:
    """Count the distinct fetches by outcome, per host, month and attempt number."""
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(name)
        for outcome, name in _OUTCOME_COLUMNS.items()
    ]
    return (
        pages.select(*FETCH_KEY, "outcome")
        .distinct()
        .groupBy(
            extract_host("url").alias("host"),
            truncate_to_month("fetched_at").alias("month"),
            "attempt",
        )
        .agg(F.count("*").alias("fetches"), *counts)
        .withColumn("valid_share", F.col("valid") / F.col("fetches"))
    )


def compute_listing_coverage(pages: DataFrame, areas: DataFrame) -> DataFrame:
    """Compare the distinct listings captured with the count advertised on the first page, per search and month."""
    results = _results_with_ids(pages)
    first_pages = materialize(
        results.filter(F.isnotnull("listing_count"))
        .selectExpr(
            "month",
            "url AS parent_url",
            "page_count AS last_page",
            "listing_count AS advertised",
        )
        .join(frontier.distinct_search_urls(areas), "parent_url", "left_semi")
    )
    cards = (
        results.withColumn("parent_url", strip_page_suffix("url"))
        .join(first_pages, frontier.SEARCH_KEY)
        .filter(
            (F.col("url") == F.col("parent_url"))
            | extract_page_number("url").between(2, F.col("last_page"))
        )
        .select(
            "*",
            F.posexplode_outer(F.when(is_success(), F.col("ids"))).alias(
                "offset", "id"
            ),
        )
    )
    return (
        cards.groupBy(post_join_group_key("parent_url", "month", "advertised"))
        .agg(
            F.count_if(is_success() & (F.coalesce("offset", F.lit(0)) == 0)).alias(
                "pages_done"
            ),
            F.count("id").alias("cards"),
            F.count_distinct(F.nullif("id", F.lit(""))).alias("distinct_listings"),
        )
        .select("keys.*", "pages_done", "cards", "distinct_listings")
        .withColumn("coverage", F.try_divide("distinct_listings", "advertised"))
    )


def find_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Return the URLs whose ordered card ids match those of a lexicographically smaller URL in the same month."""
    non_empty_pages = _results_with_ids(pages).filter(F.col("listings") > 0)
    canonical_pages = materialize(
        non_empty_pages.groupBy("month", "ids")
        .agg(F.min("url").alias("same_as"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        non_empty_pages.join(canonical_pages, ["month", "ids"])
        .filter(F.col("url") != F.col("same_as"))
        .selectExpr("month", "url", "same_as", "listings AS cards")
    )


def detect_class_drift(css_classes: DataFrame) -> DataFrame:
    """Return the CSS classes whose share of a host's pages changed by at least 50 percentage points month over month."""
    host_month_key = ["host", "month"]
    # Append a null class to every page to get the page totals in the same pass.
    class_name = F.explode(F.array_append("classes", F.lit(None).cast("string"))).alias(
        "class_name"
    )
    counts = (
        css_classes.distinct()
        .select(
            extract_host("url").alias("host"),
            truncate_to_month("fetched_at").alias("month"),
            class_name,
        )
        .groupBy(*host_month_key, "class_name")
        .agg(F.count("*").alias("pages"))
    )
    stack_expr = "stack(2, month, pages, 0L, add_months(month, 1), 0L, pages) AS (month, now, before)"
    paired_counts = materialize(
        counts.selectExpr("host", "class_name", stack_expr)
        .groupBy(*host_month_key, "class_name")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    totals = paired_counts.filter("class_name IS NULL AND now > 0 AND before > 0")
    # Cross-multiply as integers, since floating-point rounding could misclassify a difference of exactly 0.5.
    current, previous, current_total, previous_total = (
        F.col(name).cast("decimal(18, 0)")
        for name in ("now", "before", "all_now", "all_before")
    )
    return (
        paired_counts.join(
            totals.selectExpr(
                *host_month_key, "now AS all_now", "before AS all_before"
            ),
            host_month_key,
        )
        .filter(
            F.abs(current * previous_total - previous * current_total) * 2
            >= current_total * previous_total
        )
        .selectExpr(
            *host_month_key,
            "class_name",
            "before / all_before AS share_before",
            "now / all_now AS share_now"
        )
    )


def _results_with_ids(pages: DataFrame) -> DataFrame:
    results = select_first_valid_attempts(
        pages.withColumn("ids", F.col("cards.id")), "listing_count", "ids"
    )
    return materialize(
        results.select(
            *frontier.PAGE_KEY,
            "status",
            "page_count",
            "listing_count",
            "listings",
            "ids"
        )
    )
