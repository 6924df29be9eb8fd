"""The crawl frontier: the pages of each search in a month, and which of them are still pending.

Each search has a parent (page 1) and children (the remaining pages). The hierarchy is only one level
deep, so the frontier is computed with a few joins and needs no iteration.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.functions.dates import first_of_month
from rentroll.functions.urls import build_page_url, build_search_url
from rentroll.layout import DEFAULT_LAYOUT, SiteLayout
from rentroll.operators.ledger import FAILURE

PAGE_KEY = ["month", "url"]
SEARCH_KEY = ["month", "parent_url"]

_PAGES_PER_RANGE = 10_000


def distinct_search_urls(areas: DataFrame) -> DataFrame:
    """Return the distinct ``parent_url`` values for the given areas."""
    return areas.select(
        build_search_url("base_url", "municipality", "slug").alias("parent_url")
    ).distinct()


def build_monthly_searches(areas: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Return one row per search and distinct ``month`` in ``dates``."""
    months = F.array(
        *[F.lit(month) for month in sorted({first_of_month(day) for day in dates})]
    )
    return distinct_search_urls(areas).withColumn(
        "month", F.explode(months.cast("array<date>"))
    )


def expand_pages(searches: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Explode each search into one row per page, with ``page_no`` and ``url``.

    Page 1 is included regardless of ``page_count``. Searches are split into page ranges and
    repartitioned first, so that a very large search does not skew a single task.
    """
    last_page = F.greatest("page_count", F.lit(1)).cast("long")
    page_ranges = searches.withColumn(
        "first",
        F.explode(
            F.sequence(F.lit(1).cast("long"), last_page, F.lit(_PAGES_PER_RANGE))
        ),
    )
    page_numbers = F.sequence(
        "first", F.least(F.col("first") + (_PAGES_PER_RANGE - 1), last_page)
    ).cast("array<int>")
    return (
        page_ranges.repartition(
            searches.sparkSession.sparkContext.defaultParallelism, "parent_url", "first"
        )
        .select(*SEARCH_KEY, F.explode(page_numbers).alias("page_no"))
        .withColumn("url", build_page_url("parent_url", "page_no", layout))
    )


def find_pending_pages(
    searches: DataFrame,
    completed: DataFrame,
    results: DataFrame | None = None,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the pages of ``searches`` that are not in ``completed``.

    A completed parent keeps its stored page count for the rest of the month, which lets a run resume.
    Other parents take their count from ``results``; without a count, no child pages are generated.
    """
    stored_counts = completed.selectExpr(
        "month", "url AS parent_url", "page_count", "true AS is_completed"
    )
    with_counts = searches.join(stored_counts, SEARCH_KEY, "left")
    if results is not None:
        fetched_counts = results.selectExpr(
            "month", "url AS parent_url", "page_count AS fresh_count"
        )
        page_count = F.when(F.col("is_completed"), F.col("page_count")).otherwise(
            F.col("fresh_count")
        )
        with_counts = with_counts.join(fetched_counts, SEARCH_KEY, "left").withColumn(
            "page_count", page_count
        )
    return expand_pages(with_counts, layout).join(completed, PAGE_KEY, "left_anti")


def resolve_page_outcomes(
    searches: DataFrame,
    completed: DataFrame,
    results: DataFrame,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Join each pending page to its row in ``results``, marking pages that were never fetched as failed.

    Results for URLs outside the frontier are ignored. Only parent pages keep their page count.
    """
    return (
        find_pending_pages(searches, completed, results, layout)
        .join(results, PAGE_KEY, "left")
        .withColumns(
            {
                "reason": F.when(F.isnull("status"), "not_fetched").otherwise(
                    F.col("reason")
                ),
                "status": F.coalesce("status", F.lit(FAILURE)),
                "page_count": F.when(F.col("page_no") == 1, F.col("page_count")),
                "listings": F.coalesce("listings", F.lit(0)),
            }
        )
    )
