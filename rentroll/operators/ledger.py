"""Job ledger operations: monthly completion lookups and compaction."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.functions.dates import first_of_month, truncate_to_month
from rentroll.functions.grouping import aggregate_by

SUCCESS, FAILURE = "success", "failure"


def is_success() -> Column:
    """Return whether a ledger row records a success. Any other status is a failure."""
    return F.col("status") == SUCCESS


def filter_by_months(
    df: DataFrame, timestamp_col: str, dates: Iterable[date]
) -> DataFrame:
    """Keep rows whose timestamp falls in the month of any of ``dates``, adding a ``month`` column if absent.

    Filters on both a timestamp range, for predicate pushdown, and ``month``, for partition pruning
    on tables partitioned by month.
    """
    months = sorted({first_of_month(day) for day in dates})
    if "month" not in df.columns:
        df = df.withColumn("month", truncate_to_month(timestamp_col))
    if not months:
        return df.filter(F.lit(False))
    start = F.lit(months[0])
    end = F.add_months(F.lit(months[-1]), 1)
    in_range = (F.col(timestamp_col) >= start.cast("timestamp_ntz")) & (
        F.col(timestamp_col) < end.cast("timestamp_ntz")
    )
    return df.filter(in_range & F.col("month").isin(months))


def get_completed_urls(ledger: DataFrame, *run_dates: date) -> DataFrame:
    """Return the URLs that succeeded in the calendar month of any run date, one row per ``month`` and URL.

    Failures never override a success. The page count comes from the latest success, with ties broken
    by the largest count.
    """
    successes = filter_by_months(ledger, "scraped_at", run_dates).filter(is_success())
    latest = aggregate_by(
        successes,
        ["month", "url"],
        F.max(F.struct("scraped_at", "page_count")).alias("latest"),
    )
    return latest.selectExpr(
        "month", "url", "latest.page_count", "latest.scraped_at AS completed_at"
    )


def compact(ledger: DataFrame) -> DataFrame:
    """Compact the ledger to one row per URL and month, without changing which URLs a run would skip.

    Keeps the latest success, or the latest failure if there is no success. ``folded_rows`` is the number
    of original rows it represents, including those from earlier compactions.
    """
    # The ranking fields are inverted so that min() selects the row to keep.
    sort_key = F.struct(
        (~is_success()).alias("failed"),
        (F.col("month").cast("timestamp_ntz") - F.col("scraped_at")).alias("age"),
        F.isnull("page_count").alias("uncounted"),
        (-F.col("page_count").cast("long")).alias("fewer_pages"),
        "parent_url",
        "status",
        "page_count",
        "scraped_at",
    )
    row_count = (
        F.coalesce("folded_rows", F.lit(1))
        if "folded_rows" in ledger.columns
        else F.lit(1)
    )
    return aggregate_by(
        ledger.withColumn("month", truncate_to_month("scraped_at")),
        ["url", "month"],
        F.min(sort_key).alias("kept"),
        F.sum(row_count).alias("folded_rows"),
    ).select(
        "url",
        "month",
        "kept.parent_url",
        "kept.status",
        "kept.page_count",
        "kept.scraped_at",
        "folded_rows",
    )
