"""Crawl health metrics derived from the ledger: coverage, failure streaks, runs and unconfirmed writes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentroll.functions.dates import epoch_minutes, truncate_to_month
from rentroll.functions.grouping import post_join_group_key, aggregate_by
from rentroll.functions.urls import (
    extract_host,
    extract_page_number,
    strip_page_suffix,
    extract_slug,
)
from rentroll.operators.ledger import is_success
from rentroll.operators.running import with_running
from rentroll.sources.catalog import LEDGER_COLUMNS
from rentroll.sources.scratch import materialize


def coverage(ledger: DataFrame) -> DataFrame:
    """Count the completed, failed and missing pages per search and month.

    The missing count is expected minus completed child pages, which avoids enumerating them.
    It is null, and the search is incomplete, until the parent page succeeds.
    """
    search_key = ["parent_url", "month"]
    entries = ledger.withColumn("month", truncate_to_month("scraped_at"))
    latest_count = F.max(F.struct("scraped_at", "page_count"))["page_count"].alias(
        "expected_pages"
    )
    parents = aggregate_by(
        entries.filter(is_success() & (F.col("url") == F.col("parent_url"))),
        search_key,
        latest_count,
    )
    parents = materialize(
        parents.withColumn("children", F.greatest("expected_pages", F.lit(1)) - 1)
    )
    url_status = entries.groupBy(*search_key, "url").agg(
        F.bool_or(is_success()).alias("done")
    )
    is_child = (strip_page_suffix("url") == F.col("parent_url")) & extract_page_number(
        "url"
    ).between(2, F.col("expected_pages"))
    return (
        url_status.join(parents, search_key, "left")
        .groupBy(post_join_group_key(*search_key, "expected_pages"))
        .agg(
            F.count_if("done").alias("done_pages"),
            F.count_if(~F.col("done")).alias("failed_pages"),
            (F.max("children") - F.count_if(F.col("done") & is_child)).alias(
                "missing_pages"
            ),
        )
        .selectExpr(
            "keys.*",
            "done_pages",
            "failed_pages",
            "missing_pages",
            "missing_pages <=> 0 AS complete",
        )
    )


def find_failure_streaks(ledger: DataFrame) -> DataFrame:
    """Return each streak of consecutive failures per URL, with its recovery time.

    Rows with the same URL and timestamp count as one event, which is a success if any of them succeeded.
    Failures are grouped into streaks by the timestamp of their next success.
    """
    events = ledger.groupBy("url", "scraped_at").agg(
        F.bool_or(is_success()).alias("succeeded")
    )
    next_success = {
        "recovered_at": ("min", F.when(F.col("succeeded"), F.col("scraped_at")))
    }
    return (
        with_running(
            events,
            ["url"],
            "scraped_at",
            epoch_minutes("scraped_at"),
            after=next_success,
        )
        .filter(~F.col("succeeded"))
        .groupBy("url", "recovered_at")
        .agg(
            F.min("scraped_at").alias("first_failed_at"),
            F.max("scraped_at").alias("last_failed_at"),
            F.count("*").alias("failures"),
        )
        .select("url", "first_failed_at", "last_failed_at", "failures", "recovered_at")
    )


def sessionize_runs(ledger: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Sessionize each host's ledger rows into runs, starting a new run after a gap of more than ``max_gap_minutes``.

    Such a gap cannot occur within a time slot of that length, so the window sorts slots instead of rows.
    """
    slot = F.floor(epoch_minutes("scraped_at") / max_gap_minutes).alias("slot")
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    slot_stats = materialize(
        ledger.select(*LEDGER_COLUMNS)
        .distinct()
        .withColumns(
            {"started_at": F.col("scraped_at"), "ended_at": F.col("scraped_at")}
        )
        .groupBy(extract_host("url").alias("host"), slot, "parent_url")
        .agg(
            *time_bounds,
            F.count("*").alias("pages"),
            F.count_if(~is_success()).alias("failures"),
        )
    )
    host_window = Window.partitionBy("host").orderBy("slot")
    is_new_run = F.col("started_at") - F.lag("ended_at").over(
        host_window
    ) > F.make_dt_interval(mins=F.lit(max_gap_minutes))
    slots = (
        slot_stats.groupBy("host", "slot")
        .agg(*time_bounds)
        .withColumn("paused", is_new_run)
    )
    run_ids = materialize(
        slots.select(
            "host", "slot", F.count_if("paused").over(host_window).alias("run")
        )
    )
    return (
        slot_stats.join(run_ids, ["host", "slot"])
        .groupBy("host", "run")
        .agg(
            *time_bounds,
            F.sum("pages").alias("pages"),
            F.sum("failures").alias("failures"),
            F.count_distinct("parent_url").alias("parents"),
        )
        .drop("run")
    )


def find_unconfirmed_writes(
    raw: DataFrame, ledger: DataFrame, grace_seconds: int = 1
) -> DataFrame:
    """Return listing writes that are not followed by a ledger success for their area within ``grace_seconds``.

    A write is the set of raw rows with the same area and timestamp. Writes and successes are unioned
    into one timeline per area to avoid a range join.
    """
    writes = raw.selectExpr(
        "freguesia", "scraped_at", "1 AS listing_rows", "false AS succeeded"
    )
    successes = ledger.filter(is_success()).select(
        extract_slug("url"), "scraped_at", F.lit(0), F.lit(True)
    )
    timeline = (
        writes.union(successes)
        .filter(F.isnotnull("freguesia"))
        .groupBy("freguesia", "scraped_at")
        .agg(
            F.sum("listing_rows").alias("listing_rows"),
            F.bool_or("succeeded").alias("succeeded"),
        )
    )
    next_success = {
        "next_success_at": ("min", F.when(F.col("succeeded"), F.col("scraped_at")))
    }
    exceeds_grace = F.col("next_success_at") - F.col("scraped_at") > F.make_dt_interval(
        secs=F.lit(grace_seconds)
    )
    return (
        with_running(
            timeline,
            ["freguesia"],
            "scraped_at",
            epoch_minutes("scraped_at"),
            after=next_success,
        )
        .filter(~F.col("succeeded") & (F.isnull("next_success_at") | exceeds_grace))
        .drop("succeeded")
    )


def count_rows_per_area(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count the listing, success and failure rows per slug. Null slugs are treated as the empty string."""
    listings = raw.select("freguesia", F.lit("listing").alias("kind"))
    jobs = ledger.select(
        extract_slug("url"), F.when(is_success(), "success").otherwise("failure")
    )
    counts = [
        F.count_if(F.col("kind") == kind).alias(f"{kind}_rows")
        for kind in ("listing", "success", "failure")
    ]
    return (
        listings.union(jobs).fillna("", ["freguesia"]).groupBy("freguesia").agg(*counts)
    )
