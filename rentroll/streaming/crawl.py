"""Streaming queries over incoming ledger rows.

Neither query uses a watermark, so late rows are never dropped. State is keyed by URL or by row rather than
by site, so one very large site is spread across all tasks instead of causing skew.
"""

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentroll.functions.dates import truncate_to_month
from rentroll.functions.urls import extract_host
from rentroll.operators.ledger import is_success
from rentroll.sources.catalog import DELETE_FLAG_COLUMN
from rentroll.streaming.runner import FileStreamRunner


def keep_progress(feed: FileStreamRunner) -> StreamingQuery:
    """Maintain ``crawl_progress``: exact counts of attempted, completed and pending URLs per site and month.

    A URL is counted on its first attempt and again on its first success. Neither event can be retracted,
    so the totals only need to count first occurrences.
    """
    ledger_df = feed.read("scrape_jobs").withColumn(
        "month", truncate_to_month("scraped_at")
    )
    milestones = F.when(is_success(), F.lit(["tried", "done"])).otherwise(
        F.lit(["tried"])
    )
    milestones_df = ledger_df.select(
        "url", "month", F.explode(milestones).alias("milestone")
    ).dropDuplicates()
    successes_df = ledger_df.filter(is_success()).select("url", "month", "scraped_at")
    progress_df = (
        milestones_df.unionByName(successes_df, allowMissingColumns=True)
        .groupBy(extract_host("url").alias("host"), "month")
        .agg(
            F.count_if(F.col("milestone") == "tried").alias("tried_urls"),
            F.count_if(F.col("milestone") == "done").alias("done_urls"),
            F.max("scraped_at").alias("last_success_at"),
        )
        .withColumn("open_urls", F.col("tried_urls") - F.col("done_urls"))
    )
    return feed.keep_table("crawl_progress", progress_df)


def keep_failure_alerts(
    feed: FileStreamRunner,
    period: str = "10 minutes",
    step: str = "5 minutes",
    min_failures: int = 3,
    one_in: int = 4,
) -> StreamingQuery:
    """Maintain ``failure_alerts``: the sliding windows in which a site had a high failure rate.

    An alert is active while a window has at least ``min_failures`` failures and they make up at least
    ``1 / one_in`` of its distinct rows. Late successes can lower the rate, which retracts the alert.
    """
    alerts_df = (
        feed.read("scrape_jobs")
        .dropDuplicates()
        .groupBy(
            extract_host("url").alias("host"), F.window("scraped_at", period, step)
        )
        .agg(F.count("*").alias("pages"), F.count_if(~is_success()).alias("failures"))
        .filter(F.col("failures") >= min_failures)
        .withColumns(
            {
                "period_start": F.col("window.start"),
                "failure_share": F.col("failures") / F.col("pages"),
                DELETE_FLAG_COLUMN: F.col("failures") * one_in < F.col("pages"),
            }
        )
    )
    return feed.keep_table("failure_alerts", alerts_df)
