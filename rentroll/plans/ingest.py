"""Monthly ingestion of result page snapshots into raw listings and ledger rows.

A run resolves the outcome of every pending URL and records it in a write-ahead journal. It then appends
the listings, followed by the ledger rows. Both appends are keyed by run id, which makes them idempotent.
If a run is interrupted between the two, the next run completes it.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.functions.dates import month_end, truncate_to_month, timestamp
from rentroll.functions.urls import extract_slug
from rentroll.layout import DEFAULT_LAYOUT, SiteLayout
from rentroll.operators import frontier, ledger, pages
from rentroll.operators.prefilter import build_bitmap_filter
from rentroll.plans.history import ledger_history
from rentroll.sources.catalog import LEDGER_COLUMNS
from rentroll.sources.scratch import materialize, scratch_scope
from rentroll.sources.warehouse import Warehouse

_CLOSED = "closed"


@dataclass(frozen=True)
class IngestResult:
    """Provides access to the rows that an ingest run appended to the warehouse."""

    warehouse: Warehouse
    run_id: str

    def listings(self) -> DataFrame:
        """Return this run's raw listings with their source page. Available until the history is purged."""
        return self.warehouse["raw_listings"].read_batches([self.run_id]).drop("batch")

    def ledger_rows(self) -> DataFrame:
        """Return this run's ledger rows. Available until the ledger is compacted."""
        return (
            self.warehouse["scrape_jobs"]
            .read_batches([self.run_id])
            .select(*LEDGER_COLUMNS)
        )


@dataclass(frozen=True)
class IngestJob:
    """Ingests snapshots of the searches in ``areas`` into a warehouse.

    A page with a malformed card is quarantined and logged as a failure. With ``strict``, the job raises
    :class:`rentroll.errors.MalformedCardError` instead, before any listing or ledger row is written.
    """

    warehouse: Warehouse
    areas: DataFrame
    layout: SiteLayout = DEFAULT_LAYOUT
    strict: bool = False

    def pending(self, run_date: date) -> DataFrame:
        """Return the pages to fetch: parent and known child pages that have not succeeded in the given month."""
        create_tables(self.warehouse)
        completed_df = ledger.get_completed_urls(
            ledger_history(self.warehouse), run_date
        )
        searches_df = frontier.build_monthly_searches(self.areas, [run_date])
        pending_df = frontier.find_pending_pages(
            searches_df, completed_df, layout=self.layout
        )
        return pending_df.select(
            "parent_url",
            "url",
            "page_no",
            extract_slug("url", self.layout).alias("freguesia"),
        )

    def run(
        self,
        snapshots_df: DataFrame,
        run_at: datetime,
        fetched_before: datetime | None = None,
    ) -> IngestResult:
        """Ingest the pages that have not yet succeeded in the month of ``run_at``, using it as ``scraped_at``.

        The run id is derived from ``run_at``, so reusing it restarts an interrupted run and is a no-op for
        a completed one. ``fetched_before`` excludes later snapshots, such as those of a crawl in progress.
        """
        if fetched_before:
            snapshots_df = snapshots_df.filter(
                F.col("fetched_at") < timestamp(fetched_before)
            )
        run_id = self.store_listings(snapshots_df, run_at)
        finalize_run(self.warehouse)
        return IngestResult(self.warehouse, run_id)

    def backfill(self, snapshots_df: DataFrame) -> IngestResult:
        """Ingest every month of an archive in one pass, using the last second of each month as ``scraped_at``."""
        months = [
            row.month
            for row in snapshots_df.select(
                truncate_to_month("fetched_at").alias("month")
            )
            .distinct()
            .collect()
        ]
        run_id = f"backfill-{uuid.uuid4().hex}"
        self._store_listings(snapshots_df, run_id, months, month_end("month"))
        finalize_run(self.warehouse)
        return IngestResult(self.warehouse, run_id)

    def store_listings(self, snapshots_df: DataFrame, run_at: datetime) -> str:
        """Execute the first phase of :meth:`run`, up to and including the listings write, and return the run id."""
        run_id = f"run-{run_at:%Y%m%dT%H%M%S%f}"
        self._store_listings(snapshots_df, run_id, [run_at], timestamp(run_at))
        return run_id

    @scratch_scope()
    def _store_listings(
        self,
        snapshots_df: DataFrame,
        run_id: str,
        months: Sequence[date],
        scraped_at: Column,
    ) -> None:
        create_tables(self.warehouse)
        finalize_run(self.warehouse)
        listings_table = self.warehouse["raw_listings"]
        journal_table = self.warehouse["ingest_journal"]
        if listings_table.has_stored(run_id):
            return

        completed_df = materialize(
            ledger.get_completed_urls(ledger_history(self.warehouse), *months)
        )
        month_snapshots_df = ledger.filter_by_months(snapshots_df, "fetched_at", months)
        # Join only the keys to avoid shuffling HTML. The frontier ignores completed pages that are bitmap false positives.
        pending_keys_df = month_snapshots_df.select(frontier.PAGE_KEY).join(
            completed_df, frontier.PAGE_KEY, "left_anti"
        )
        pending_df = month_snapshots_df.filter(
            build_bitmap_filter(pending_keys_df, frontier.PAGE_KEY)
        )
        # Resolve outcomes on narrow rows, so cards are shuffled only once, in the final join on page_id.
        pages_with_id_df = pages.parse_pages(pending_df, self.layout).withColumn(
            "page_id", F.monotonically_increasing_id()
        )
        with pages.limit_arrow_batch_size(snapshots_df.sparkSession):
            parsed_df = materialize(pages_with_id_df, compress=True)
        attempts_df = pages.select_first_valid_attempts(
            parsed_df, "page_id", layout=self.layout
        )
        searches_df = frontier.build_monthly_searches(self.areas, months)
        outcomes_df = journal_table.replace(
            frontier.resolve_page_outcomes(
                searches_df, completed_df, attempts_df, self.layout
            ).withColumn("scraped_at", scraped_at),
            audit=pages.refuse_broken_pages if self.strict else None,
        )
        journal_table.add_note(run_id)

        succeeded_df = outcomes_df.filter(ledger.is_success()).select(
            "page_id", "scraped_at"
        )
        cards_df = pages.explode_cards(
            parsed_df.join(succeeded_df, "page_id"),
            "url",
            "scraped_at",
            layout=self.layout,
        )
        listings_table.append(cards_df, run_id)


def create_tables(warehouse: Warehouse) -> None:
    """Create the listings and ledger tables if they do not exist. Existing rows are preserved."""
    warehouse["raw_listings"].create()
    warehouse["scrape_jobs"].create()


def finalize_run(warehouse: Warehouse) -> None:
    """Write any outstanding quarantine and ledger rows for the latest run, provided its listings are committed."""
    journal_table = warehouse["ingest_journal"]
    if not journal_table.exists() or _CLOSED in (notes := journal_table.notes()):
        return
    for run_id in notes.intersection(warehouse["raw_listings"].batches()):
        outcomes_df = journal_table.read()
        warehouse["page_quarantine"].append(pages.broken_pages(outcomes_df), run_id)
        warehouse["scrape_jobs"].append(outcomes_df, run_id)
        journal_table.add_note(_CLOSED)


def compact_ledger(warehouse: Warehouse) -> DataFrame:
    """Compact the ledger to one row per URL and month. Readers see the previous version until the write commits."""
    finalize_run(warehouse)
    table = warehouse["scrape_jobs"]
    return table.replace(ledger.compact(table.read()))


def extract_cards(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    layout: SiteLayout = DEFAULT_LAYOUT,
    strict: bool = False,
) -> DataFrame:
    """Extract the cards from every valid snapshot, regardless of URL or attempt, without using the ledger.

    Pages with a malformed card yield no cards and overwrite the ``broken_pages`` table. With ``strict``, they
    raise :class:`rentroll.errors.MalformedCardError` before anything is written.
    """
    with pages.limit_arrow_batch_size(snapshots_df.sparkSession):
        parsed_df = materialize(pages.parse_pages(snapshots_df, layout), compress=True)
    if strict:
        pages.refuse_broken_pages(parsed_df)
    warehouse["broken_pages"].replace(pages.broken_pages(parsed_df))
    return pages.explode_cards(
        pages.filter_well_formed_pages(parsed_df), *pages.FETCH_KEY, layout=layout
    )
