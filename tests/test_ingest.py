"""Tests for batch ingestion: skipping completed URLs, ledger entries and crash recovery."""

from datetime import date

import pytest
from pyspark import TaskContext

from rentroll.errors import MalformedCardError
from rentroll.layout import SiteLayout
from rentroll.operators import frontier, ledger
from rentroll.plans.ingest import IngestJob, compact_ledger, extract_cards
from rentroll.sources.inputs import table_path
from tests.support.build import (
    AREA,
    PARENT_URL,
    at,
    card,
    create_df,
    ledger_row,
    page,
    snapshot,
    url,
)
from tests.support.compare import collect_sorted_rows
from tests.support.faults import crash_while_writing

FIRST_RUN = at("2024-01-25")
SECOND_RUN = at("2024-01-26")
THREE_PAGES = [
    snapshot(page(card("a"), card("a"), total="61")),
    snapshot(None, page=2),
    snapshot(page(card("b"), total="61"), page=2, attempt=2),
    snapshot(page(card("c"), card("d", price=None), total="61"), page=3),
    snapshot(page(card("stray"), total="61"), page=4),
]
EXPECTED_LEDGER = [
    (url(1), "success", 3),
    (url(2), "success", None),
    (url(3), "failure", None),
]


@pytest.fixture
def areas(spark):
    return create_df(spark, "areas", [AREA, AREA])


@pytest.fixture
def snapshots(spark):
    return create_df(spark, "page_snapshots", THREE_PAGES * 2)


def read_stored_ids(warehouse):
    return "".join(
        id for (id,) in collect_sorted_rows(warehouse.read("raw_listings"), "id")
    )


def read_stored_ledger(warehouse):
    return collect_sorted_rows(
        warehouse.read("scrape_jobs"), "url", "status", "page_count"
    )


def test_replay_is_idempotent_and_later_run_retries_only_failures(
    warehouse, areas, snapshots
):
    for _ in range(2):
        IngestJob(warehouse, areas).run(snapshots, FIRST_RUN)
        assert (read_stored_ids(warehouse), read_stored_ledger(warehouse)) == (
            "aab",
            EXPECTED_LEDGER,
        )
    quarantined = collect_sorted_rows(
        warehouse.read("page_quarantine"), "url", "reason", "defect"
    )
    assert quarantined == [(url(3), "broken_card", "card 2 has no price")]

    second_run = IngestJob(warehouse, areas).run(snapshots, SECOND_RUN)
    assert collect_sorted_rows(second_run.ledger_rows()) == [
        ledger_row(3, "failure", seen=SECOND_RUN)
    ]
    assert second_run.listings().isEmpty()
    assert read_stored_ids(warehouse) == "aab"


@pytest.mark.parametrize("table", ["ingest_journal", "raw_listings", "scrape_jobs"])
def test_restart_after_crash_writes_rows_exactly_once(
    warehouse, areas, snapshots, table
):
    with crash_while_writing(table):
        IngestJob(warehouse, areas).run(snapshots, FIRST_RUN)
    assert (read_stored_ids(warehouse), read_stored_ledger(warehouse)) == (
        "aab" if table == "scrape_jobs" else "",
        [],
    )
    IngestJob(warehouse, areas).run(snapshots, FIRST_RUN)
    assert (read_stored_ids(warehouse), read_stored_ledger(warehouse)) == (
        "aab",
        EXPECTED_LEDGER,
    )


def test_new_run_recovers_interrupted_run_first(warehouse, areas, snapshots):
    with crash_while_writing("scrape_jobs"):
        IngestJob(warehouse, areas).run(snapshots, FIRST_RUN)
    IngestJob(warehouse, areas).run(snapshots, SECOND_RUN)
    assert (read_stored_ids(warehouse), read_stored_ledger(warehouse)) == (
        "aab",
        [*EXPECTED_LEDGER, EXPECTED_LEDGER[2]],
    )


def test_task_retries_do_not_change_output(warehouse, areas, snapshots):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of a task")

    IngestJob(warehouse, areas).run(
        snapshots.mapInArrow(fail_first_attempt, snapshots.schema), FIRST_RUN
    )
    assert (read_stored_ids(warehouse), read_stored_ledger(warehouse)) == (
        "aab",
        EXPECTED_LEDGER,
    )


def test_strict_mode_raises_on_malformed_card_before_writing(
    warehouse, areas, snapshots
):
    with pytest.raises(MalformedCardError):
        extract_cards(warehouse, snapshots, strict=True)
    assert not warehouse["broken_pages"].exists()
    with pytest.raises(MalformedCardError):
        IngestJob(warehouse, areas, strict=True).run(snapshots, FIRST_RUN)
    assert (read_stored_ids(warehouse), read_stored_ledger(warehouse)) == ("", [])


def test_parent_page_without_container_fails_but_child_pages_are_ingested(
    spark, warehouse, areas
):
    snapshot_rows = [
        snapshot(page(card("a"), total="31", container="other")),
        snapshot(page(card("rescue"), total="31"), attempt=2),
        snapshot(page(card("b")), page=2),
    ]
    IngestJob(warehouse, areas).run(
        create_df(spark, "page_snapshots", snapshot_rows), FIRST_RUN
    )
    assert read_stored_ids(warehouse) == "b"
    assert read_stored_ledger(warehouse) == [
        (url(1), "failure", 2),
        (url(2), "success", None),
    ]


def test_backfill_processes_each_month_independently(spark, warehouse, areas):
    snapshot_rows = [
        snapshot(page(card("a"), total="31"), seen="2024-01-31 23:59:59.999999"),
        snapshot(page(card("b")), page=2, seen="2024-02-01"),
    ]
    run = IngestJob(warehouse, areas).backfill(
        create_df(spark, "page_snapshots", snapshot_rows)
    )
    january_end = "2024-01-31 23:59:59"
    february_end = "2024-02-29 23:59:59"
    expected = {
        ledger_row(1, page_count=2, seen=january_end),
        ledger_row(2, "failure", seen=january_end),
        ledger_row(1, "failure", seen=february_end),
    }
    assert set(collect_sorted_rows(run.ledger_rows())) == expected
    assert collect_sorted_rows(run.listings(), "id", "scraped_at") == [
        ("a", at(january_end))
    ]


def test_custom_layout_controls_pagination(spark, warehouse, areas):
    layout = SiteLayout(page_size=1, page_prefix="?p=", slug_piece=4, max_attempts=4)
    snapshot_rows = [
        snapshot(page(card("a"), total="2"), attempt=4),
        (f"{PARENT_URL}?p=2", 1, page(card("b")), FIRST_RUN),
    ]
    run = IngestJob(warehouse, areas, layout).run(
        create_df(spark, "page_snapshots", snapshot_rows), FIRST_RUN
    )
    assert collect_sorted_rows(run.listings(), "id", "freguesia") == [
        ("a", "town"),
        ("b", "town"),
    ]


@pytest.mark.parametrize(
    ("history", "pending"),
    [
        (
            [
                ledger_row(page_count=3, seen="2024-01-01"),
                ledger_row(2),
                ledger_row(3, "failure"),
            ],
            [3],
        ),
        (
            [
                ledger_row(page_count=3, seen="2023-12-31 23:59:59.999999"),
                ledger_row(page_count=3, seen="2023-01-15"),
            ],
            [1],
        ),
        (
            [
                ledger_row(page_count=5),
                ledger_row(page_count=2, seen="2024-01-11"),
                ledger_row(1, "failure", seen="2024-01-12"),
            ],
            [2],
        ),
        (
            [ledger_row(page_count=5), ledger_row(page_count=None, seen="2024-01-11")],
            [],
        ),
    ],
)
def test_pending_urls_use_latest_success_in_calendar_month(
    spark, warehouse, areas, history, pending
):
    warehouse["scrape_jobs"].replace(create_df(spark, "scrape_jobs", history))
    assert collect_sorted_rows(
        IngestJob(warehouse, areas).pending(date(2024, 1, 15)), "url"
    ) == [(url(n),) for n in pending]


def test_large_page_count_is_fully_expanded_across_partitions(spark):
    search_df = create_df(
        spark,
        "month date, parent_url string, page_count int",
        [(date(2024, 1, 1), PARENT_URL, 200_001)],
    )
    pages_df = frontier.expand_pages(search_df).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    row_count, url_count, max_page_no, partition_count = pages_df.selectExpr(
        "count(*)", "count(DISTINCT url)", "max(page_no)", "count(DISTINCT task)"
    ).first()
    assert row_count == url_count == max_page_no == 200_001
    assert partition_count >= min(2, spark.sparkContext.defaultParallelism)


def test_compaction_is_atomic_idempotent_and_preserves_completed_urls(
    warehouse, awkward_dir
):
    warehouse["scrape_jobs"].attach(table_path(awkward_dir, "scrape_jobs"))
    original_rows = collect_sorted_rows(warehouse.read("scrape_jobs"))
    months = {row[-1] for row in original_rows}
    completed_urls = collect_sorted_rows(
        ledger.get_completed_urls(warehouse.read("scrape_jobs"), *months)
    )

    with crash_while_writing("scrape_jobs"):
        compact_ledger(warehouse)
    assert collect_sorted_rows(warehouse.read("scrape_jobs")) == original_rows

    assert collect_sorted_rows(compact_ledger(warehouse)) == collect_sorted_rows(
        compact_ledger(warehouse)
    )
    assert (
        collect_sorted_rows(
            ledger.get_completed_urls(warehouse.read("scrape_jobs"), *months)
        )
        == completed_urls
    )


def test_replay_after_compaction_adds_no_ledger_rows(warehouse, areas, snapshots):
    IngestJob(warehouse, areas).run(snapshots, FIRST_RUN)
    compact_ledger(warehouse)
    IngestJob(warehouse, areas).run(snapshots, FIRST_RUN)
    assert (read_stored_ids(warehouse), read_stored_ledger(warehouse)) == (
        "aab",
        EXPECTED_LEDGER,
    )
