"""Test streaming with late data, duplicates, restarts and crashes. Each delivery restarts the query."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import partial
from itertools import count
from pathlib import Path
from uuid import uuid4

import pytest

from rentroll.errors import ConflictError
from rentroll.plans import history, transform
from rentroll.plans.ingest import IngestJob
from rentroll.queries.listings import OBSERVATIONS_SQL
from rentroll.queries.marts import MART_SQL
from rentroll.session import STREAM_SETTINGS
from rentroll.sources import warehouse as warehouse_module
from rentroll.sources.catalog import RAW_COLUMNS
from rentroll.sources.files import Folder
from rentroll.sources.inputs import read_table, table_path
from rentroll.streaming import crawl, ingest, listings
from rentroll.streaming.runner import FileStreamRunner
from tests.support import plain_pages as plain
from tests.support.build import (
    AREA,
    at,
    card,
    create_df,
    ledger_row,
    listing,
    page,
    snapshot,
    url,
    write_table,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.support.faults import crash_after_committing, crash_while_writing

JANUARY = date(2024, 1, 1)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes input rows to a new landing file and runs a stream until it catches up."""
    warehouse["freguesia_map"].attach(
        write_table(tmp_path / "names.parquet", "freguesia_map", [("centro", "Centro")])
    )
    file_numbers = count()

    def write_and_run(start_stream, table_name, *rows):
        if rows:
            write_table(
                tmp_path / "landing" / f"{next(file_numbers)}.parquet", table_name, rows
            )
        start_stream(
            FileStreamRunner(warehouse, str(tmp_path / "landing"))
        ).awaitTermination()

    return write_and_run


@pytest.fixture
def deliver_pages(spark, deliver):
    return partial(
        deliver,
        partial(ingest.ingest_pages, areas=create_df(spark, "areas", [AREA])),
        "page_snapshots",
    )


@pytest.fixture
def stream_dataset(warehouse, small_dir, tmp_path):
    """Return a function that streams a whole input table in two micro-batches, each spanning the full time range."""

    def run_stream(start_stream, table_name):
        warehouse["freguesia_map"].attach(table_path(small_dir, "freguesia_map"))
        rows = plain.table(small_dir, table_name)
        for part in range(2):
            write_table(
                tmp_path / "landing" / f"{part}.parquet", table_name, rows[part::2]
            )
        start_stream(
            FileStreamRunner(
                warehouse,
                str(tmp_path / "landing"),
                files_per_batch=1,
                state_partitions=2,
            )
        ).awaitTermination()
        return warehouse

    return run_stream


def read_streamed_ids(warehouse):
    return "".join(
        id for (id,) in collect_sorted_rows(warehouse.read("streamed_listings"), "id")
    )


def test_child_page_waits_for_parent_and_preferred_attempt_retracts_both(
    warehouse, deliver_pages
):
    deliver_pages(snapshot(page(card("c")), page=2))
    assert read_streamed_ids(warehouse) == ""
    with crash_after_committing("streamed_jobs"):
        deliver_pages(snapshot(page(card("a"), card("b"), total="31"), attempt=2))
    deliver_pages()
    assert read_streamed_ids(warehouse) == "abc"
    assert transform.build_marts(warehouse).count() == 3

    with crash_while_writing("streamed_jobs"):
        deliver_pages(snapshot(page(card("x", title=None), total="30"), attempt=1))
    deliver_pages()
    assert read_streamed_ids(warehouse) == ""
    assert collect_sorted_rows(
        warehouse.read("streamed_jobs"), "url", "status", "page_count"
    ) == [(url(1), "failure", 1)]
    assert collect_sorted_rows(history.streamed_quarantine(warehouse), "defect") == [
        ("card 1 has no titled link",)
    ]
    assert transform.refresh_marts(warehouse) == [JANUARY]
    assert warehouse.read("mart_listings").isEmpty()


def test_batch_ingest_skips_pages_completed_by_stream(spark, warehouse, deliver_pages):
    snapshots = [
        snapshot(page(card("a"), total="31")),
        snapshot(page(card("b")), page=2),
    ]
    deliver_pages(snapshots[0])
    batch_ingest = IngestJob(warehouse, create_df(spark, "areas", [AREA]))
    run = batch_ingest.run(
        create_df(spark, "page_snapshots", snapshots), at("2024-01-25")
    )
    assert collect_sorted_rows(run.listings(), "id") == [("b",)]
    deliver_pages(*snapshots)
    assert read_streamed_ids(warehouse) == "a"


def test_page_stream_matches_batch_ingest(spark, warehouse, awkward_dir, tmp_path):
    snapshots, ledger = (
        plain.table(awkward_dir, name) for name in ("page_snapshots", "scrape_jobs")
    )
    for part in range(3):
        write_table(
            tmp_path / "landing" / f"{part}.parquet",
            "page_snapshots",
            snapshots[part::3],
        )
    warehouse["scrape_jobs"].attach(table_path(awkward_dir, "scrape_jobs"))
    runner = FileStreamRunner(warehouse, str(tmp_path / "landing"), files_per_batch=1)
    ingest.ingest_pages(
        runner, read_table(spark, awkward_dir, "areas")
    ).awaitTermination()

    assert len(warehouse["streamed_jobs"].batches()) == 3
    assert_same_rows(
        warehouse.read("streamed_listings").select(*RAW_COLUMNS),
        plain.streamed_listings(awkward_dir),
    )
    fetches = plain.fetches(awkward_dir)
    completed_pages = [
        (month, page_url)
        for month in {fetch.month for fetch in fetches}
        for (_, page_url), result in plain.simulate_ingest_run(
            awkward_dir, fetches, ledger, month
        ).items()
        if result.status == "success"
    ]
    assert_same_rows(
        warehouse.read("streamed_jobs")
        .filter("status = 'success'")
        .select("month", "url"),
        completed_pages,
    )


def test_mart_keeps_duplicate_rows_but_ignores_replayed_batches(warehouse, deliver):
    deliver_rows = partial(deliver, listings.append_to_mart, "raw_listings")
    deliver_rows(listing("a"), listing("bad", price="Sob consulta"))
    with crash_while_writing("mart_listings"):
        deliver_rows(listing("a"), listing("late", seen="2020-05-01"))
    deliver_rows()
    mart_rows = collect_sorted_rows(
        warehouse.read("mart_listings"), "listing_id", "listing_year"
    )
    assert mart_rows == [("a", 2024), ("a", 2024), ("late", 2020)]
    assert collect_sorted_rows(transform.read_rejects(warehouse), "id", "reasons") == [
        ("bad", ["no_price"])
    ]


@pytest.mark.parametrize("crash", [crash_while_writing, crash_after_committing])
def test_late_row_updates_area_report_for_its_event_month(warehouse, deliver, crash):
    deliver_rows = partial(deliver, listings.keep_area_report, "raw_listings")
    deliver_rows(listing(price=1000, seen="2022-03-01"), listing(price=700))
    with crash("live_area_report"):
        deliver_rows(listing(price=2000, seen="2022-03-31"))
    deliver_rows(listing(price=3000, seen="2022-03-15"))
    expected = [
        ("Centro", 2022, 3, 2000.0, 50.0, 3),
        ("Centro", 2024, 1, 700.0, 50.0, 1),
    ]
    assert collect_sorted_rows(warehouse.read("live_area_report")) == expected


def test_earlier_observation_corrects_new_listings_using_on_disk_state(
    spark, warehouse, deliver
):
    deliver_rows = partial(deliver, listings.keep_new_listings, "raw_listings")
    deliver_rows(listing("a", 900), listing("b", 500))
    deliver_rows(
        listing("a", 950, seen="2023-01-01"), listing("b", 400, seen="2024-02-01")
    )
    assert collect_sorted_rows(
        warehouse.read("new_listings"), "listing_id", "price"
    ) == [("a", 950), ("b", 500)]
    assert list(
        Path(warehouse.location).glob("checkpoints/new_listings/state/**/*.changelog")
    )
    assert not any(spark.conf.get(setting, None) for setting in STREAM_SETTINGS)


def test_price_drops_are_inserted_and_retracted(warehouse, deliver):
    deliver_rows = partial(deliver, listings.keep_price_drops, "raw_listings")
    deliver_rows(
        listing("a", 1000, seen="2024-01-01"),
        listing("a", 950),
        listing("b", 800),
        listing("c", 951),
    )
    assert collect_sorted_rows(
        warehouse.read("price_drops"), "listing_id", "drop_share"
    ) == [("a", 0.05)]
    deliver_rows(
        listing("a", 990, seen="2024-02-01"),
        *(listing(id, 1000, seen="2023-06-01") for id in "bc"),
    )
    price_drops = collect_sorted_rows(warehouse.read("price_drops"))
    assert price_drops == [
        ("b", "centro", 800, at("2024-01-10"), 1000, at("2023-06-01"), 0.2)
    ]


def test_failure_does_not_revert_crawl_progress(warehouse, deliver):
    deliver_rows = partial(deliver, crawl.keep_progress, "scrape_jobs")
    deliver_rows(ledger_row(1), ledger_row(2, "failure"), ledger_row(3, "failure"))
    deliver_rows(
        ledger_row(1, "failure", seen="2024-01-20"),
        ledger_row(1, seen="2024-01-15"),
        ledger_row(2, seen="2024-01-02"),
    )
    assert collect_sorted_rows(warehouse.read("crawl_progress")) == [
        ("homes.example", JANUARY, 3, 2, 1, at("2024-01-15"))
    ]


def test_late_success_retracts_failure_alert(warehouse, deliver):
    deliver_rows = partial(deliver, crawl.keep_failure_alerts, "scrape_jobs")
    ledger_rows = [
        ledger_row(n, "failure" if n <= 3 else "success", seen="2024-01-10 12:04")
        for n in range(1, 13)
    ]
    deliver_rows(*ledger_rows)
    assert warehouse.read("failure_alerts").count() == 2
    deliver_rows(*ledger_rows, ledger_row(13, seen="2024-01-10 12:05"))
    assert collect_sorted_rows(warehouse.read("failure_alerts")) == [
        ("homes.example", at("2024-01-10 11:55"), 12, 3, 0.25)
    ]


def test_stored_page_is_found_after_compaction(warehouse, deliver_pages, monkeypatch):
    monkeypatch.setattr(warehouse_module, "_MOST_BATCHES_UNFOLDED", 1)
    deliver_pages(snapshot(page(card("c")), page=2))
    deliver_pages(snapshot(page(card("a"), total="31")))
    assert (
        read_streamed_ids(warehouse),
        len(warehouse["streamed_pages"].batches()),
    ) == ("ac", 1)


def test_rebuilding_stream_managed_mart_raises_conflict(spark, warehouse, deliver):
    warehouse["raw_listings"].append(
        create_df(spark, "raw_listings", [listing("batch")]), "history"
    )
    deliver(listings.append_to_mart, "raw_listings", listing("streamed"))
    for build in (
        transform.build_staging,
        transform.build_marts,
        transform.refresh_marts,
    ):
        with pytest.raises(ConflictError, match="stream"):
            build(warehouse)
    assert collect_sorted_rows(warehouse.read("mart_listings"), "listing_id") == [
        ("streamed",)
    ]


def test_batches_from_different_checkpoint_raise_conflict(warehouse, deliver):
    deliver_rows = partial(deliver, listings.append_to_mart, "raw_listings")
    deliver_rows(listing("a"))
    # Simulate a recreated checkpoint with a new query ID. Its batches must not be mistaken for replays.
    checkpoint = (
        Folder(warehouse.spark, warehouse.location) / "checkpoints/mart_listings"
    )
    checkpoint.write_text("metadata", f'{{"id": "{uuid4()}"}}')
    with pytest.raises(ConflictError, match="checkpoint"):
        deliver_rows(listing("b"))


def test_streamed_mart_matches_batch_mart(stream_dataset, small_dir):
    mart_df = stream_dataset(listings.append_to_mart, "raw_listings").read(
        "mart_listings"
    )
    assert_matches_sql(mart_df, MART_SQL, small_dir)


def test_streamed_area_report_matches_reference(stream_dataset, small_dir):
    groups = defaultdict(list)
    for _, price, _, sqm, has_garage, _, _, year, month, area in fetch_sql_rows(
        MART_SQL, small_dir
    ):
        if has_garage is not None:
            groups[area, year, month].append((price, sqm))

    def mean(values):
        non_null = [value for value in values if value is not None]
        return sum(non_null) / len(non_null) if non_null else None

    expected = [
        (*key, *map(mean, zip(*rows, strict=True)), len(rows))
        for key, rows in groups.items()
    ]
    assert_same_rows(
        stream_dataset(listings.keep_area_report, "raw_listings").read(
            "live_area_report"
        ),
        expected,
    )


def sightings(data_dir):
    """Return each listing's usable observations in order, as [scraped_at, freguesia, price, rooms, sqm]."""
    observations_by_id = defaultdict(list)
    columns = "listing_id, scraped_at, freguesia, price, rooms, sqm"
    for id, *observation in fetch_sql_rows(
        f"SELECT {columns} FROM ({OBSERVATIONS_SQL}) ORDER BY turn", data_dir
    ):
        observations_by_id[id].append(observation)
    return observations_by_id


def test_streamed_new_listings_match_first_observations(stream_dataset, small_dir):
    expected = [
        (id, *observations[0]) for id, observations in sightings(small_dir).items()
    ]
    assert_same_rows(
        stream_dataset(listings.keep_new_listings, "raw_listings").read("new_listings"),
        expected,
    )


def test_streamed_price_drops_match_reference(stream_dataset, small_dir):
    expected = []
    for id, observations in sightings(small_dir).items():
        (last_seen, area, price, *_), (peak_at, _, peak_price, *_) = observations[
            -1
        ], max(observations, key=lambda row: row[2])
        if price * 100 <= peak_price * 95:
            expected.append(
                (
                    id,
                    area,
                    price,
                    last_seen,
                    peak_price,
                    peak_at,
                    (peak_price - price) / peak_price,
                )
            )
    assert expected
    assert_same_rows(
        stream_dataset(listings.keep_price_drops, "raw_listings").read("price_drops"),
        expected,
    )


def test_streamed_crawl_progress_matches_reference(stream_dataset, small_dir):
    groups, expected = defaultdict(list), []
    for _, page_url, status, _, event_time in plain.table(small_dir, "scrape_jobs"):
        groups[page_url.split("/")[2], event_time.date().replace(day=1)].append(
            (page_url, status == "success", event_time)
        )
    for key, rows in groups.items():
        attempted = len({row[0] for row in rows})
        completed = len({row[0] for row in rows if row[1]})
        expected.append(
            (
                *key,
                attempted,
                completed,
                attempted - completed,
                max((row[2] for row in rows if row[1]), default=None),
            )
        )
    assert_same_rows(
        stream_dataset(crawl.keep_progress, "scrape_jobs").read("crawl_progress"),
        expected,
    )


def test_streamed_failure_alerts_match_reference(stream_dataset, small_dir):
    page_counts, failure_counts = Counter(), Counter()
    for _, page_url, status, _, event_time in set(
        plain.table(small_dir, "scrape_jobs")
    ):
        window_start = event_time.replace(
            minute=event_time.minute // 5 * 5, second=0, microsecond=0
        )
        window_keys = [
            (page_url.split("/")[2], start)
            for start in (window_start, window_start - timedelta(minutes=5))
        ]
        page_counts.update(window_keys)
        failure_counts.update(window_keys * (status != "success"))
    expected = [
        (*key, page_counts[key], n, n / page_counts[key])
        for key, n in failure_counts.items()
        if n >= 3 and 4 * n >= page_counts[key]
    ]
    assert expected
    assert_same_rows(
        stream_dataset(crawl.keep_failure_alerts, "scrape_jobs").read("failure_alerts"),
        expected,
    )
