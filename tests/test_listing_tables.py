"""Test batch merges into the current listings and price history tables."""

from datetime import timedelta
from itertools import groupby

import pytest

from rentroll.operators import price_history
from rentroll.plans import listings
from rentroll.queries.listings import LATEST_STATES_SQL, OBSERVATIONS_SQL
from tests.support import plain_pages as plain
from tests.support.build import at, create_df, listing
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.support.faults import crash_while_writing
from tests.support.writes import recorded_writes


def test_current_listings_are_independent_of_batching_and_order(
    spark, warehouse, awkward_dir
):
    raw_rows = plain.table(awkward_dir, "raw_listings")
    for offset in (2, 0, 1, 0):
        listings.merge_current_listings(
            warehouse, create_df(spark, "raw_listings", raw_rows[offset::3])
        )
    table = warehouse["current_listings"]
    assert_matches_sql(
        table.read(),
        f"SELECT * EXCLUDE (plain_title) FROM ({LATEST_STATES_SQL})",
        awkward_dir,
    )
    assert table.read_batches(table.batches()[-1:]).isEmpty()


def test_price_history_is_independent_of_batching_and_order(
    spark, warehouse, small_dir
):
    raw_rows = plain.table(small_dir, "raw_listings")
    for offset in (1, 0, 1):
        listings.merge_price_history(
            warehouse, create_df(spark, "raw_listings", raw_rows[offset::2])
        )
    points_sql = f"SELECT listing_id, scraped_at, max(price) FROM ({OBSERVATIONS_SQL}) GROUP BY ALL ORDER BY ALL"
    expected = []
    for listing_id, listing_points in groupby(
        fetch_sql_rows(points_sql, small_dir), key=lambda point: point[0]
    ):
        runs = [
            (price, [point[1] for point in run])
            for price, run in groupby(listing_points, key=lambda point: point[2])
        ]
        padded_runs = [(None, [None]), *runs, (None, [None])]
        for version, (price, timestamps) in enumerate(runs, 1):
            expected.append(
                (
                    listing_id,
                    version,
                    price,
                    padded_runs[version - 1][0],
                    timestamps[0],
                    timestamps[-1],
                    padded_runs[version + 1][1][0],
                )
            )
    assert_same_rows(warehouse.read("price_history"), expected)


@pytest.fixture
def merge_prices(spark, warehouse):
    """Return a function that merges one listing's prices, keyed by day of January.

    The function returns the listing's price versions, with timestamps reduced to the day of the month.
    """

    def merge(prices_by_day):
        raw_rows = [
            listing(price=price, seen=at("2024-01-01").replace(day=day))
            for day, price in prices_by_day.items()
        ]
        listings.merge_price_history(
            warehouse, create_df(spark, "raw_listings", raw_rows)
        )
        return [
            (*row[1:4], *(timestamp and timestamp.day for timestamp in row[4:]))
            for row in collect_sorted_rows(read_history())
        ]

    def read_history():
        return warehouse.read("price_history")

    return merge


def test_late_arriving_price_splits_version_and_correction_merges_it(merge_prices):
    assert merge_prices({1: 900, 2: 900, 5: 900}) == [(1, 900, None, 1, 5, None)]
    split_versions = [
        (1, 900, None, 1, 2, 3),
        (2, 800, 900, 3, 3, 5),
        (3, 900, 800, 5, 5, None),
    ]
    assert merge_prices({3: 800}) == split_versions
    assert merge_prices({3: 800, 5: 700}) == split_versions
    assert merge_prices({3: 900, 9: 950}) == [
        (1, 900, None, 1, 5, 9),
        (2, 950, 900, 9, 9, None),
    ]


def test_interrupted_price_merge_can_be_retried(merge_prices):
    merge_prices({1: 900})
    with crash_while_writing("price_points"):
        merge_prices({2: 800})
    merge_prices({2: 800})
    assert merge_prices({3: 800}) == [
        (1, 900, None, 1, 1, 2),
        (2, 800, 900, 2, 3, None),
    ]


def test_price_versioning_materializes_only_skewed_listings(spark):
    timestamps = [at("2024-01-01") + timedelta(minutes=i) for i in range(3000)]
    points = [
        ("busy", timestamp, 900 + i // 1500) for i, timestamp in enumerate(timestamps)
    ]
    points += [
        (str(listing_id), timestamp, 500)
        for listing_id in range(2000)
        for timestamp in timestamps[:2]
    ]
    with recorded_writes() as writes:
        versions_df = price_history.build_price_versions(
            create_df(
                spark, "listing_id string, scraped_at timestamp_ntz, price int", points
            )
        )
    expected = [
        (str(listing_id), 1, 500, None, *timestamps[:2], None)
        for listing_id in range(2000)
    ]
    expected += [("busy", 1, 900, None, timestamps[0], *timestamps[1499:1501])]
    assert_same_rows(
        versions_df,
        [*expected, ("busy", 2, 901, 900, timestamps[1500], timestamps[-1], None)],
    )
    assert 3000 <= max(write.rows for write in writes) < 3100


def test_current_listings_merge_writes_only_changed_rows(spark, warehouse):
    existing_rows = [listing(listing_id) for listing_id in range(100)]
    listings.merge_current_listings(
        warehouse, create_df(spark, "raw_listings", existing_rows)
    )
    batch = [
        *existing_rows[:50],
        listing(1, 900, seen="2024-02-01"),
        listing(2, 800, seen="2023-02-01"),
        listing("new"),
    ]
    with recorded_writes() as writes:
        listings.merge_current_listings(
            warehouse, create_df(spark, "raw_listings", batch)
        )
    assert [write.rows for write in writes] == [3]
    changed_df = warehouse.read("current_listings").filter("first_seen < last_seen")
    assert collect_sorted_rows(changed_df, "listing_id", "price") == [
        ("1", 900),
        ("2", 1000),
    ]
