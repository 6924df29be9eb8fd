"""Tests that a larger backlog increases the number of batches or tasks, not their size, and yields the same rows."""

import pytest

from rentroll.streaming import listings
from rentroll.streaming.runner import FileStreamRunner
from tests.support.build import create_df, listing, write_table
from tests.support.compare import collect_sorted_rows

MONTHS = range(1, 6)


@pytest.fixture
def catch_up(warehouse, settings, tmp_path):
    """Return a function that runs a stream over a five-file backlog and returns each micro-batch's input row count.

    The files are written newest month first, and the stream uses two state partitions.
    """
    warehouse["freguesia_map"].attach(
        write_table(tmp_path / "names.parquet", "freguesia_map", [("centro", "Centro")])
    )
    landing_dir = tmp_path / "landing"
    for month in reversed(MONTHS):
        rows = [
            listing(id, 1000 - 100 * month, seen=f"2024-0{month}-10")
            for id in ("stays", str(month))
        ]
        write_table(landing_dir / f"{month}.parquet", "raw_listings", rows)

    def run_stream(start_stream, split_bytes=None, **options):
        max_file_bytes = max(file.stat().st_size for file in landing_dir.iterdir())
        settings(
            {"spark.sql.files.maxPartitionBytes": str(split_bytes or max_file_bytes)}
        )
        query = start_stream(
            FileStreamRunner(warehouse, str(landing_dir), state_partitions=2, **options)
        )
        query.awaitTermination()
        return [progress.numInputRows for progress in query.recentProgress]

    return run_stream


@pytest.mark.parametrize(
    ("options", "batches"),
    [
        ({}, [4, 4, 2]),
        ({"split_bytes": 500}, [2] * 5),
        ({"files_per_batch": 3}, [6, 4]),
    ],
)
def test_new_listings_stream_processes_backlog_in_bounded_batches(
    warehouse, catch_up, options, batches
):
    assert catch_up(listings.keep_new_listings, **options) == batches
    expected = [*((str(month), 1000 - 100 * month) for month in MONTHS), ("stays", 900)]
    assert (
        collect_sorted_rows(warehouse.read("new_listings"), "listing_id", "price")
        == expected
    )


def test_reading_upserts_shuffles_and_sorts_once_and_scales_partitions(
    spark, warehouse, settings, capsys
):
    table = warehouse["new_listings"]
    for price in (900, 800):
        table.upsert(
            create_df(
                spark,
                table.spec.schema,
                [(id, None, "centro", price, 1, 50) for id in ("a", "b", None)],
            )
        )
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    df = table.read()
    df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange "), plan.count("- Sort "), plan.count("Join ")) == (
        1,
        1,
        0,
    )
    assert df.rdd.getNumPartitions() > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert collect_sorted_rows(df, "price") == [(800,)] * 3


def test_price_drops_stream_processes_backlog_in_bounded_batches(warehouse, catch_up):
    assert catch_up(listings.keep_price_drops) == [4, 4, 2]
    assert collect_sorted_rows(
        warehouse.read("price_drops"), "listing_id", "price", "peak_price"
    ) == [("stays", 500, 900)]


def test_mart_stream_processes_backlog_in_bounded_batches(warehouse, catch_up):
    assert catch_up(listings.append_to_mart) == [4, 4, 2]
    expected = [(month, id) for month in MONTHS for id in (str(month), "stays")]
    assert (
        collect_sorted_rows(
            warehouse.read("mart_listings"), "listing_month", "listing_id"
        )
        == expected
    )


def test_area_report_stream_processes_backlog_in_bounded_batches(
    warehouse, catch_up, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert catch_up(listings.keep_area_report) == [4, 4, 2]
    expected = [
        ("Centro", 2024, month, 1000.0 - 100 * month, 50.0, 2) for month in MONTHS
    ]
    assert collect_sorted_rows(warehouse.read("live_area_report")) == expected
