"""Test that table replaces, appends and upserts are atomic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rentroll.errors import MissingTableError
from rentroll.sources import scratch
from rentroll.sources import warehouse as warehouse_module
from rentroll.sources.warehouse import Warehouse
from tests.support.build import at, create_df, ledger_row, write_table
from tests.support.compare import collect_sorted_rows
from tests.support.faults import crash_while_writing

PRICE_POINT_SCHEMA = (
    "listing_id string, scraped_at timestamp_ntz, price int, removed boolean"
)
NOON = at("2024-01-10 12:00")


def names(spark, *slugs):
    return create_df(spark, "freguesia_map", [(slug, slug.upper()) for slug in slugs])


def with_failing_column(df, column):
    return df.withColumn(
        column,
        F.when(F.rand() >= 0, F.raise_error("out of order")).otherwise(F.col(column)),
    )


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(MissingTableError, match="mart_listings"):
        warehouse.read("mart_listings")


def test_create_preserves_existing_rows(spark, warehouse):
    table = warehouse["scrape_jobs"].create()
    assert table.read().schema == table.schema
    table.append(create_df(spark, "scrape_jobs", [ledger_row()]), "first")
    assert collect_sorted_rows(table.create().read(), "status", "month") == [
        ("success", date(2024, 1, 1))
    ]


def test_replace_overwrites_all_existing_rows(spark, warehouse):
    table = warehouse["freguesia_map"]
    for slug in "abc":
        table.replace(names(spark, slug))
        assert collect_sorted_rows(table.read(), "slug") == [(slug,)]
        table.append(names(spark, "extra"), "extra")


def test_failed_write_is_not_visible_to_readers(spark, warehouse):
    table = warehouse["freguesia_map"]
    table.replace(names(spark, "a"))
    for write in (table.replace, lambda df: table.append(df, "next")):
        with pytest.raises(Exception, match="out of order"):
            write(with_failing_column(names(spark, "b"), "slug"))
        assert collect_sorted_rows(table.read(), "slug") == [("a",)]
    table.append(names(spark, "c"), "next")
    assert collect_sorted_rows(table.read(), "slug") == [("a",), ("c",)]


def test_uncommitted_files_from_failed_first_write_are_ignored(spark, warehouse):
    table = warehouse["freguesia_map"]
    with crash_while_writing(table.name):
        table.replace(names(spark, "a"))
    assert not table.exists()
    assert table.create().read().isEmpty()


def test_append_is_idempotent_per_batch_name(spark, warehouse):
    for slug in "ab":
        warehouse["freguesia_map"].append(names(spark, slug), "same")
    assert collect_sorted_rows(warehouse.read("freguesia_map"), "slug") == [("a",)]


def test_append_rejects_path_traversal_in_batch_name(spark, warehouse):
    with pytest.raises(ValueError, match="batch name"):
        warehouse["freguesia_map"].append(names(spark, "a"), "../..")


def test_replace_rejects_missing_schema_column(spark, warehouse):
    with pytest.raises(AnalysisException):
        warehouse["freguesia_map"].replace(names(spark, "a").drop("geojson"))


def test_attached_files_are_read_but_never_modified(spark, tmp_path):
    source_path = Path(
        write_table(tmp_path / "given.parquet", "freguesia_map", [("a", "A")])
    )
    original_bytes = source_path.read_bytes()
    table = Warehouse(spark, tmp_path / "a warehouse")["freguesia_map"]
    table.attach(str(source_path))
    table.append(names(spark, "b"), "more")
    assert collect_sorted_rows(table.read(), "slug") == [("a",), ("b",)]
    for _ in range(2):
        table.replace(table.read())
    assert collect_sorted_rows(table.read(), "slug") == [("a",), ("b",)]
    assert source_path.read_bytes() == original_bytes
    with pytest.raises(ValueError, match="already exists"):
        table.attach(str(source_path))


def test_upsert_inserts_updates_and_deletes_across_compactions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "_FEWEST_BATCHES_TO_FOLD", 2)
    table, expected = warehouse["price_points"], {}
    for batch_id, (key, price) in enumerate(
        [("a", 1), ("b", 2), ("a", 3), ("b", None), ("c", 4)]
    ):
        table.upsert(
            create_df(spark, PRICE_POINT_SCHEMA, [(key, NOON, price, price is None)]),
            batch_id,
        )
        table.upsert(
            create_df(spark, PRICE_POINT_SCHEMA, [("replayed", NOON, 0, False)]),
            batch_id,
        )
        expected[key] = price
        assert dict(collect_sorted_rows(table.read(), "listing_id", "price")) == {
            k: v for k, v in expected.items() if v
        }
    assert len(table.batches()) <= 2


def test_streaming_appends_ignore_replays_across_compactions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "_MOST_BATCHES_UNFOLDED", 2)
    table = warehouse["freguesia_map"]
    for batch_id, slug in enumerate("abcde"):
        for df in (names(spark, slug), names(spark, "replayed")):
            assert collect_sorted_rows(table.append_next(df, batch_id), "slug") == [
                (slug,)
            ]
    assert collect_sorted_rows(table.read(), "slug") == [(slug,) for slug in "abcde"]
    assert len(table.batches()) == 1


def test_replace_partitions_clears_target_partitions_without_new_rows(spark, warehouse):
    table = warehouse["scrape_jobs"]
    table.replace(
        create_df(
            spark,
            "scrape_jobs",
            [
                ledger_row(page_count=month, seen=f"2024-0{month}-05")
                for month in (1, 2, 3)
            ],
        )
    )
    january_df = create_df(
        spark, "scrape_jobs", [ledger_row(page_count=9, seen="2024-01-06")]
    )
    table.replace_partitions(
        january_df, [{"month": date(2024, month, 1)} for month in (1, 2)]
    )
    assert collect_sorted_rows(table.read(), "page_count") == [(3,), (9,)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(names(spark, "a")).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_folder_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_SHARED_FOLDER_SETTING", "spark.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.create_scratch_folder(spark, "step")


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    def create_folder():
        return Path(scratch.create_scratch_folder(spark, "step").removeprefix("file:"))

    outer_folder = create_folder()
    with scratch.scratch_scope():
        scoped_folder = create_folder()
        assert scoped_folder.exists()
    assert (
        outer_folder.exists(),
        scoped_folder.exists(),
        create_folder().exists(),
    ) == (True, False, True)
