"""Test the limit on pages per Arrow batch sent to a Python worker. The pages are synthetic."""

import pytest

from rentroll.operators import pages
from rentroll.plans.ingest import IngestJob
from rentroll.streaming.ingest import ingest_pages
from rentroll.streaming.runner import FileStreamRunner
from tests.support.build import AREA, at, card, create_df, page, snapshot, write_table
from tests.support.compare import collect_sorted_rows

SNAPSHOTS = [snapshot(page(card(number)), page=number) for number in range(1, 601)]


@pytest.fixture(autouse=True)
def refuse_large_batches(monkeypatch):
    original_read_pages = pages._read_pages

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.num_rows > 256:
                raise MemoryError(f"{batch.num_rows} pages at once")
            yield batch

    def read_with_size_check(snapshots_df, *args):
        return original_read_pages(
            snapshots_df.coalesce(1).mapInArrow(check_batch_sizes, snapshots_df.schema),
            *args,
        )

    monkeypatch.setattr(pages, "_read_pages", read_with_size_check)


def test_streaming_ingest_limits_arrow_batch_size(spark, warehouse, tmp_path):
    write_table(tmp_path / "landing" / "pages.parquet", "page_snapshots", SNAPSHOTS)
    ingest_pages(
        FileStreamRunner(warehouse, str(tmp_path / "landing")),
        create_df(spark, "areas", [AREA]),
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.read("streamed_listings"), "id") == [("1",)]


def test_ingest_run_limits_arrow_batch_size(spark, warehouse):
    job = IngestJob(warehouse, create_df(spark, "areas", [AREA]))
    run = job.run(create_df(spark, "page_snapshots", SNAPSHOTS), at("2024-01-31"))
    assert collect_sorted_rows(run.listings(), "id") == [("1",)]
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"
