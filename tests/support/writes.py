"""Helpers for recording a job's Parquet writes."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter


class Write(NamedTuple):
    path: str
    plan: str
    rows: int
    split_bytes: str


@contextmanager
def recorded_writes() -> Iterator[list[Write]]:
    """Record every Parquet write made inside the context, including intermediate results."""
    original_parquet = DataFrameWriter.parquet
    writes = []

    def write_and_record(writer: DataFrameWriter, path: str, **options) -> None:
        with redirect_stdout(io.StringIO()) as plan:
            writer._df.explain()
        original_parquet(writer, path, **options)
        row_count = sum(
            pq.read_metadata(file).num_rows
            for file in Path(path.removeprefix("file:")).rglob("*.parquet")
        )
        writes.append(
            Write(
                path,
                plan.getvalue(),
                row_count,
                writer._spark.conf.get("spark.sql.files.maxPartitionBytes"),
            )
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_record)
        yield writes
