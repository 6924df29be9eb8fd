"""Readers for page snapshots stored as individual HTML files, with a manifest mapping each fetch to its file."""

from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from rentroll.sources.catalog import INPUT_SCHEMAS
from rentroll.sources.files import Folder

MANIFEST_SCHEMA = "url string, attempt int, fetched_at timestamp_ntz, file_name string"
MANIFEST_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

_FILES_PER_BATCH = 256
_FILES_PER_TASK = 10_000


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines manifest. ``file_name`` is null for fetches that timed out."""
    reader = spark.read.schema(MANIFEST_SCHEMA).option(
        "timestampNTZFormat", MANIFEST_TIME_FORMAT
    )
    return reader.json(path, mode="FAILFAST")


def read_page_files(manifest_df: DataFrame, pages_dir: str) -> DataFrame:
    """Return one snapshot per distinct manifest entry, loading its HTML from the file under ``pages_dir``.

    Each task opens the files referenced by its manifest partition. This avoids shuffling HTML and listing
    the directory, which would not scale to billions of files. An empty file yields an empty page, and a
    missing file fails the read. A path without a scheme resolves against Spark's default file system.
    """
    pages_dir = Folder(manifest_df.sparkSession, pages_dir).qualified()

    def load_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(pages_dir)

        def read_file(file_name: str | None) -> bytes | None:
            if file_name is None:
                return None
            with file_system.open_input_stream(
                f"{root}/{file_name}", compression=None
            ) as file:
                return file.read()

        for batch in batches:
            for offset in range(0, batch.num_rows, _FILES_PER_BATCH):
                chunk = batch.slice(offset, _FILES_PER_BATCH)
                html_array = pa.array(
                    map(read_file, chunk["file_name"].to_pylist()), pa.binary()
                )
                yield chunk.drop_columns("file_name").add_column(2, "html", html_array)

    # Manifest rows are tiny compared with the files they reference, so size partitions by file count.
    num_partitions = max(
        manifest_df.sparkSession.sparkContext.defaultParallelism,
        manifest_df.count() // _FILES_PER_TASK,
    )
    entries_df = (
        manifest_df.select("url", "attempt", "fetched_at", "file_name")
        .distinct()
        .repartition(num_partitions)
    )
    pages_df = entries_df.mapInArrow(
        load_pages,
        INPUT_SCHEMAS["page_snapshots"].replace("html string", "html binary"),
    )
    return pages_df.withColumn("html", pages_df["html"].cast("string"))


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark directory URI to a PyArrow file system and path."""
    scheme = urlsplit(uri).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), uri.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
