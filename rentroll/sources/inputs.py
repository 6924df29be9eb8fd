"""Batch and streaming readers that load input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.sources.catalog import INPUT_SCHEMAS

# Tables that are expensive to parse, mapped to the number of consecutive rows per chunk when repartitioning.
_ROWS_PER_PARTITION = {"page_snapshots": 16, "raw_listings": 32_768}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a dataset directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = True
) -> DataFrame:
    """Read an input table from a dataset directory."""
    return read_input(spark, table_path(data_dir, table_name), table_name, spread)


def read_input(
    spark: SparkSession, path: str, table_name: str, spread: bool = True
) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the input schema of ``table_name``.

    A single split of a highly compressed file can take minutes to parse. If the scan would leave most
    cores idle, rows are repartitioned by their index in the file, which avoids skew from hot keys.
    Inputs with enough splits are never shuffled. Callers that do no parsing can pass ``spread=False``.
    """
    df = spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        not spread
        or table_name not in _ROWS_PER_PARTITION
        or df.rdd.getNumPartitions() * 2 > num_cores
    ):
        return df
    chunk_id = F.floor(
        F.col("_metadata.row_index") / _ROWS_PER_PARTITION[table_name]
    ) + F.col("_metadata.file_size")
    return df.repartitionById(num_cores, F.pmod(chunk_id, num_cores).cast("int"))


def stream_input(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``landing_dir`` with the input schema of ``table_name``.

    Each micro-batch reads up to ``files_per_batch`` files if set, or else as many as fit in
    ``bytes_per_batch`` (at least one). Remaining files are deferred to later micro-batches.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # By default Spark skips files over a week older than the newest one, which could drop late-arriving files.
    return reader.option("maxFileAge", "36500d").parquet(landing_dir)
