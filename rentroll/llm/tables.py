"""Readers for a dataset's text tables, and fold assignment for holding documents out of training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.sources.files import Folder
from rentroll.sources.inputs import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
_SMALL_TABLE_BYTES = 128 << 20


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. A single small file is repartitioned, since it would otherwise use only one core."""
    documents = read_text_table(spark, data_dir, "documents")
    location = Folder(spark, table_path(data_dir, "documents"))
    if location.is_file() and location.size() < _SMALL_TABLE_BYTES:
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for classifier training, excluding the held-out fold 0."""
    return read_text_table(spark, data_dir, "labels").filter(~in_fold(0))


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in ``fold``. Uses the CRC-32 of the id as a string, so any tool can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold
