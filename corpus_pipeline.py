"""Pipeline from raw documents to packed training sequences, in five stages, each materialized before the next starts.

Every stage except the last preserves its input columns. Null texts are treated as empty and pass every filter except
near-deduplication, where they are duplicates of each other, as are repeated rows. Empty input yields empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.llm import decontamination, packing, simhash, substrings, toxicity
from rentroll.llm.tables import read_documents, read_text_table, read_training_labels
from rentroll.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from rentroll.session import start_session
from rentroll.sources.scratch import materialize_result, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it predicts are toxic."""
    return toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir)).drop_toxic(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 35-word passages and drop documents that have no words left as a result."""
    nested_df = docs.select(
        "doc_id", "text", F.struct(docs.drop("text")["*"]).alias("row")
    )
    deduped_df = substrings.remove_repeated_passages(nested_df, window=35).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated_cols = {
        "text": F.col("text"),
        "n_chars": F.expr("IF(n_removed = 0, row.n_chars, length(text))"),
    }
    return deduped_df.select(
        *(
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_text_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return packing.pack_documents(
        docs, DocumentEncoder.from_file(get_tokenizer_path()), capacity=2048
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, releasing each stage's Parquet files once the next is materialized."""
    docs = source_df = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize_result(
            spark, partial(stage, spark, docs, sf_dir), compress=True
        )
        if previous_df is not source_df:
            release(previous_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "dataset",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(start_session(), options.dataset).write.parquet(options.output)
