"""Predefined queries. Each applies one operator to a full table in a dataset directory and returns per-row results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.llm import (
    decontamination,
    packing,
    quality_rules,
    simhash,
    substrings,
    token_files,
)
from rentroll.llm.grading import fit_grader
from rentroll.llm.suffix_tree import fit_suffix_tree
from rentroll.llm.tables import (
    in_fold,
    read_documents,
    read_text_table,
    read_training_labels,
)
from rentroll.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from rentroll.llm.toxicity import fit_toxicity
from rentroll.llm.words import WHITE_SPACE
from rentroll.sources.scratch import create_scratch_folder


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters_df = simhash.cluster_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return clusters_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's removed word count and a hash of the rest."""
    deduped_df = substrings.remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text"), window=35
    )
    # Skip single spaces, which make up nearly all separators and need no replacement.
    whitespace_pattern = rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]"
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_pattern, " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    benchmark = read_text_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        read_documents(spark, data_dir), benchmark
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely to be well written. Fold 0 is held out.

    Labels map to three grades: 0 for low quality, 1 for high quality but toxic, and 2 for high quality and non-toxic.
    """
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    labels_df = read_training_labels(spark, data_dir).selectExpr(
        "doc_id", "IF(quality = 0, 0, quality + 1 - toxic) AS grade"
    )
    return fit_grader(documents, labels_df).apply(documents, min_grade=1).drop("text")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's position, length and checksum."""
    path = create_scratch_folder(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, data_dir),
        path,
        DocumentEncoder.from_file(get_tokenizer_path()),
    )
    return token_files.read_token_checksums(spark, path)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, distances from its language profile, and whether it is kept."""
    documents = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return quality_rules.apply_quality_rules(
        documents, quality_rules.build_language_profiles(documents)
    ).drop("text", "lang")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. The labels of fold 0 are held out."""
    documents = read_documents(spark, data_dir)
    scored_df = fit_toxicity(documents, read_training_labels(spark, data_dir)).apply(
        documents
    )
    return scored_df.select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token training sequences and return each piece's sequence and offset."""
    return packing.pack_documents(
        read_documents(spark, data_dir),
        DocumentEncoder.from_file(get_tokenizer_path()),
        2048,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree and a unigram baseline. Fold 1 is held out."""
    documents = read_documents(spark, data_dir)
    tree = fit_suffix_tree(documents.filter(~in_fold(1)))
    held_out = in_fold(1).alias("held_out")
    train_tokens = F.lit(tree.train_tokens).cast("bigint").alias("train_tokens")
    return tree.score(documents).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
