"""Test substring deduplication against a brute-force n-gram count."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rentroll.llm import queries
from rentroll.llm.substrings import doubling_lengths, remove_repeated_passages
from rentroll.llm.tables import read_text_table
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_sorted_rows


def reference_removals(texts, window):
    """Return each text's words and the positions covered by a repeated n-gram of ``window`` words."""
    word_lists = [corpus.split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in word_lists
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    removed_positions = [
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        for ngrams in ngrams_by_doc
    ]
    return list(zip(word_lists, removed_positions, strict=True))


def assert_matches_reference(deduped_df, texts, window):
    rows = sorted(deduped_df.collect(), key=lambda row: row.doc_id)
    for row, text, (words, removed) in zip(
        rows, texts, reference_removals(texts, window), strict=True
    ):
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [i for span in row.removed_spans for i in range(*span)] == sorted(
            removed
        )
        assert corpus.split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert removed or row.text == text


def test_query_matches_brute_force_reference(spark, sample_dir):
    ids, texts = zip(
        *corpus.read_table_rows(sample_dir, "documents", "doc_id", "text"), strict=True
    )
    expected = []
    for doc_id, (words, removed) in zip(
        ids, reference_removals(texts, 35), strict=True
    ):
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(removed),
                hashlib.sha256(deduped_text.encode()).hexdigest(),
            )
        )
    assert_same_rows(queries.substring_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize(("window", "shortest"), [(1, 1), (11, 1), (12, 3)])
def test_handles_two_word_vocabulary_across_many_chunks(spark, window, shortest):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(80)]
    deduped_df = remove_repeated_passages(
        corpus.documents(spark, texts), window, shortest, chunk_bytes=4000
    )
    assert_matches_reference(deduped_df, texts, window)


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark):
    short = corpus.generate_text(1, 34)
    long = corpus.generate_text(2, 35)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        f"a {short} b",
        f"c {short} d",
        f"e\n{long}\t f",
        long,
        long.upper(),
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.documents(spark, texts), "chunk", "carried", "n_words"
    )
    deduped_df = remove_repeated_passages(docs_df, chunk_bytes=20_000)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "chunk",
        "carried",
        "odd.name",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert_matches_reference(deduped_df, texts, 35)


def test_removes_all_occurrences_and_preserves_remaining_whitespace(spark):
    text = corpus.generate_text(3, 40)
    deduped_df = remove_repeated_passages(
        corpus.create_docs_df(
            spark, [(1, text), (1, text), (None, f"a\n\n{text} b\tc")]
        )
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, ""),
        (1, ""),
        (None, "a\n\nb\tc"),
    ]


def test_spreads_heavily_duplicated_row_across_partitions(spark):
    text = corpus.generate_text(3, 40)
    docs_df = corpus.create_docs_df(spark, [(1, text)] * 2000 + [(2, f"own {text}")])
    deduped_df = remove_repeated_passages(docs_df, chunk_bytes=50_000).withColumn(
        "task", F.spark_partition_id()
    )
    actual = collect_sorted_rows(deduped_df, "doc_id", "text", "task")
    assert [row[:2] for row in actual] == [(1, "")] * 2000 + [(2, "own ")]
    assert max(Counter(partition_id for _, _, partition_id in actual).values()) < 700


def test_preserves_extra_columns_of_any_type(spark):
    extra_columns = [
        "TIMESTAMP '2024-03-31 01:30' AS seen",
        "map('k', array(1.5, NULL)) AS facts",
        "NULL AS nothing",
    ]
    docs_df = corpus.documents(spark, ["a text"]).selectExpr(
        *extra_columns, "text", "int(doc_id) AS doc_id"
    )
    assert (
        remove_repeated_passages(docs_df).select(docs_df.columns).collect()
        == docs_df.collect()
    )


def test_handles_no_duplicate_candidates_and_empty_input(spark):
    texts = [corpus.generate_text(seed, 60) for seed in range(5)]
    assert_matches_reference(
        remove_repeated_passages(corpus.documents(spark, texts)), texts, 35
    )
    assert remove_repeated_passages(corpus.documents(spark, [])).collect() == []


def test_lengths_double_up_to_window_size():
    assert doubling_lengths(35, 8) == [9, 18, 35]
    assert doubling_lengths(32, 1) == [1, 2, 4, 8, 16, 32]


def test_all_levels_reuse_one_text_shuffle(spark, small_dir):
    plan = corpus.get_executed_plan(
        remove_repeated_passages(read_text_table(spark, small_dir, "documents"))
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 3)
