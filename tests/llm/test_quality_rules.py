"""Test the quality rules against a pure-Python reference implementation."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np

from rentroll.llm import queries
from rentroll.llm.quality_rules import apply_quality_rules, build_language_profiles
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_sorted_rows

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
DISTANCES = ["character_distance", "word_distance"]


def documents(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string"
    ).coalesce(3)


def reference_measures(text):
    words = corpus.split_words(text)
    lines = [line for line in text.split("\n") if corpus.split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def character_classes(text):
    class_counts = Counter()
    for char, count in Counter(text).items():
        category = unicodedata.category(char)
        matches = [
            not corpus.split_words(char),
            category in ("Ll", "Lo") or category[0] == "M",
            category in ("Lu", "Lt"),
        ]
        class_counts[
            [*matches, category[0] == "N", char in ".,;:'\"()?-", True].index(True)
        ] += count
    return class_counts


def distance(left, right):
    prob_pairs = [
        (left[key] / left.total(), right[key] / right.total()) for key in left | right
    ]
    return math.sqrt(
        abs(
            sum(
                p * math.log2(2 * p / sum(pair))
                for pair in prob_pairs
                for p in pair
                if p
            )
        )
        / 2
    )


def reference_rows(rows):
    rows = [(doc_id, text or "", lang) for doc_id, text, lang in rows]
    class_counts = defaultdict(Counter)
    word_counts = defaultdict(Counter)
    for _, text, lang in rows:
        class_counts[lang] += character_classes(text)
        word_counts[lang].update(corpus.split_words(text.lower()))
    top_words = {
        lang: sorted(counts, key=lambda word: (-counts[word], word))[:16]
        for lang, counts in word_counts.items()
    }

    def bin_word_counts(counts, lang):
        top_counts = Counter({word: counts[word] for word in top_words[lang]})
        return top_counts + Counter({None: counts.total() - top_counts.total()})

    for doc_id, text, lang in rows:
        doc_counts = Counter(corpus.split_words(text.lower()))
        distances = (None, None)
        if doc_counts.total() >= 50:
            word_distance = distance(
                bin_word_counts(doc_counts, lang),
                bin_word_counts(word_counts[lang], lang),
            )
            distances = (
                distance(character_classes(text), class_counts[lang]),
                word_distance,
            )
        yield doc_id, *reference_measures(text), *distances


def test_query_matches_reference_and_agrees_with_labels(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    expected = reference_rows(
        corpus.read_table_rows(sample_dir, "documents", "doc_id", "text", "lang")
    )
    assert_same_rows(result_df.select("doc_id", *MEASURES, *DISTANCES), expected)
    assert not re.search("Python|Pandas|Arrow", corpus.get_executed_plan(result_df))

    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labels = corpus.read_table_rows(sample_dir, "labels", "doc_id", "quality")
    labels = [(i, is_good) for i, is_good in labels if not rows_by_id[i].base_failed]
    assert np.mean([rows_by_id[i].kept for i, is_good in labels if is_good]) >= 0.99
    assert np.mean([rows_by_id[i].kept for i, is_good in labels if not is_good]) <= 0.05


def test_handles_edge_case_rows(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a b c a b c d",
        "a a a a",
        "x\n \nx\n \nx\r\n#<>",
    ]
    texts += [corpus.generate_text(1, 50), corpus.generate_text(2, 49)]
    rows = [(i, text, ("en", None)[i % 2]) for i, text in enumerate(texts)]
    rows += [
        (None, corpus.generate_text(3, 40_000), "en"),
        rows[-2],
        (50, "", "wordless"),
    ]
    docs_df = corpus.with_clashing_columns(
        documents(spark, rows), "row", "kept", "classes", "common_words"
    )
    result_df = apply_quality_rules(docs_df, build_language_profiles(docs_df))
    assert result_df.columns[:7] == [
        "doc_id",
        "text",
        "lang",
        "row",
        "classes",
        "common_words",
        "odd.name",
    ]
    assert_same_rows(
        result_df.select("doc_id", *MEASURES, *DISTANCES),
        reference_rows(rows),
        tolerance=1e-7,
    )


def test_falls_back_to_base_rules_without_language_profile(spark):
    empty_df = documents(spark, [])
    profiles = build_language_profiles(empty_df)
    assert apply_quality_rules(empty_df, profiles).collect() == []
    result_df = apply_quality_rules(
        documents(spark, [(1, corpus.generate_text(1, 60), "xx"), (2, "short", "xx")]),
        profiles,
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept", *DISTANCES) == [
        (1, True, None, None),
        (2, False, None, None),
    ]
