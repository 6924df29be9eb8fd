"""Tests for benchmark decontamination, checked against brute-force searches."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from rentroll.llm import queries
from rentroll.llm.decontamination import (
    MatchThresholds,
    drop_contaminated,
    find_benchmark_passages,
    flag_contamination,
)
from rentroll.llm.hamming import HammingIndex, sliding_fingerprints
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_sorted_rows


def benchmark(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "item_id bigint, text string"
    ).coalesce(1)


def reference_similarities(items, texts):
    """Return the best window similarity for each text and item, if at least 0.8. Items and texts are word lists."""

    def count_shingles(words):
        return Counter(
            tuple(words[start : start + 5]) for start in range(len(words) - 4)
        )

    def total_weight(shingles):
        return sum(
            count * (1 / (1 + math.log(item_frequency.get(shingle, 1))))
            for shingle, count in shingles.items()
        )

    item_frequency = Counter(
        shingle for item in set(map(tuple, items)) for shingle in count_shingles(item)
    )
    shingles_per_item = [count_shingles(item) for item in items]
    best_matches = []
    for doc_id, text in enumerate(texts):
        text_shingles = count_shingles(text).keys()
        for item_id, (item, item_shingles) in enumerate(
            zip(items, shingles_per_item, strict=True)
        ):
            if not text_shingles.isdisjoint(item_shingles):
                windows = (
                    count_shingles(text[start : start + len(item)])
                    for start in range(len(text) - len(item) + 1)
                )
                best_matches.append(
                    (
                        doc_id,
                        item_id,
                        max(
                            (
                                total_weight(item_shingles & w)
                                / total_weight(item_shingles | w)
                                for w in windows
                            ),
                            default=0,
                        ),
                    )
                )
    return [match for match in best_matches if match[2] >= 0.8]


def test_sliding_fingerprints_match_bitwise_majority_of_each_window():
    features = np.random.default_rng(1).integers(0, 2**64, 150, np.uint64)
    sizes = [1, 2, 3, 4, 9, 10, 32, 33, 101, 150, 151]
    for size, fingerprints in zip(
        sizes, sliding_fingerprints(features, sizes), strict=True
    ):
        windows = [
            features[start : start + size].tolist()
            for start in range(len(features) - size + 1)
        ]
        expected = [
            sum(
                1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in w) > size
            )
            for w in windows
        ]
        assert fingerprints.tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed_hashes = np.tile(rng.integers(0, 2**64, 40, np.uint64), 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, rng.integers(15), replace=False))
        for _ in range(4000)
    ]
    query_hashes = rng.choice(indexed_hashes, 4000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(
        np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
    )
    assert np.array_equal(
        HammingIndex(indexed_hashes, radius).search(query_hashes), expected
    )


def test_query_flags_documents_containing_benchmark_item(spark, sample_dir):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.casefold())) + " "

    items = [
        normalize(text)
        for (text,) in corpus.read_table_rows(sample_dir, "benchmark", "text")
    ]
    texts = {
        i: normalize(text)
        for i, text in corpus.read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = [(i, any(item in text for item in items)) for i, text in texts.items()]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_decontamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


@pytest.mark.parametrize("shard_bytes", [8 << 20, 600])
def test_matches_exact_and_near_duplicates_but_not_reordered_or_partial_text(
    spark, shard_bytes
):
    items = [
        corpus.generate_text(1, 14),
        corpus.generate_text(2, 84),
        "Rare pair",
        "unique",
    ]
    long_item = items[1].split()
    texts = [
        f"{corpus.generate_text(3, 20)} “{items[0].upper()}”!! {items[0]}",
        " ".join(
            [corpus.generate_text(4, 7), *long_item[:40], "changed", *long_item[41:]]
        ),
        " ".join(reversed(long_item)),
        " ".join(long_item[:42]),
        " ".join(long_item[42:]),
        "a rare, PAIR is unique",
    ]
    matches_df = find_benchmark_passages(
        corpus.documents(spark, texts), benchmark(spark, items), shard_bytes=shard_bytes
    )
    expected = [
        (0, 0, 20, 14, 1.0),
        (1, 1, 7, 84, 75 / 85),
        (5, 2, 1, 2, 1.0),
        (5, 3, 4, 1, 1.0),
    ]
    assert_same_rows(matches_df.drop("distance"), expected)


def test_finds_all_similar_windows_regardless_of_hamming_distance(spark):
    items = [
        f"{corpus.generate_text(seed % 9, 7)} {corpus.generate_text(seed, 14 + seed % 50)}".split()
        for seed in range(100, 250)
    ]
    texts = []
    for seed, item in enumerate(items):
        trim_length = (len(item) - 8) // 10
        padding = corpus.generate_text(1000 + seed, 16).split()
        for edited in (
            item[:-trim_length],
            item[trim_length:],
            item[: -3 * trim_length],
            [*item[:9], "changed", *item[10:]],
        ):
            texts.append([*padding[:8], *edited, *padding[8:]])
    docs_df = corpus.documents(spark, [" ".join(text) for text in texts])
    matches_df = find_benchmark_passages(
        docs_df, benchmark(spark, [" ".join(item) for item in items])
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "similarity"),
        reference_similarities(items, texts),
    )
    assert not matches_df.filter("distance > 11").isEmpty()


def test_downweights_shingles_shared_across_items(spark):
    instructions = corpus.generate_text(1, 44)
    items = [
        f"{instructions} {corpus.generate_text(seed, 4)}" for seed in range(10, 30)
    ]
    docs_df = corpus.documents(spark, [f"{instructions} {corpus.generate_text(5, 4)}"])
    matches_df = find_benchmark_passages(
        docs_df, benchmark(spark, items), MatchThresholds(radius=24, min_similarity=0.1)
    )
    shared_weight = 40 / (1 + math.log(20))
    assert (
        shared_weight / (shared_weight + 8) < MatchThresholds().min_similarity < 40 / 48
    )
    assert_same_rows(
        matches_df.select("similarity"), [(shared_weight / (shared_weight + 8),)] * 20
    )


def test_handles_edge_case_rows(spark):
    item = corpus.generate_text(1, 20)
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (20, item),
        (20, item),
        (None, f"{corpus.generate_text(2, 60_000)} {item}"),
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.create_docs_df(spark, rows), "item_id", "similarity", "found"
    )
    items_df = spark.createDataFrame(
        [(1, None), (2, "?!"), (None, item), (None, item)],
        "item_id bigint, text string",
    )
    clean_ids = range(len(corpus.EDGE_CASE_TEXTS))
    expected = [(i, False, 0, 0.0) for i in clean_ids] + [
        (i, True, 1, 1.0) for i in (20, 20, None)
    ]
    assert_same_rows(flag_contamination(docs_df, items_df), expected)
    clean_df = drop_contaminated(docs_df, items_df)
    assert (clean_df.columns, collect_sorted_rows(clean_df, "doc_id")) == (
        docs_df.columns,
        [(i,) for i in clean_ids],
    )


def test_handles_empty_inputs(spark):
    assert (
        flag_contamination(
            corpus.documents(spark, []), benchmark(spark, ["an item"])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            corpus.documents(spark, ["a text"]), benchmark(spark, [])
        ).count()
        == 1
    )
