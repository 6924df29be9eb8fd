"""Test SimHash clustering against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from rentroll.llm import queries, simhash
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_sorted_rows


def reference_fingerprint(text, shingle_size=3):
    words = corpus.split_words(corpus.lower_ascii(text))
    shingles = (
        [
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    bit_counts = (
        (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(axis=0).tolist()
    )
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(fingerprints, max_distance=3):
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    components = {}
    for root_id in sorted(fingerprints):
        frontier = [] if root_id in components else [root_id]
        while frontier:
            neighbors = ids[
                np.bitwise_count(values ^ np.uint64(fingerprints[frontier.pop()]))
                <= max_distance
            ].tolist()
            frontier += [i for i in neighbors if i not in components]
            components.update(dict.fromkeys(neighbors, root_id))
    return components


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_query_matches_brute_force_reference(spark, large_dir):
    fingerprints = {
        i: reference_fingerprint(text)
        for i, text in corpus.read_table_rows(large_dir, "documents", "doc_id", "text")
    }
    components = reference_components(fingerprints)
    assert (
        len(set(components.values()))
        < len(set(fingerprints.values()))
        < len(fingerprints)
    )
    expected = [(i, f"{fingerprints[i]:016x}", components[i]) for i in fingerprints]
    assert_same_rows(queries.simhash_near_dedup(spark, large_dir), expected)


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_links_all_near_duplicates_in_skewed_buckets(spark, distance):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, 2**63]
    for _ in range(250):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    values += [0xABCDEF << 40 | rng.getrandbits(20) for _ in range(150)]
    fingerprints = dict(enumerate(rng.sample(values, len(values)), start=-5))
    fingerprints_df = spark.createDataFrame(
        [(i, to_signed_int64(value)) for i, value in fingerprints.items()],
        "doc_id long, fingerprint long",
    )
    linked_df = simhash.link_fingerprints(fingerprints_df, distance, block_size=16)
    assert dict(
        collect_sorted_rows(linked_df, "doc_id", "component_id")
    ) == reference_components(fingerprints, distance)


def test_handles_edge_case_rows(spark):
    rows = [*enumerate(corpus.EDGE_CASE_TEXTS), (3, "one"), (None, "nameless")]
    docs_df = corpus.with_clashing_columns(
        corpus.create_docs_df(spark, rows), "fingerprint", "component_id", "node"
    )
    fingerprints = {i: reference_fingerprint(text) for i, text in rows if i is not None}
    components = reference_components(fingerprints)
    assert [components[i] for i in range(3)] == [0, 0, 0]
    expected = [
        (i, to_signed_int64(fingerprints[i]), components[i])
        for i, _ in rows
        if i is not None
    ]
    assert_same_rows(simhash.cluster_near_duplicates(docs_df), expected)


def test_keeps_one_row_per_cluster(spark):
    text = corpus.generate_text(1, 3000)
    other_text = corpus.generate_text(2, 50)
    rows = [
        (5, text),
        (2, text + " end"),
        (9, text),
        (7, other_text),
        (7, other_text),
        (None, text),
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.create_docs_df(spark, rows), "row", "copy"
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.select("doc_id"), [(2,), (7,), (None,)])


def test_handles_empty_input(spark):
    assert simhash.cluster_near_duplicates(corpus.documents(spark, [])).collect() == []
