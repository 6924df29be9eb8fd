"""Test packing plans against known optima and packed pieces against the tokenizer output."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentroll.llm import queries
from rentroll.llm.packing import assemble_sequences, pack_documents, pack_pieces
from rentroll.llm.packing_plan import plan_sequences, solve_relaxation
from tests.llm import corpus
from tests.support.compare import assert_same_rows


def reference_pieces(rows, tokenize, capacity):
    for doc_id, text in rows:
        ids = tokenize(text)
        stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece_index, stop in enumerate(stops):
            yield doc_id, piece_index, max(stop - capacity, 0), ids[
                max(stop - capacity, 0) : stop
            ]


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=14)
)
def test_plan_piece_counts_match_histogram(counts):
    planned_counts = Counter()
    for lengths, num_sequences in plan_sequences(np.array([0, *counts])).items():
        assert num_sequences > 0 < sum(lengths) <= len(counts)
        for length in lengths:
            planned_counts[length] += num_sequences
    assert [planned_counts[length] for length in range(1, len(counts) + 1)] == counts


@pytest.mark.parametrize(
    ("counts", "optimum"),
    [
        (
            {51: 6000, 27: 6000, 26: 6000, 23: 12_000},
            9000,
        ),  # Best-fit decreasing needs 11,000 sequences.
        (
            {60: 1000, 30: 1000},
            1000,
        ),  # Choosing the fullest sequences first (three short pieces each) needs 1,334.
        ({55: 1000, 33: 1000}, 1000),
        ({34: 1000}, 500),
    ],
)
def test_linear_program_finds_optima_missed_by_greedy_heuristics(counts, optimum):
    histogram = np.array([counts.get(length, 0) for length in range(101)])
    assert optimum - 1e-6 <= solve_relaxation(histogram).total() <= 1.05 * optimum
    assert optimum <= plan_sequences(histogram).total() <= 1.01 * optimum


def test_query_packs_all_tokens_within_one_sequence_of_lower_bound(
    spark, sample_dir, plain_ids
):
    pieces = reference_pieces(
        corpus.read_table_rows(sample_dir, "documents", "doc_id", "text"),
        plain_ids,
        2048,
    )
    expected = [
        (*key, len(ids), zlib.crc32(np.array(ids, "<u4"))) for *key, ids in pieces
    ]
    actual = queries.packed_pieces(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    assert (
        count_gapless_sequences(actual, 2048)
        <= math.ceil(sum(row.length for row in actual) / 2048) + 1
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(
    spark, encoder, plain_ids
):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "a" + " a" * 14),
        (None, "a" + " a" * 15),
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.create_docs_df(spark, rows), "length", "offset"
    )
    pieces = []
    for sequence in assemble_sequences(
        pack_documents(docs_df, encoder, capacity=16, with_ids=True)
    ).collect():
        assert len(sequence.ids) <= 16
        parts = np.split(sequence.ids, sequence.offsets[1:])
        pieces += [
            (doc_id, part.tolist())
            for doc_id, part in zip(sequence.doc_ids, parts, strict=True)
        ]
    assert_same_rows(
        pieces,
        [(doc_id, ids) for doc_id, _, _, ids in reference_pieces(rows, plain_ids, 16)],
    )


def test_handles_skewed_piece_lengths(spark):
    pieces_df = spark.range(12_000).selectExpr(
        "IF(id % 2 = 0, 7, id % 20 + 1) AS length", "id AS rank", "id AS offset"
    )
    actual = pack_pieces(pieces_df, 20).collect()
    assert sorted(row.rank for row in actual) == list(range(12_000))
    count_gapless_sequences(actual, 20)


def test_handles_empty_input_and_rejects_invalid_lengths(spark, encoder):
    assert pack_documents(corpus.documents(spark, []), encoder).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.createDataFrame([(3,), (21,), (None,)], "length bigint"), 20)
