"""Test tokenization against the tokenizers library, and lossless round trips through the rANS codec and token files."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from rentroll.llm import queries
from rentroll.llm.rans import CorruptBlockError, FrequencyTable
from rentroll.llm.token_files import read_token_files, write_token_files
from rentroll.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from tests.llm import corpus
from tests.support.compare import assert_same_rows

WHITESPACE_CHARS = " \n\t\x1c\x85\xa0\u1680\u2003\u2028\u3000"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    " ",
    "  ",
    "a",
    "The",
    "'s",
    "à",
    "日",
    "🙂",
    "42",
    ".",
    ",",
    "?!",
    "<|endoftext|>",
]


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_distinct_pieces_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoder.token_bytes is not None
    assert encode_to_lists(encoder, texts) == [plain_ids(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["A  Text\nwith words", ""]
    expected = [
        [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 70_000]
        for text in texts
    ]
    assert (
        encode_to_lists(DocumentEncoder.from_file(path, end_id=70_000), texts)
        == expected
    )


@pytest.mark.parametrize(
    ("size", "alphabet"), [(1, 1), (700, 1), (5_000, 3), (1_200_001, 70_000)]
)
def test_segments_decode_in_any_order_and_compress_close_to_entropy(size, alphabet):
    symbols = np.random.default_rng(size).zipf(1.3, size) % alphabet
    counts = np.bincount(symbols, minlength=alphabet)
    table = FrequencyTable.from_counts(counts)
    stream, checkpoints = table.encode(symbols)
    reversed_segments = [
        table.decode(stream, checkpoint) for checkpoint in reversed(checkpoints)
    ]
    assert np.array_equal(np.concatenate(reversed_segments[::-1]), symbols)
    assert len(checkpoints) == size // 2**19 + 1
    assert 8 * len(stream) <= 1.01 * -np.log2(counts[symbols] / size).sum()


def test_rejects_corrupt_streams_and_unknown_symbols():
    table = FrequencyTable.from_counts(np.array([5, 3, 1, 0]))
    stream, (checkpoint,) = table.encode(np.random.default_rng(0).integers(0, 3, 4000))
    # Simulate corruption with a flipped bit and a truncated stream.
    for corrupt_stream in (bytes([stream[0] ^ 64]) + stream[1:], stream[:100]):
        with pytest.raises(CorruptBlockError):
            table.decode(corrupt_stream, checkpoint)
    with pytest.raises(ValueError, match="no share"):
        table.encode(np.array([3]))


def test_query_round_trips_documents_with_correct_offsets(spark, sample_dir, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        corpus.read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_round_trip(spark, sample_dir), expected)


def test_handles_edge_case_rows_in_small_blocks(spark, tmp_path, encoder, plain_ids):
    rows = [
        (None, "nameless"),
        (-4, "twice"),
        (-4, "twice"),
        *enumerate(corpus.EDGE_CASE_TEXTS),
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.create_docs_df(spark, rows[::-1]), "ids", "shard"
    )
    write_token_files(
        docs_df, str(tmp_path), encoder, shard_tokens=1000, block_tokens=3
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        assert tuple(row) == (doc_id, start, len(row.ids), plain_ids(text))
        start += row.n_tokens
    with pytest.raises(AnalysisException, match="exists"):
        write_token_files(docs_df, str(tmp_path), encoder)


def test_manifest_reflects_written_shards(spark, tmp_path, encoder, monkeypatch):
    docs_df = corpus.documents(spark, ["a"] * 60)
    original_repartition = type(docs_df).repartitionByRange
    monkeypatch.setattr(
        type(docs_df),
        "repartitionByRange",
        lambda df, n, *keys: original_repartition(df, n + 5, *keys),
    )
    write_token_files(docs_df, str(tmp_path), encoder)
    assert_same_rows(
        read_token_files(spark, str(tmp_path)).select("doc_id", "start"),
        [(i, 2 * i) for i in range(60)],
    )


def test_splits_skewed_doc_id_across_shards(spark, tmp_path, encoder):
    write_token_files(
        corpus.create_docs_df(spark, [(9, "b"), *[(5, "a")] * 2000]),
        str(tmp_path),
        encoder,
        shard_tokens=500,
    )
    actual_df = read_token_files(spark, str(tmp_path)).select("doc_id", "start")
    assert_same_rows(actual_df, [*((5, 2 * n) for n in range(2000)), (9, 4000)])
    assert (
        spark.read.parquet(str(tmp_path / "blocks"))
        .filter("size(doc_ids) > 700")
        .isEmpty()
    )


def test_handles_empty_input(spark, tmp_path, encoder):
    write_token_files(corpus.documents(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []
