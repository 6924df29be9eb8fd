"""Substring deduplication by prefix doubling (after Karp, Miller and Rosenberg, STOC 1972).

A window can only be repeated if both of its halves are. Short windows are therefore compared first, and a window of
twice the length is checked only where two repeated windows are adjacent, until the full length is reached or no
candidates remain.

Documents are shuffled once into chunks of bounded size, and every level reuses that shuffle. At each level, a chunk
sends the fingerprints of its distinct candidate windows to hash buckets, which respond with one bit per fingerprint.
Positions are never sent to the hash buckets, and a passage shared by a third of all documents costs its bucket only
one entry per chunk. Prefilter levels send 32 bits, since a collision there only keeps a candidate for one more level.
The final level sends 96 bits, in addition to those that select the bucket.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentroll.llm import batches
from rentroll.llm.batches import (
    ROW_BYTES,
    SLICE_BYTES,
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffers,
    iter_text_slices,
)
from rentroll.llm.words import split_words, window_hashes
from rentroll.sources.scratch import materialize

_MESSAGE_SCHEMA = "chunk bigint, bucket bigint, data binary"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, stop: bigint>>"
_MAX_TASKS = 20_000  # Above this, each task processes several chunks, unless the session sets more shuffle partitions.
_PREFILTER_KEY_DTYPE = np.dtype([("low", "<u4")])
_FULL_KEY_DTYPE = np.dtype([("low", "<u4"), ("second", "<u8")])


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    min_window: int = 8,
    chunk_bytes: int = 16 << 20,
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, whether they are in the same document, another document or a duplicate row. Words are
    compared without normalization, and trailing whitespace is removed with each span. All rows and columns are
    returned, plus ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based word positions, ``stop`` exclusive).
    Texts that are null, shorter than the window or free of repeats are unchanged.

    ``min_window`` and ``chunk_bytes`` affect performance but not the result. Doubling starts from at least
    ``min_window`` words, because in a large corpus nearly all shorter windows are repeated. Every chunk writes to
    every bucket, so above a terabyte of text, scale ``chunk_bytes`` with the square root of the corpus size to avoid
    tiny messages. Task memory grows in proportion to ``chunk_bytes``.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    keyed_df, total_bytes = _add_chunk_keys(
        documents, F.struct(documents.drop(*result_schema.names)["*"]), chunk_bytes
    )
    num_chunks = total_bytes // chunk_bytes + 1
    num_tasks = max(
        min(num_chunks, _MAX_TASKS),
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    levels = [
        _Level(length, length == window, num_chunks)
        for length in doubling_lengths(window, min_window)
    ]

    chunked_df = keyed_df.select(
        F.pmod("lot", num_chunks).alias("chunk"), "text", "carried"
    )
    chunks = chunked_df.repartition(num_tasks, "chunk").groupBy("chunk")

    def resolve_requests(requests_df: DataFrame, level: _Level) -> GroupedData:
        buckets = requests_df.repartition(num_tasks, "bucket").groupBy("bucket")
        responses_df = buckets.applyInArrow(
            lambda requests: level.answer(requests), _MESSAGE_SCHEMA
        )
        return responses_df.repartition(num_tasks, "chunk").groupBy("chunk")

    def run_next_level(
        responses: GroupedData, prev_level: _Level, level: _Level
    ) -> GroupedData:
        cogrouped = chunks.cogroup(responses)
        return resolve_requests(
            cogrouped.applyInArrow(
                lambda rows, messages: _extend_candidates(
                    rows, messages, prev_level, level
                ),
                _MESSAGE_SCHEMA,
            ),
            level,
        )

    responses = resolve_requests(
        chunks.applyInArrow(
            lambda rows: _emit_initial_candidates(rows, levels[0], window),
            _MESSAGE_SCHEMA,
        ),
        levels[0],
    )
    for prev_level, level in pairwise(levels):
        responses = run_next_level(responses, prev_level, level)
    schema = StructType([chunked_df.schema["carried"], *result_schema])
    output_schema = to_arrow_schema(
        schema
    )  # Timestamps arrive in the session time zone but must be returned in UTC.
    deduplicated_df = chunks.cogroup(responses).applyInArrow(
        lambda rows, messages: _remove_repeated_spans(rows, messages, levels[-1]).cast(
            output_schema
        ),
        schema,
    )
    column_order = documents.drop(*result_schema.names[1:]).columns
    columns = [
        F.col("text") if name.lower() == "text" else F.col("carried")[name].alias(name)
        for name in column_order
    ]
    return deduplicated_df.select(*columns, *result_schema.names[1:])


def doubling_lengths(window: int, min_window: int) -> list[int]:
    """Return the window length of each level. The two halves of an odd-length window overlap by one word."""
    lengths = [window]
    while lengths[0] > 1 and (lengths[0] + 1) // 2 >= min_window:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _add_chunk_keys(
    documents: DataFrame, passthrough: Column, chunk_bytes: int
) -> tuple[DataFrame, int]:
    """Return each ``text`` with its passthrough columns and chunk key (``lot``), and the total size in bytes.

    A row hash is deterministic across retries, but duplicate rows share it. If duplicates would overflow a chunk, the
    key is derived from a unique row id instead, and the rows are materialized to keep those ids stable.
    """
    keyed_df = documents.select(
        F.xxhash64("doc_id", "text").alias("lot"), "text", passthrough.alias("carried")
    )
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    key_sizes_df = keyed_df.groupBy("lot").agg(
        F.sum(row_bytes).alias("size"),
        (F.sum(row_bytes) - F.max(row_bytes)).alias("repeats"),
    )
    total_bytes, max_duplicate_bytes = (
        key_sizes_df.agg(F.sum("size"), F.max("repeats")).fillna(0).first()
    )
    if max_duplicate_bytes > chunk_bytes:
        keyed_df = materialize(
            keyed_df.withColumn("lot", F.xxhash64(F.monotonically_increasing_id())),
            compress=True,
        )
    return keyed_df, total_bytes


class _Chunk:
    """A chunk's rows and their word hashes, in an order that is deterministic across levels and retries."""

    def __init__(self, rows: pa.Table):
        batches.release_unused_memory()
        self.number = rows["chunk"][0].as_py()
        self.rows = rows.sort_by("text").combine_chunks().to_batches()[0]
        words = (
            split_words(part["text"])
            for part in iter_text_slices(self.rows, SLICE_BYTES)
        )
        self.hashes, counts = zip(
            *((part.hashes(), part.counts) for part in words), strict=True
        )
        self.counts = np.concatenate(counts)

    def windows(self, length: int, seed: int) -> np.ndarray:
        """Return the hash of the window starting at each word."""
        return np.concatenate(
            [window_hashes(part, length, seed) for part in self.hashes]
        )

    def has_room(self, length: int) -> np.ndarray:
        """Return a mask of the start positions where a window of this length fits within its document."""
        tail_lengths = np.minimum(self.counts, length - 1)
        return np.repeat(
            np.tile([True, False], len(tail_lengths)),
            np.column_stack([self.counts - tail_lengths, tail_lengths]).ravel(),
        )


@dataclass(frozen=True)
class _Level:
    """One request/response round that finds the repeated candidate windows of a given length.

    Along with its requests, each chunk sends itself its candidate bitmap, using a negative bucket id unique to it.
    """

    length: int
    decides: bool
    buckets: int

    @property
    def key(self) -> np.dtype:
        return _FULL_KEY_DTYPE if self.decides else _PREFILTER_KEY_DTYPE

    def ask(self, chunk: _Chunk, candidates: np.ndarray) -> pa.Table:
        """Build one request for each bucket that the chunk has candidates for."""
        if not candidates.any():
            return _build_message_table([], [], [])
        _, is_first, key_parts = self._sorted_windows(chunk, candidates)
        keys = np.empty(is_first.sum(), self.key)
        for name, key_part in zip(self.key.names, key_parts, strict=True):
            keys[name] = key_part[is_first]
        buckets, bucket_sizes = self._shares(key_parts[0][is_first])
        payloads = [
            part.tobytes()
            for part in (
                np.packbits(candidates),
                *np.split(keys, np.cumsum(bucket_sizes)[:-1]),
            )
        ]
        return _build_message_table(
            [chunk.number] * len(payloads),
            [-1 - chunk.number, *buckets.tolist()],
            payloads,
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Return a bitmap for each chunk, marking its fingerprints that also occur in another chunk."""
        if requests["bucket"][0].as_py() < 0:
            return requests
        data, offsets = to_byte_buffers(requests["data"].combine_chunks())
        order, is_first = _sort_composite_keys(
            [data.view(self.key)[name].copy() for name in self.key.names]
        )
        is_shared = np.empty(len(order), bool)
        is_shared[order] = _has_equal_neighbour(is_first)
        bitmaps = [
            np.packbits(part).tobytes()
            for part in np.split(is_shared, offsets[1:-1] // self.key.itemsize)
        ]
        return _build_message_table(
            requests["chunk"].to_pylist(), requests["bucket"].to_pylist(), bitmaps
        )

    def repeated(self, chunk: _Chunk, responses: pa.Table) -> np.ndarray:
        """Return a mask of the start positions of windows repeated within this chunk or in another chunk."""
        is_repeated = np.zeros(chunk.counts.sum(), bool)
        if responses.num_rows:
            candidate_bitmap, *bitmaps = (
                np.frombuffer(data, np.uint8)
                for data in responses.sort_by("bucket")["data"].to_pylist()
            )
            starts, is_first, key_parts = self._sorted_windows(
                chunk, np.unpackbits(candidate_bitmap)
            )
            _, bucket_sizes = self._shares(key_parts[0][is_first])
            is_shared = np.concatenate(
                [
                    np.unpackbits(bitmap, count=n)
                    for bitmap, n in zip(bitmaps, bucket_sizes, strict=True)
                ]
            )
            is_repeated[starts] = is_shared.view(bool)[
                np.cumsum(is_first, dtype=np.int32) - 1
            ] | _has_equal_neighbour(is_first)
        return is_repeated

    def _shares(self, sorted_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Partition the hashes into equal-width ranges and return the non-empty buckets and their sizes."""
        lower_bounds = np.arange(self.buckets, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // self.buckets
        )
        counts = np.diff(
            np.searchsorted(sorted_hashes, lower_bounds), append=len(sorted_hashes)
        )
        return np.flatnonzero(counts), counts[counts > 0]

    def _sorted_windows(
        self, chunk: _Chunk, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Return the candidates' start positions, first-occurrence mask and hashes, sorted by fingerprint."""
        starts = np.flatnonzero(candidates).astype(np.int32)
        key_parts = [
            chunk.windows(self.length, seed)[starts] for seed in range(len(self.key))
        ]
        order, is_first = _sort_composite_keys(key_parts)
        for column in (starts, *key_parts):
            column[:] = column[order]
        return starts, is_first, key_parts


def _emit_initial_candidates(rows: pa.Table, level: _Level, window: int) -> pa.Table:
    chunk = _Chunk(rows)
    return level.ask(
        chunk,
        chunk.has_room(level.length) & np.repeat(chunk.counts >= window, chunk.counts),
    )


def _extend_candidates(
    rows: pa.Table, responses: pa.Table, prev_level: _Level, level: _Level
) -> pa.Table:
    if not responses.num_rows:
        return responses
    chunk = _Chunk(rows)
    is_repeated = prev_level.repeated(chunk, responses)
    return level.ask(
        chunk,
        is_repeated
        & np.roll(is_repeated, prev_level.length - level.length)
        & chunk.has_room(level.length),
    )


def _remove_repeated_spans(
    rows: pa.Table, responses: pa.Table, level: _Level
) -> pa.Table:
    chunk = _Chunk(rows)
    cumulative_starts = np.cumsum(
        np.pad(level.repeated(chunk, responses), (level.length, 0)), dtype=np.int32
    )
    is_covered = cumulative_starts[level.length :] > cumulative_starts[: -level.length]
    parts = []
    for part in iter_text_slices(chunk.rows, SLICE_BYTES):
        parts.append(_remove_covered_words(part["text"], is_covered))
        is_covered = is_covered[parts[-1]["n_words"].to_numpy().sum() :]
    deduplicated = pa.concat_tables(parts)
    texts = pc.if_else(chunk.rows["text"].is_valid(), deduplicated["text"], None)
    return deduplicated.set_column(0, "text", texts).add_column(
        0, "carried", chunk.rows["carried"]
    )


def _remove_covered_words(texts: pa.Array, is_covered: np.ndarray) -> pa.Table:
    """Remove the words marked in ``is_covered``, which is indexed from the first word of ``texts``."""
    words = split_words(texts)
    removed_indices = np.flatnonzero(is_covered[: len(words.starts)])
    removed_rows = np.searchsorted(words.bounds, removed_indices, "right") - 1
    is_span_start = (np.diff(removed_indices, prepend=-2) > 1) | (
        removed_indices == words.bounds[removed_rows]
    )
    first_words = removed_indices[is_span_start]
    last_words = removed_indices[np.roll(is_span_start, -1)]
    span_rows = removed_rows[is_span_start]

    byte_starts = words.starts[first_words]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[last_words + 1],
        words.offsets[span_rows + 1] - 1,
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    keep_mask[words.offsets[1:] - 1] = False
    sizes = (
        np.diff(words.offsets)
        - 1
        - np.bincount(span_rows, byte_ends - byte_starts, len(texts)).astype(np.int64)
    )
    spans = pa.StructArray.from_arrays(
        [
            first_words - words.bounds[span_rows],
            last_words + 1 - words.bounds[span_rows],
        ],
        ["start", "stop"],
    )
    return pa.table(
        {
            "text": to_binary_array(
                words.data[keep_mask], sizes_to_offsets(sizes)
            ).view(pa.string()),
            "n_words": words.counts,
            "n_removed": np.bincount(removed_rows, minlength=len(texts)),
            "removed_spans": pa.ListArray.from_arrays(
                sizes_to_offsets(np.bincount(span_rows, minlength=len(texts))), spans
            ),
        }
    )


def _sort_composite_keys(key_parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the composite keys and, in that order, a mask of each key's first occurrence."""
    order = (
        np.lexsort(key_parts[::-1]) if len(key_parts) > 1 else np.argsort(key_parts[0])
    )
    sorted_parts = (key_part[order] for key_part in key_parts)
    return order, np.insert(
        np.any([key_part[1:] != key_part[:-1] for key_part in sorted_parts], axis=0),
        0,
        True,
    )


def _has_equal_neighbour(is_first: np.ndarray) -> np.ndarray:
    return ~(is_first & np.roll(is_first, -1))


def _build_message_table(
    chunks: list[int], buckets: list[int], payloads: list[bytes]
) -> pa.Table:
    columns = [
        pa.array(chunks, pa.int64()),
        pa.array(buckets, pa.int64()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.table(columns, ["chunk", "bucket", "data"])
