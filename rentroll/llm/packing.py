"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long.

Only the histogram of piece lengths is collected to the driver. The resulting plan is sent to the executors, which
assign each piece to a sequence based on its rank among pieces of the same length.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentroll.llm.batches import Columns, map_slices, sizes_to_offsets, ragged_indices
from rentroll.llm.packing_plan import Plan, plan_sequences
from rentroll.llm.rans import ids_crc32
from rentroll.llm.tokenizing import ENCODING_BYTES, DocumentEncoder
from rentroll.sources.scratch import materialize

_MIN_SALTS = 64
_PIECES_PER_SALT = 1 << 20


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 2048,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece with ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. ``with_ids`` also includes each piece's token ``ids``, as required by :func:`assemble_sequences`.

    A document longer than ``capacity`` is split into pieces of that length, except that the first may be shorter.
    Null or empty text yields only the end-of-document token. Rows with duplicate or null ids are each packed
    separately. Other input columns are ignored.
    """

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        token_ids, doc_offsets = encoder.encode(batch["text"])
        num_full_pieces, remainders = np.divmod(np.diff(doc_offsets) - 1, capacity)
        row_idx, piece_idx = ragged_indices(num_full_pieces + 1)
        stops = remainders[row_idx] + 1 + piece_idx * capacity
        starts = np.maximum(stops - capacity, 0)
        piece_offsets = sizes_to_offsets(stops - starts)
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx,
            "start": starts,
            "length": stops - starts,
            "ids_crc32": [
                ids_crc32(piece_tokens)
                for piece_tokens in np.split(token_ids, piece_offsets[1:-1])
            ],
            "ids": pa.ListArray.from_arrays(piece_offsets, token_ids),
        }

    schema = (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
        + with_ids * ", ids array<int>"
    )
    return pack_pieces(
        map_slices(
            documents.select("doc_id", "text"),
            tokenize_and_split,
            schema,
            ENCODING_BYTES,
        ),
        capacity,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, packing pieces without gaps. ``length`` must be from 1 to ``capacity``."""
    indexed_df = pieces.select(
        "length",
        F.monotonically_increasing_id().alias("serial"),
        F.struct("*").alias("row"),
    )
    materialized_df = materialize(indexed_df, compress=True)
    histogram = np.zeros(capacity + 1, np.int64)
    length_bin = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in materialized_df.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    first_ranks, first_sequence_ids, offsets = _compute_slots(plan_sequences(histogram))

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            global_rank = (
                sizes_to_offsets(histogram)[batch["length"].to_numpy()]
                + batch["rank"].to_numpy()
            )
            slot = np.searchsorted(first_ranks, global_rank, "right") - 1
            sequence_ids = first_sequence_ids[slot] + global_rank - first_ranks[slot]
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "sequence_id": sequence_ids,
                    "offset": offsets[slot],
                }
            )

    ranked_df = _rank_within_length(
        materialized_df, max(_MIN_SALTS, int(histogram.max()) // _PIECES_PER_SALT)
    )
    assigned_df = ranked_df.mapInArrow(
        assign_slots,
        ranked_df.selectExpr("row", "rank AS sequence_id", "rank AS offset").schema,
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return assigned_df.select(*passthrough_cols, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids``, and its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(pieces)
    columns = [
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    ]
    return sequences_df.selectExpr("sequence_id", *columns)


def _rank_within_length(pieces: DataFrame, num_salts: int) -> DataFrame:
    """Add a zero-based ``rank`` within each length.

    Lengths can be heavily skewed, so the window is salted and each salt's row numbers start at a cumulative offset.
    """
    salted_df = pieces.withColumn("salt", F.pmod(F.xxhash64("serial"), num_salts))
    salt_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", salt_offset.alias("before"))
    )
    rank = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("length", "salt").orderBy("serial"))
        - 1
    )
    return salted_df.join(salt_offsets_df, ["length", "salt"]).select(
        "row", "length", rank.alias("rank")
    )


def _compute_slots(plan: Plan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first piece rank, first sequence id and offset of each configuration slot, ordered by length."""
    slots, next_sequence_id = [], 0
    for lengths, copies in plan.items():
        lengths_and_ends = zip(lengths, accumulate(lengths), strict=True)
        slots += [
            (length, copies, next_sequence_id, end - length)
            for length, end in lengths_and_ends
        ]
        next_sequence_id += copies
    _, copies, first_sequence_ids, offsets = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    return sizes_to_offsets(copies)[:-1], first_sequence_ids, offsets
