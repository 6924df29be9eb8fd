"""Read and write entropy-coded token ids, stored in ascending ``doc_id`` order.

A token folder contains ``blocks/`` and ``manifest.json``. Each Parquet row in ``blocks/`` is an independent block of
whole documents: their ids and lengths, the encoded stream and its checkpoints. The manifest holds the frequency
table shared by all blocks and the starting token offset of each shard. It is written last, so its presence marks
the folder as complete.
"""

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.llm import batches
from rentroll.llm.batches import Columns
from rentroll.llm.rans import (
    CHECKPOINT_SCHEMA,
    CorruptBlockError,
    FrequencyTable,
    ids_crc32,
)
from rentroll.llm.tokenizing import ENCODING_BYTES, DocumentEncoder
from rentroll.sources.files import Folder
from rentroll.sources.scratch import materialize, scratch_scope

_MANIFEST = "manifest.json"
_MAX_SHARDS = (
    100_000  # Above this, shards get larger instead, which bounds the manifest size.
)
_BLOCK_SCHEMA = (
    "shard int, offset bigint, doc_ids array<bigint>, lengths array<bigint>, "
    f"stream binary, checkpoints array<{CHECKPOINT_SCHEMA}>"
)
# The streams cannot be compressed further. Rows are large, so the writer must check its buffer size after every row.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    shard_tokens: int = 1 << 24,
    block_tokens: int = 1 << 20,
) -> None:
    """Tokenize every document once and write a token folder to ``path``, which must not already contain one.

    A null or empty text is encoded as just the end id, and a document longer than ``block_tokens`` produces an
    oversized block. Null ids sort first, and duplicate ids are ordered by token hash. Other columns are ignored.
    """
    spark = documents.sparkSession
    id_type = encoder.id_type
    folder = Folder(spark, path)

    def tokenize(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": batches.to_binary_array(ids, offsets * id_type.itemsize),
        }

    def iter_token_ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (ids for _, _, ids in _iter_blocks(batch, id_type, block_tokens))

    def encode_shard(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in shard:
            for doc_ids, lengths, ids in _iter_blocks(batch, id_type, block_tokens):
                block = (
                    TaskContext.get().partitionId(),
                    offset,
                    doc_ids.to_pylist(),
                    lengths,
                    *frequency_table.encode(ids),
                )
                yield pa.record_batch(
                    [[value] for value in block], schema=output_schema
                )
                offset += len(ids)

    with scratch_scope():
        texts_df = documents.select("doc_id", "text")
        tokens_df = batches.map_slices(
            texts_df, tokenize, "doc_id bigint, ids binary", ENCODING_BYTES
        )
        # Tiebreakers in the sort key let even duplicate rows be split across shards.
        tiebreakers = {
            "digest": F.xxhash64("ids"),
            "serial": F.monotonically_increasing_id(),
        }
        tokens_df = materialize(tokens_df.withColumns(tiebreakers), compress=True)
        counts = batches.compute_histogram(
            tokens_df.drop(*tiebreakers), iter_token_ids, encoder.vocabulary_size
        )
        frequency_table = FrequencyTable.from_counts(counts)
        output_schema = batches.arrow_schema(_BLOCK_SCHEMA)
        num_shards = min(
            max(
                int(counts.sum()) // shard_tokens + 1,
                spark.sparkContext.defaultParallelism,
            ),
            _MAX_SHARDS,
        )
        sorted_df = tokens_df.repartitionByRange(
            num_shards, "doc_id", *tiebreakers
        ).sortWithinPartitions("doc_id", *tiebreakers)
        sorted_df.mapInArrow(encode_shard, _BLOCK_SCHEMA).write.options(
            **_BLOCK_FILE_OPTIONS
        ).parquet((folder / "blocks").path)

    block_end = F.col("offset") + F.aggregate(
        "lengths", F.lit(0).cast("bigint"), lambda total, length: total + length
    )
    shard_sizes = dict(
        _read_blocks(folder).groupBy("shard").agg(F.max(block_end)).collect()
    )
    shard_starts = batches.sizes_to_offsets(
        np.array(
            [
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=0) + 1)
            ]
        )
    )
    manifest = {
        "format": "rans-64/32",
        "frequencies": frequency_table.frequencies.tolist(),
        "shard_starts": shard_starts.tolist(),
    }
    folder.write_text(_MANIFEST, json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``. Fails if corrupt."""
    return _decode_blocks(
        spark,
        path,
        "ids array<int>",
        lambda ids, offsets: pa.ListArray.from_arrays(offsets, ids),
    )


def read_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_token_files`, but return the ``ids_crc32`` checksum of the decoded ids instead of the ids."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
        return [ids_crc32(document) for document in np.split(ids, offsets[1:-1])]

    return _decode_blocks(spark, path, "ids_crc32 bigint", compute_checksums)


def _iter_blocks(
    batch: pa.RecordBatch, id_type: np.dtype, block_tokens: int
) -> Iterator[tuple]:
    """Yield the document ids, lengths and token ids for each block of whole documents."""
    data, offsets = batches.to_byte_buffers(batch["ids"])
    lengths = np.diff(offsets) // id_type.itemsize
    for start, stop in batches.cuts(lengths, block_tokens):
        yield batch["doc_id"][start:stop], lengths[start:stop], data[
            offsets[start] : offsets[stop]
        ].view(id_type)


def _read_blocks(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(_BLOCK_SCHEMA).parquet((folder / "blocks").path)


def _decode_blocks(
    spark: SparkSession, path: str, column_ddl: str, build_column: Callable
) -> DataFrame:
    folder = Folder(spark, path)
    manifest = json.loads(folder.read_text(_MANIFEST))
    frequency_table = FrequencyTable(np.array(manifest["frequencies"], np.uint64))
    shard_starts = manifest["shard_starts"]
    schema = f"doc_id bigint, start bigint, n_tokens bigint, {column_ddl}"
    output_schema = batches.arrow_schema(schema)

    def decode(block_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            row.as_py() for batch in block_batches for row in batch.to_struct_array()
        ):
            ids = np.concatenate(
                [
                    frequency_table.decode(block["stream"], checkpoint)
                    for checkpoint in block["checkpoints"]
                ]
            )
            offsets = batches.sizes_to_offsets(np.array(block["lengths"]))
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "a block's documents do not add up to its tokens"
                )
            starts = shard_starts[block["shard"]] + block["offset"] + offsets[:-1]
            columns = (
                block["doc_ids"],
                starts,
                block["lengths"],
                build_column(ids, offsets),
            )
            yield batches.to_record_batch(
                dict(zip(output_schema.names, columns, strict=True)), output_schema
            )

    return _read_blocks(folder).mapInArrow(decode, schema)
