"""Helpers for running vectorized NumPy and Arrow code over texts on executors, in size-bounded slices."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, np.ndarray | pa.Array | list]

SLICE_BYTES = 1 << 20
ROW_BYTES = (
    256  # Per-row overhead, so that empty texts also count towards the slice size.
)
_COUNT_BUFFER_BYTES = 16 << 20


def add_text_columns(
    docs: DataFrame,
    compute_fn: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute_fn`` returns for an array of texts. Only ``text`` is sent to Python workers."""
    output_schema = arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def compute_columns(texts: pa.Array) -> pa.Array:
        release_unused_memory()
        slices = iter_text_slices(pa.record_batch({"text": texts}), slice_bytes)
        return pa.concat_arrays(
            [
                to_record_batch(
                    compute_fn(batch_slice["text"]), output_schema
                ).to_struct_array()
                for batch_slice in slices
            ]
        )

    result_struct = compute_columns(F.col("text").cast("string"))
    return docs.withColumns({name: result_struct[name] for name in output_schema.names})


def map_slices(
    df: DataFrame,
    compute_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute_fn`` to each slice of a DataFrame with a ``text`` column. It may return any number of rows."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_unused_memory()
            for batch_slice in iter_text_slices(batch, slice_bytes):
                yield to_record_batch(compute_fn(batch_slice), output_schema)

    return df.mapInArrow(process_partition, schema)


def count_keys(
    docs: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the ``count`` of each 64-bit ``key`` extracted from the texts, pre-aggregating before the shuffle."""

    def count_batch_keys(batch: pa.RecordBatch) -> Columns:
        all_keys = np.concatenate(
            [
                extract_keys(batch_slice["text"])
                for batch_slice in iter_text_slices(batch, SLICE_BYTES)
            ]
        )
        keys, counts = np.unique(all_keys, return_counts=True)
        return {"key": keys, "count": counts}

    partial_counts_df = map_slices(
        docs.select("text"),
        count_batch_keys,
        "key bigint, count bigint",
        _COUNT_BUFFER_BYTES,
    )
    return partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))


def compute_histogram(
    df: DataFrame,
    extract_values: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    num_bins: int,
) -> np.ndarray:
    """Count each extracted integer in ``[0, num_bins)`` over all rows. Collects at most ``num_bins`` rows."""

    def count_partition_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_bins, np.int64)
        for batch in batches:
            for values in extract_values(batch):
                counts += np.bincount(values, minlength=num_bins)
        nonzero_bins = np.flatnonzero(counts)
        yield pa.record_batch({"value": nonzero_bins, "count": counts[nonzero_bins]})

    totals = (
        df.mapInArrow(count_partition_values, "value bigint, count bigint")
        .groupBy("value")
        .sum("count")
        .toArrow()
    )
    histogram = np.zeros(num_bins, np.int64)
    histogram[totals[0].to_numpy()] = totals[1].to_numpy()
    return histogram


def release_unused_memory() -> None:
    """Return freed memory to the operating system.

    Python workers are reused across tasks, and the Arrow and NumPy allocators would each retain their peak allocation.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_slices(
    batch: pa.RecordBatch, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``target_bytes``, replacing null texts with empty strings. Texts are never split."""
    texts = batch["text"].cast(pa.string()).fill_null("")
    batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
    for start, stop in cuts(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, target_bytes
    ):
        yield batch[start:stop]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named columns, converting them to the types in ``schema``."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def cuts(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose sizes, excluding each range's last item, sum to less than ``limit``."""
    range_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*range_starts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given a ragged array's segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets. This is the inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
