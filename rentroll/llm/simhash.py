"""Near-duplicate clustering with SimHash (Charikar, STOC 2002), using deletion variants to find candidates.

If two fingerprints that differ in at most ``d`` bits are split into ``d // 2 + 1`` segments, at least one segment
differs by at most one bit. That segment's values are either equal, or equal once that bit is replaced by a wildcard.

Exact duplicates never generate pairs, because equal fingerprints are collapsed into one node. Variants are built from
distinct segment values, so each comes from at most two values and the variant join has no hot keys. Fingerprints that
share a value are split into blocks. Each task verifies one pair of blocks (a tile) at a time and emits only a
spanning forest of the matching edges.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentroll.llm.batches import (
    add_text_columns,
    cuts,
    sizes_to_offsets,
    ragged_indices,
)
from rentroll.llm.words import split_words
from rentroll.operators.components import connected_components, label_components
from rentroll.sources.scratch import materialize, materialize_result

_FINGERPRINT_BITS = 64
_SEED = 42
_MAX_PAIRS_IN_MEMORY = 1 << 20
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bits set in more than half of the XXH64 hashes of a text's shingles.

    Only ASCII letters are lowercased, and every occurrence of a shingle is counted. A text with fewer than
    ``shingle_words`` words is treated as a single shingle. Null or blank text has fingerprint zero.
    """
    return add_text_columns(
        documents,
        lambda texts: {"fingerprint": _simhash(texts, shingle_words)},
        "fingerprint bigint",
    )


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and blank texts form one cluster. Rows that share an id are treated as one document, so their clusters are
    merged. Rows with a null id are dropped. Other input columns are ignored.
    """
    valid_df = documents.select("doc_id", "text").filter(F.isnotnull("doc_id"))
    return link_fingerprints(with_fingerprints(valid_df, shingle_words), max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, with all columns. Rows with a null id are all kept."""
    clusters_df = cluster_near_duplicates(documents, shingle_words, max_distance)
    canonical_ids_df = materialize(
        clusters_df.filter("doc_id = component_id").select("doc_id")
    )
    canonical_df = documents.join(canonical_ids_df, "doc_id", "left_semi").select(
        "doc_id", F.struct(documents["*"]).alias("row")
    )
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduped_df = (
        canonical_df.withColumn("copy", row_num).filter("copy = 1").select("row.*")
    )
    return deduped_df.union(documents.filter(F.isnull("doc_id")))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, block_size: int = 512
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``. ``block_size`` does not affect the result."""
    materialized_df = materialize(
        fingerprints.select(F.col("doc_id").cast("bigint"), "fingerprint")
    )

    def compute_clusters() -> DataFrame:
        nodes_df = materialize(
            materialized_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        tiles_df = _find_candidate_tiles(nodes_df, max_distance // 2 + 1, block_size)
        edges_df = tiles_df.mapInArrow(
            lambda batches: _verify_candidates(batches, max_distance),
            "a bigint, b bigint",
        )
        components_df = nodes_df.join(connected_components(edges_df), "node", "left")
        return components_df.select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")
        )

    clustered_df = materialized_df.join(
        materialize_result(materialized_df.sparkSession, compute_clusters),
        "fingerprint",
    )
    return clustered_df.select("doc_id", "fingerprint", "component_id")


def _find_candidate_tiles(
    nodes_df: DataFrame, num_segments: int, block_size: int
) -> DataFrame:
    """Return pairs of blocks, ``low`` and ``high``, whose fingerprints differ by at most one bit in some segment."""
    masks = [
        sum(
            1 << bit
            for bit in range(_FINGERPRINT_BITS)
            if bit * num_segments // _FINGERPRINT_BITS == s
        )
        for s in range(num_segments)
    ]
    segment_values = [
        F.col("fingerprint").bitwiseAND(mask)
        for mask in np.array(masks, np.uint64).view(np.int64).tolist()
    ]
    members_df = nodes_df.select(
        F.struct("fingerprint", "node").alias("member"),
        F.posexplode(F.array(*segment_values)).alias("segment", "value"),
    )
    bucket_sizes_df = members_df.groupBy("value", "segment").agg(
        F.count("*").alias("size")
    )
    buckets_df = materialize(
        bucket_sizes_df.withColumn("blocks", F.ceil(F.col("size") / block_size))
    )
    salted_df = members_df.join(
        buckets_df.filter("blocks > 1"), ["value", "segment"], "left"
    )
    block_id = F.pmod(
        F.xxhash64("member.fingerprint"), F.coalesce("blocks", F.lit(1))
    ).alias("block")
    blocks_df = materialize(
        salted_df.groupBy("value", "segment", block_id).agg(
            F.collect_list("member").alias("members")
        )
    )

    same_bucket_df = buckets_df.filter("size > 1").selectExpr(
        "segment",
        "value AS low_value",
        "blocks AS low_blocks",
        "value AS high_value",
        "blocks AS high_blocks",
    )
    tiles_df = same_bucket_df.unionByName(
        _join_one_bit_neighbours(buckets_df, num_segments)
    )
    for side, first_block in (
        ("low", "0L"),
        ("high", "IF(low_value = high_value, low_block, 0L)"),
    ):
        join_keys = [f"{side}_value", "segment", f"{side}_block"]
        tiles_df = tiles_df.withColumn(
            f"{side}_block",
            F.expr(f"explode(sequence({first_block}, {side}_blocks - 1))"),
        )
        tiles_df = tiles_df.join(blocks_df.toDF(*join_keys, side), join_keys)
    return tiles_df.select("low", "high")


def _join_one_bit_neighbours(buckets_df: DataFrame, num_segments: int) -> DataFrame:
    """Pair segment values that differ in exactly one bit, using an equi-join on their single-wildcard variants.

    The wildcard bit is 0 in the ``low`` value and 1 in the ``high`` value.
    """
    start_bit, stop_bit = (
        F.ceil((F.col("segment") + offset) * _FINGERPRINT_BITS / num_segments).cast(
            "int"
        )
        for offset in (0, 1)
    )
    variants_df = buckets_df.withColumn(
        "wildcard", F.explode(F.sequence(start_bit, stop_bit - 1))
    )
    variants_df = variants_df.withColumn(
        "variant", F.expr("value & ~shiftleft(1L, wildcard)")
    )
    low_df = variants_df.filter("variant = value").selectExpr(
        "variant", "wildcard", "blocks AS low_blocks"
    )
    high_df = variants_df.filter("variant != value").selectExpr(
        "variant", "wildcard", "blocks AS high_blocks"
    )
    # Force a sort-merge join: the planner assumes an exploded table is no larger than its source and may broadcast it.
    return low_df.join(high_df.hint("merge"), ["variant", "wildcard"]).selectExpr(
        f"int(wildcard * {num_segments} DIV {_FINGERPRINT_BITS}) AS segment",
        "variant AS low_value",
        "low_blocks",
        "variant | shiftleft(1L, wildcard) AS high_value",
        "high_blocks",
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare the full fingerprints in each tile, and emit edges from each local component's smallest node."""
    for batch in batches:
        low_sizes, high_sizes = (
            side.value_lengths().to_numpy().astype(np.int64) for side in batch.columns
        )
        for start, stop in cuts(low_sizes * high_sizes, _MAX_PAIRS_IN_MEMORY):
            heights = low_sizes[start:stop]
            widths = high_sizes[start:stop]
            members = pa.concat_arrays(
                [side[start:stop].flatten() for side in batch.columns]
            )
            fingerprints, node_ids = (field.to_numpy() for field in members.flatten())
            tile_idx, pair_idx = ragged_indices(heights * widths)
            low_idx = sizes_to_offsets(heights)[tile_idx] + pair_idx // widths[tile_idx]
            high_idx = (
                heights.sum()
                + sizes_to_offsets(widths)[tile_idx]
                + pair_idx % widths[tile_idx]
            )
            is_match = (
                np.bitwise_count(
                    (fingerprints[low_idx] ^ fingerprints[high_idx]).view(np.uint64)
                )
                <= max_distance
            )
            nodes, node_idx = np.unique(node_ids, return_inverse=True)
            roots = nodes[
                label_components(
                    node_idx[low_idx[is_match]],
                    node_idx[high_idx[is_match]],
                    len(nodes),
                )
            ]
            yield pa.record_batch(
                {"a": roots[roots != nodes], "b": nodes[roots != nodes]}
            )


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    row_idx = words.rows()
    shingle_sizes = np.minimum(words.counts, shingle_words)[row_idx]
    shingle_starts = np.flatnonzero(words.remaining() >= shingle_sizes)
    shingle_idx, word_offset = ragged_indices(shingle_sizes[shingle_starts])
    word_lists = pa.LargeListArray.from_arrays(
        sizes_to_offsets(shingle_sizes[shingle_starts]),
        words.strings().take(shingle_starts[shingle_idx] + word_offset),
    )
    shingles = (
        pc.binary_join(word_lists, " ").cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
    )

    # Build per-text histograms of byte values and convert them to bit counts, which takes 8 passes instead of 64.
    bin_offsets = row_idx[shingle_starts] * 256
    byte_histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in byte_histograms]
    )
    majority = (
        2 * bit_counts
        > np.bincount(row_idx[shingle_starts], minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
