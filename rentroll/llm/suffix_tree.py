"""Language-model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is a unigram model of the training words. The tree then grows one level at a time. A context is a candidate
if it is frequent, and it becomes a state if its next-word distribution diverges enough from that of its parent, the
context one word shorter. Each token is scored by the longest suffix of its history that is a state.

A state stores its own probabilities for frequent continuations, smoothed towards its parent's, and backs off to its
parent for the remaining mass. The frequency threshold is a fixed count, so the levels grow with the corpus and are
stored as DataFrames.

A state multiplies its parent's probability by a factor, so a text's log probability is a sum of n-gram weights.
Every task caches the most frequent weights. Each chunk of texts looks up every other n-gram once, in one message per
key bucket, which avoids hot keys. Words and n-grams are identified by 64-bit hashes.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.llm.batches import (
    SLICE_BYTES,
    Columns,
    arrow_schema,
    to_binary_array,
    count_keys,
    map_slices,
    sizes_to_offsets,
    to_byte_buffers,
    to_record_batch,
    release_unused_memory,
    iter_text_slices,
)
from rentroll.llm.words import mix64, split_words
from rentroll.sources.scratch import materialize, release

_BOUNDARY_TOKEN = (
    0  # Key of the end-of-text token. As a context, it marks the start of a text.
)
_PSEUDOCOUNT = 0.5
_CONTEXT_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_CHUNK_BYTES = 8 << 20
_BUCKET_TOKENS = 1 << 19
_BUCKET_LOOKUPS = 1 << 19
_WEIGHT_COLUMNS = ("known", "base", "lift")
_COUNT_DTYPES = {"context": np.int64, "suffix": np.int64, "count": np.int32}
_SUM_COLUMN_TYPES = {
    "doc_id": "bigint",
    "n_tokens": "bigint",
    "known": "bigint",
    "base": "double",
    "lift": "double",
}


@dataclass(frozen=True)
class _KeyFilter:
    """A Bloom filter with three bits per key in one 64-bit slot. Overfilling adds only false positives."""

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, max_bytes: int) -> "_KeyFilter":
        num_slots = 1 << max(min(df.count(), max_bytes // 8).bit_length() - 1, 0)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
        )
        slot_masks = (
            df.groupBy(F.shiftright("key", 18).bitwiseAND(num_slots - 1))
            .agg(F.bit_or(F.expr(mask_expr)))
            .toArrow()
        )
        slots = np.zeros(num_slots, np.int64)
        slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
        return cls(slots)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        masks = 1 << (keys & 63) | 1 << (keys >> 6 & 63) | 1 << (keys >> 12 & 63)
        return self.slots.take(keys >> 18 & len(self.slots) - 1) & masks == masks


@dataclass
class _WeightCache:
    """The weights of the most frequent n-grams, and a Bloom filter of all n-grams that have weights."""

    commonest: pa.Table
    weighted: _KeyFilter

    @cached_property
    def index(self) -> pd.Index:
        return pd.Index(self.commonest["key"].to_numpy())


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model. ``states`` holds one DataFrame per context length, starting at one word.

    ``weights`` holds what each occurrence of an n-gram (``key``) contributes to a text: to its ``known`` token count,
    to its ``base`` score relative to a text of only unknown tokens, and to the ``lift`` added by the states.
    """

    weights: DataFrame
    train_tokens: int
    distinct_tokens: int
    states: list[DataFrame]
    cache: _WeightCache

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and the log10 probabilities ``base_score`` and ``score``.

        ``base_score`` uses only the unigram root. Tokens are the ASCII-lowercased words plus an end-of-text token, so
        a null or blank text has one token. Rows with duplicate or null ids are scored individually. Other columns
        are ignored.
        """
        sum_fields = ", ".join(
            f"{name} array<{dtype}>" for name, dtype in _SUM_COLUMN_TYPES.items()
        )
        schema = (
            f"{sum_fields}, lookups bigint, rare binary, repeats binary, owners binary"
        )
        score_from_cache = partial(_score_chunk, self.cache, len(self.states) + 1)
        chunks = map_slices(
            documents.select("doc_id", "text"), score_from_cache, schema, _CHUNK_BYTES
        )
        chunks = materialize(
            chunks.withColumn("chunk", F.monotonically_increasing_id()), compress=True
        )
        unknown_log_prob = math.log10(
            _PSEUDOCOUNT
            / (self.train_tokens + _PSEUDOCOUNT * (self.distinct_tokens + 1))
        )
        known, base, lift = map(F.col, _WEIGHT_COLUMNS)
        base += F.col("n_tokens") * unknown_log_prob
        return _add_lookup_weights(chunks, _look_up(chunks, self.weights)).select(
            "doc_id",
            "n_tokens",
            known.alias("n_known"),
            base.alias("base_score"),
            (base + lift).alias("score"),
        )


def fit_suffix_tree(
    documents: DataFrame,
    max_depth: int = 3,
    min_count: int = 3,
    prior: float = 20.0,
    cache_rows: int = 1 << 19,
    filter_bytes: int = 16 << 20,
) -> SuffixTree:
    """Learn contexts of up to ``max_depth`` words from all documents, in one scan per level.

    An n-gram is frequent if it occurs at least ``min_count`` times. The parent's distribution is weighted as ``prior``
    observations. With no documents, every token is unknown. ``cache_rows`` and ``filter_bytes`` limit the data sent
    to every task, which affects shuffle volume but not the scores.
    """
    unigrams_df = materialize(count_keys(documents, _word_keys))
    num_tokens, vocabulary_size = unigrams_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    smoothed_count = F.col("count") + _PSEUDOCOUNT
    root_df = unigrams_df.withColumn(
        "probability",
        smoothed_count / (num_tokens + _PSEUDOCOUNT * (vocabulary_size + 1)),
    )
    levels = [materialize(root_df.where(F.col("count") >= min_count))]
    states = []
    weight_dfs = [
        unigrams_df.withColumns(
            {
                "known": F.lit(1),
                "base": F.log10(smoothed_count / _PSEUDOCOUNT),
                "lift": F.lit(0.0),
            }
        )
    ]
    num_buckets = max(
        num_tokens // _BUCKET_TOKENS,
        4 * documents.sparkSession.sparkContext.defaultParallelism,
    )
    while len(levels) <= max_depth and not levels[-1].isEmpty():
        counts_df = _count_sequences(
            documents,
            len(levels),
            _KeyFilter.of(levels[-1], filter_bytes),
            num_buckets,
            min_count,
        )
        level_df, states_df = _fit_level(
            levels[-1], counts_df, prior, math.log(num_tokens)
        )
        release(counts_df)
        levels.append(level_df)
        states.append(states_df)
        weight_dfs.append(
            states_df.selectExpr(
                "context AS key", "size AS count", "log10(backoff) AS lift"
            )
        )
        weight_dfs.append(
            level_df.select("key", "count", "lift").where(F.isnotnull("lift"))
        )
    by_key = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), weight_dfs)
        .fillna(0)
        .groupBy("key")
    )
    weights = materialize(
        by_key.agg(
            F.max("count").alias("count"),
            *(F.sum(name).alias(name) for name in _WEIGHT_COLUMNS),
        )
    )
    release(unigrams_df, *levels)
    cache = _WeightCache(
        _collect_most_frequent_weights(weights, cache_rows),
        _KeyFilter.of(weights, filter_bytes),
    )
    return SuffixTree(weights, num_tokens, vocabulary_size, states, cache)


def _count_sequences(
    documents: DataFrame,
    depth: int,
    below: _KeyFilter,
    num_buckets: int,
    min_count: int,
) -> DataFrame:
    """Return the frequent n-grams of ``depth + 1`` words, with ``key``, ``count``, ``context`` and ``suffix``.

    ``context`` and ``suffix`` are the keys of the n-gram without its last and first word respectively, and both must
    be frequent themselves. Each chunk of text pre-aggregates its counts and packs them into one message per key
    bucket, where the partial counts are merged.
    """

    def find_candidates(texts: pa.Array) -> np.ndarray:
        tokens = _TokenSequence(texts)
        keys, is_within_text = next(islice(tokens.sequences(), depth - 1, None))
        is_frequent = is_within_text & below.may_hold(keys)
        positions = np.flatnonzero(
            is_frequent[:-1] & is_frequent[1:] & tokens.is_scored[1:]
        )
        return np.stack([keys[positions], keys[positions + 1]])

    def emit_partial_counts(batch: pa.RecordBatch) -> Columns:
        contexts, suffixes = np.hstack(
            [
                find_candidates(part["text"])
                for part in iter_text_slices(batch, SLICE_BYTES)
            ]
        )
        counts = _aggregate_counts(contexts, suffixes, np.ones(len(contexts), np.int8))
        columns = {
            name: counts[name].astype(dtype, copy=False)
            for name, dtype in _COUNT_DTYPES.items()
        }
        return _pack_by_bucket(counts["key"], num_buckets, columns)

    def merge_counts(messages: pa.Table) -> pa.Table:
        release_unused_memory()
        counts = _aggregate_counts(
            *(
                to_byte_buffers(messages[name].combine_chunks())[0].view(dtype)
                for name, dtype in _COUNT_DTYPES.items()
            )
        )
        return pa.table(counts).filter(counts["count"] >= min_count)

    schema = "bucket bigint, context binary, suffix binary, count binary"
    by_bucket = map_slices(
        documents.select("text"), emit_partial_counts, schema, _CHUNK_BYTES
    ).groupBy("bucket")
    return materialize(
        by_bucket.applyInArrow(
            merge_counts, "key bigint, context bigint, suffix bigint, count bigint"
        )
    )


def _pack_by_bucket(
    keys: np.ndarray, num_buckets: int, columns: dict[str, np.ndarray]
) -> dict[str, np.ndarray | pa.Array]:
    """Pack columns aligned with the sorted ``keys`` into one row per ``bucket``, an equal-width key range."""
    bucket_ids = ((keys >> 32) + (1 << 31)) * num_buckets >> 32
    bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = np.append(bucket_starts, len(bucket_ids))
    packed = {
        name: to_binary_array(values.view(np.uint8), offsets * values.itemsize)
        for name, values in columns.items()
    }
    return {"bucket": bucket_ids[bucket_starts], **packed}


def _aggregate_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the distinct n-grams and their total counts, sorted by key."""
    keys = _combine_keys(contexts, suffixes)
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    totals = np.add.reduceat(counts[order], group_starts, dtype=np.int64)
    source_indices = order[group_starts]
    return {
        "key": keys[group_starts],
        "context": contexts[source_indices],
        "suffix": suffixes[source_indices],
        "count": totals,
    }


def _fit_level(
    below: DataFrame, counts_df: DataFrame, prior: float, price: float
) -> tuple[DataFrame, DataFrame]:
    """Smooth and test each context's distribution, and return the level's n-grams and states.

    A context becomes a state if its count times its Kullback-Leibler divergence from its parent exceeds a penalty of
    ``price`` nats per stored probability. Otherwise it keeps its parent's distribution, but may still be extended.
    A state's ``backoff`` factor applies to every next word, and a continuation's ``lift`` is applied on top of it.
    """
    context_counts_df = counts_df.join(
        below.selectExpr("key AS context", "count AS size"), "context"
    )
    ngrams_df = materialize(
        context_counts_df.join(
            below.selectExpr("key AS suffix", "probability AS inherited"), "suffix"
        )
    )
    count = F.col("count")
    context_count = F.col("size")
    parent_prob = F.col("inherited")
    smoothed_prob = (count + prior * parent_prob) / (context_count + prior)
    # Keep the remaining probability mass positive even if the sum rounds to 1.
    parent_remaining_mass = F.greatest(
        1 - F.sum(parent_prob), F.lit(sys.float_info.epsilon)
    )
    remaining_mass = (context_count - F.sum(count) + prior * parent_remaining_mass) / (
        context_count + prior
    )
    divergence = F.sum(
        smoothed_prob * F.ln(smoothed_prob / parent_prob)
    ) + remaining_mass * F.ln(remaining_mass / parent_remaining_mass)
    contexts_df = ngrams_df.groupBy("context", "size").agg(
        (remaining_mass / parent_remaining_mass).alias("backoff"),
        (context_count * divergence > price * F.count("*")).alias("is_state"),
    )
    states_df = materialize(contexts_df.where("is_state").drop("is_state"))
    level_df = ngrams_df.join(states_df.drop("size"), "context", "left").select(
        "key",
        "count",
        F.when(F.isnull("backoff"), parent_prob)
        .otherwise(smoothed_prob)
        .alias("probability"),
        F.log10(smoothed_prob / parent_prob / F.col("backoff")).alias("lift"),
    )
    level_df = materialize(level_df)
    release(ngrams_df)
    return level_df, states_df


def _collect_most_frequent_weights(weights: DataFrame, max_rows: int) -> pa.Table:
    """Collect the weights from as many of the highest log-scale count bands as fit in ``max_rows``."""
    band = F.floor(4 * F.log2("count"))
    band_sizes = (
        weights.groupBy(band.alias("band"))
        .count()
        .toArrow()
        .sort_by([("band", "descending")])
    )
    top_bands = band_sizes["band"].to_numpy()[
        np.cumsum(band_sizes["count"].to_numpy()) <= max_rows
    ]
    return (
        weights.where(band.isin(top_bands.tolist()))
        .select("key", *_WEIGHT_COLUMNS)
        .toArrow()
        .combine_chunks()
    )


class _TokenSequence:
    """The concatenated tokens of several texts, each wrapped in boundary tokens. The leading one is not scored."""

    def __init__(self, texts: pa.Array):
        words = split_words(pc.ascii_lower(texts))
        self.counts = words.counts + 1
        self.bounds = sizes_to_offsets(self.counts + 1)
        self.keys = np.insert(
            words.hashes().view(np.int64),
            np.repeat(words.bounds, 2)[1:-1],
            _BOUNDARY_TOKEN,
        )
        self.is_scored = np.ones(len(self.keys), bool)
        self.is_scored[self.bounds[:-1]] = False

    def sequences(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n = 1, 2, ..., yield the key of the n-gram ending at each token and whether it lies within one text."""
        keys = self.keys
        is_within_text = np.ones(len(self.keys), bool)
        while True:
            yield keys, is_within_text
            keys = _combine_keys(np.roll(keys, 1), keys)
            is_within_text = np.roll(is_within_text, 1) & self.is_scored


def _combine_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return mix64(
        (contexts + 1).view(np.uint64) * _CONTEXT_MULTIPLIER + suffixes.view(np.uint64)
    ).view(np.int64)


def _word_keys(texts: pa.Array) -> np.ndarray:
    tokens = _TokenSequence(texts)
    return tokens.keys[tokens.is_scored]


def _score_slice(cache: _WeightCache, lengths: int, batch: pa.RecordBatch) -> Columns:
    """Sum each text's cached weights and list the cache misses (``rare``) that still need a lookup."""
    tokens = _TokenSequence(batch["text"])
    keys, may_have_weight = (
        np.empty((len(tokens.keys), lengths), dtype) for dtype in (np.int64, bool)
    )
    for depth, (ngram_keys, is_within_text) in enumerate(
        islice(tokens.sequences(), lengths)
    ):
        keys[:, depth], may_have_weight[:, depth] = (
            ngram_keys,
            is_within_text & tokens.is_scored & cache.weighted.may_hold(ngram_keys),
        )
    positions = np.flatnonzero(may_have_weight)
    keys = keys.take(positions)
    rows = np.repeat(
        np.arange(len(batch)),
        np.diff(np.searchsorted(positions, tokens.bounds * lengths)),
    )
    cache_indices = cache.index.get_indexer(keys)
    is_miss = cache_indices < 0
    hit_rows, cache_indices = rows[~is_miss], cache_indices[~is_miss]
    sums = {
        name: np.bincount(
            hit_rows, cache.commonest[name].to_numpy()[cache_indices], len(batch)
        )
        for name in _WEIGHT_COLUMNS
    }
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": tokens.counts,
        **{name: values.astype(np.float64) for name, values in sums.items()},
        "rare": pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(rows[is_miss], minlength=len(batch))),
            keys[is_miss],
        ),
    }


def _score_chunk(cache: _WeightCache, lengths: int, batch: pa.RecordBatch) -> Columns:
    """Pack a batch into one row: its cached sums, the sorted distinct ``rare`` keys, and the texts using each key."""
    parts = [
        pa.record_batch(_score_slice(cache, lengths, part))
        for part in iter_text_slices(batch, SLICE_BYTES)
    ]
    columns = {
        name: pa.concat_arrays([part[name] for part in parts])
        for name in parts[0].schema.names
    }
    keys = columns["rare"].flatten().to_numpy()
    order = np.argsort(keys)
    rare_keys, key_counts = np.unique(keys[order], return_counts=True)
    return {
        **{
            name: pa.ListArray.from_arrays([0, len(batch)], columns[name])
            for name in _SUM_COLUMN_TYPES
        },
        "lookups": [len(rare_keys)],
        "rare": [rare_keys.tobytes()],
        "repeats": [key_counts.astype(np.int32).tobytes()],
        "owners": [
            columns["rare"]
            .value_parent_indices()
            .to_numpy()[order]
            .astype(np.int32)
            .tobytes()
        ],
    }


def _look_up(chunks: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the weights of the rare keys per ``chunk`` and ``bucket``, in key order, with zeros for missing keys."""
    total_keys = (chunks.agg(F.sum("lookups")).first()[0] or 0) + weights.count()
    num_buckets = max(
        total_keys // _BUCKET_LOOKUPS,
        4 * chunks.sparkSession.sparkContext.defaultParallelism,
    )
    schema = "chunk bigint, bucket bigint, rare binary"
    output_schema = arrow_schema(schema)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, rare_keys in zip(
                batch["chunk"].to_pylist(), batch["rare"], strict=True
            ):
                keys = np.frombuffer(rare_keys.as_buffer(), np.int64)
                requests = _pack_by_bucket(keys, num_buckets, {"rare": keys})
                yield to_record_batch(
                    {"chunk": np.full(len(requests["bucket"]), chunk_id), **requests},
                    output_schema,
                )

    def resolve_requests(requests: pa.Table, bucket_weights: pa.Table) -> pa.Table:
        release_unused_memory()
        keys, offsets = to_byte_buffers(requests["rare"].combine_chunks())
        # Missing keys get index -1, which selects the appended zero.
        indices = pd.Index(bucket_weights["key"].to_numpy()).get_indexer(
            keys.view(np.int64)
        )
        key_weights = {
            name: np.append(bucket_weights[name].to_numpy(), 0.0)[indices]
            for name in _WEIGHT_COLUMNS
        }
        packed = {
            name: to_binary_array(values.view(np.uint8), offsets)
            for name, values in key_weights.items()
        }
        return pa.table(
            {"chunk": requests["chunk"], "bucket": requests["bucket"], **packed}
        )

    requests_df = (
        chunks.where("lookups > 0")
        .select("chunk", "rare")
        .mapInArrow(build_requests, schema)
    )
    bucket = F.shiftright(
        (F.shiftright("key", 32) + (1 << 31)) * num_buckets, 32
    ).alias("bucket")
    cogrouped = requests_df.groupBy("bucket").cogroup(
        weights.select(bucket, "key", *_WEIGHT_COLUMNS).groupBy("bucket")
    )
    return cogrouped.applyInArrow(
        resolve_requests,
        "chunk bigint, bucket bigint, known binary, base binary, lift binary",
    )


def _add_lookup_weights(chunks: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Unpack the chunks to one row per text, adding the looked-up weights to the cached sums."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _SUM_COLUMN_TYPES.items())
    output_schema = arrow_schema(schema)

    def add_weights(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        release_unused_memory()
        sums = {name: chunk[name][0].values for name in _SUM_COLUMN_TYPES}
        key_counts, row_indices = (
            np.frombuffer(chunk[name][0].as_py(), np.int32)
            for name in ("repeats", "owners")
        )
        order = np.argsort(responses["bucket"].to_numpy())
        for name in _WEIGHT_COLUMNS:
            values = to_byte_buffers(responses[name].combine_chunks().take(order))[
                0
            ].view(np.float64)
            sums[name] = sums[name].to_numpy() + np.bincount(
                row_indices, np.repeat(values, key_counts), len(sums[name])
            )
        return pa.Table.from_batches([to_record_batch(sums, output_schema)])

    return (
        chunks.drop("rare")
        .groupBy("chunk")
        .cogroup(responses_df.groupBy("chunk"))
        .applyInArrow(add_weights, schema)
    )
