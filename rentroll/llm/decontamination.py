"""Detect benchmark contamination by comparing benchmark items with item-sized sliding windows of each document.

A window that is similar enough to an item must contain one of the item's highest-weighted word shingles, so an inverted
index of those shingles finds every such window. Candidates are then verified by exact weighted Jaccard similarity. If a
radius is given, candidates come from a Hamming index over SimHash fingerprints instead. The corpus is scanned without
a shuffle. Items are sent to the tasks in size-limited shards, with one corpus scan per shard.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.llm.batches import ROW_BYTES, Columns, add_text_columns, map_slices
from rentroll.llm.hamming import HammingIndex, sliding_fingerprints
from rentroll.llm.words import WordSpans, split_normalized_words, window_hashes
from rentroll.sources.scratch import materialize, materialize_result

_MATCH_SCHEMA = "doc_id bigint, item_id bigint, start bigint, n_words bigint, distance int, similarity double"
_FINGERPRINT_SHINGLE_WORDS = 2
_SLICE_BYTES = (
    192 << 10
)  # Small enough for a slice's window counters to fit in the CPU cache.
_FLOAT_TOLERANCE = 1e-9

# A window to verify: (Hamming distance, start word index, item index, upper bound on similarity).
_Candidate = tuple[int, int, int, float]


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for a match: at least ``min_similarity`` and, if given, fingerprints within ``radius`` bits.

    Similarity is the weighted Jaccard index of the two shingle multisets. An item's shingle has weight
    ``1 / (1 + ln n)`` if it occurs in ``n`` differently worded items, so shared instructions count for less than the
    question itself. Any other shingle has weight 1. Fingerprints are built from word bigrams, and one edit can flip
    many bits, so setting a radius misses some similar windows.
    """

    radius: int | None = None
    shingle_words: int = 5
    min_similarity: float = 0.8

    def __post_init__(self):
        if self.radius is None and self.min_similarity <= 0:
            raise ValueError("without a radius, the least similarity must be above 0")


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the most similar window for each document and each ``benchmark`` item (``item_id``, ``text``) found in it.

    The output columns are ``doc_id``, ``item_id``, ``start`` (0-based word offset), ``n_words``, ``distance`` and
    ``similarity``. Ties are broken by smaller distance, then by earlier window. Case and punctuation are ignored.
    Documents and items with null text or no words never match, and an item shorter than a shingle must match word for
    word. Duplicate document rows produce duplicate matches, while items are deduplicated. Other columns are ignored.
    """

    def scan_corpus() -> DataFrame:
        items_df = _build_weighted_items(benchmark, thresholds.shingle_words)
        num_shards = (
            items_df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
        ) // shard_bytes + 1
        texts_df = documents.select("doc_id", "text")
        match_dfs = []
        for shard in range(num_shards):
            matcher = _ShardMatcher(
                items_df.where(
                    F.pmod(F.xxhash64("item"), num_shards) == shard
                ).toArrow(),
                thresholds,
            )
            match_dfs.append(
                materialize(
                    map_slices(texts_df, matcher.match, _MATCH_SCHEMA, _SLICE_BYTES)
                )
            )
        return reduce(DataFrame.union, match_dfs)

    return materialize_result(documents.sparkSession, scan_corpus)


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` matched and highest ``similarity`` (or 0).

    Rows with the same id get the same result, as do all rows with a null id.
    """
    matches_by_item = find_benchmark_passages(documents, benchmark, thresholds).groupBy(
        "doc_id", "item_id"
    )
    matches_by_doc = matches_by_item.agg(
        F.max("similarity").alias("similarity")
    ).groupBy(F.col("doc_id").alias("found"))
    match_stats_df = matches_by_doc.agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    joined_df = documents.select("doc_id").join(
        match_stats_df, F.col("doc_id").eqNullSafe(F.col("found")), "left"
    )
    flagged_df = joined_df.select(
        "doc_id", F.isnotnull("n_items").alias("contaminated"), "n_items", "similarity"
    )
    return flagged_df.fillna(0, ["n_items", "similarity"])


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return the rows that :func:`flag_contamination` does not flag, with all their columns."""
    matched_ids_df = find_benchmark_passages(documents, benchmark, thresholds).select(
        "doc_id"
    )
    return documents.join(
        matched_ids_df,
        documents["doc_id"].eqNullSafe(matched_ids_df["doc_id"]),
        "left_anti",
    )


def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return the distinct items that contain words, with a surrogate key ``item`` and a ``shingles`` weight map."""

    def extract_shingles(texts: pa.Array) -> Columns:
        words = split_normalized_words(texts)
        word_lists = pa.LargeListArray.from_arrays(
            words.bounds, words.strings()
        ).to_pylist()
        return {
            "shingles": [
                list(_count_shingles(item_words, shingle_words))
                for item_words in word_lists
            ]
        }

    distinct_df = benchmark.select("item_id", "text").distinct()
    items_df = materialize(
        add_text_columns(
            distinct_df, extract_shingles, "shingles array<string>"
        ).withColumn("item", F.monotonically_increasing_id())
    )
    shingles_df = items_df.select(
        "item",
        F.xxhash64("shingles").alias("wording"),
        F.explode("shingles").alias("shingle"),
    )
    weights_df = materialize(
        shingles_df.groupBy("shingle").agg(
            (1 / (1 + F.ln(F.count_distinct("wording")))).alias("weight")
        )
    )
    weights_by_item = shingles_df.join(weights_df, "shingle").groupBy("item")
    weight_maps_df = weights_by_item.agg(
        F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias(
            "shingles"
        )
    )
    return materialize(items_df.drop("shingles").join(weight_maps_df, "item"))


@dataclass
class _ShardMatcher:
    """Matches documents against one shard of items. Indexes are built per task, as they are much larger than the items."""

    items: pa.Table
    closeness: MatchThresholds

    def match(self, batch: pa.RecordBatch) -> Columns:
        words = split_normalized_words(batch["text"])
        rows = words.rows()
        word_strings = words.strings()
        best_matches = {}
        find_candidates = (
            self._sharing_shingles
            if self.closeness.radius is None
            else self._within_radius
        )
        for candidates in find_candidates(words):
            # Check the nearest first, so a later window needs verifying only if it could be more similar.
            for distance, start, item, upper_bound in sorted(candidates):
                best_similarity = best_matches.get((rows[start], item), [-1])[-1]
                if best_similarity >= upper_bound:
                    continue
                length = len(self._words[item])
                similarity = self._similarity(
                    item, word_strings[start : start + length].to_pylist()
                )
                if (
                    similarity >= self.closeness.min_similarity
                    and similarity > best_similarity
                ):
                    best_matches[rows[start], item] = (
                        start - words.bounds[rows[start]],
                        length,
                        distance,
                        similarity,
                    )
        match_columns = ("start", "n_words", "distance", "similarity")
        return {
            "doc_id": [batch["doc_id"][row].as_py() for row, _ in best_matches],
            "item_id": [
                self.items["item_id"][item].as_py() for _, item in best_matches
            ],
            **{
                name: [match[i] for match in best_matches.values()]
                for i, name in enumerate(match_columns)
            },
        }

    def _sharing_shingles(self, words: WordSpans) -> Iterator[list[_Candidate]]:
        """Yield, per text and item, the windows that share enough of the item's shingles to be a possible match."""
        hashes = words.hashes()
        remaining = words.remaining()
        rows = words.rows()
        for width, (index, postings) in self._anchors.items():
            shingle_hashes, hit_spans = window_hashes(hashes, width), {}
            anchor_ids = index.get_indexer(shingle_hashes)
            for pos in np.flatnonzero(
                (anchor_ids >= 0) & (remaining >= width)
            ).tolist():
                for item in postings[anchor_ids[pos]]:
                    hit_spans.setdefault((rows[pos], item), [pos, pos])[1] = pos
            for (row, item), (first_hit, last_hit) in hit_spans.items():
                item_hashes, weights, total_weight = self._profiles[item]
                begin = max(first_hit + width - len(item_hashes), words.bounds[row])
                end, n_shingles = (
                    min(last_hit + len(item_hashes), words.bounds[row + 1]),
                    len(item_hashes) - width + 1,
                )
                hit_weights = np.array(
                    [
                        weights.get(key, 0.0)
                        for key in shingle_hashes[begin : end - width + 1].tolist()
                    ]
                )
                upper_bounds = (
                    _sliding_sums(hit_weights, n_shingles)
                    / (total_weight + _sliding_sums(hit_weights == 0, n_shingles))
                    + _FLOAT_TOLERANCE
                )
                if starts := np.flatnonzero(
                    upper_bounds >= self.closeness.min_similarity
                ).tolist():
                    fingerprints = _compute_fingerprints(
                        np.append(hashes[begin:end], item_hashes), len(item_hashes)
                    )
                    distances = np.bitwise_count(
                        fingerprints ^ fingerprints[end - begin]
                    ).tolist()
                    yield [
                        (
                            distances[start],
                            begin + start,
                            item,
                            min(upper_bounds[start], 1),
                        )
                        for start in starts
                    ]

    def _within_radius(self, words: WordSpans) -> Iterator[list[_Candidate]]:
        """Yield, per item length, the windows whose fingerprint is within the Hamming radius of an item's."""
        hashes = words.hashes()
        remaining = words.remaining()
        max_length = words.counts.max()
        for width, indexes_by_length in self._indexes.items():
            lengths = [length for length in indexes_by_length if length <= max_length]
            fingerprint_arrays = sliding_fingerprints(
                window_hashes(hashes, width), (length - width + 1 for length in lengths)
            )
            for length, fingerprints in zip(lengths, fingerprint_arrays, strict=True):
                items, index = indexes_by_length[length]
                starts, entries = index.search(fingerprints)
                distances = np.bitwise_count(
                    fingerprints[starts] ^ index.fingerprints[entries]
                )
                neighbors = zip(distances.tolist(), starts, items[entries], strict=True)
                yield [
                    (distance, start, item, 1)
                    for distance, start, item in neighbors
                    if remaining[start] >= length
                ]

    def _similarity(self, item: int, window: list[str]) -> float:
        weights = dict(self.items["shingles"][item].as_py())
        item_counts, window_counts = (
            _count_shingles(words, self.closeness.shingle_words)
            for words in (self._words[item].as_py(), window)
        )
        multisets = item_counts & window_counts, item_counts | window_counts
        intersection, union = (
            sum(
                weights.get(shingle, 1.0) * count for shingle, count in multiset.items()
            )
            for multiset in multisets
        )
        return intersection / union

    @cached_property
    def _words(self) -> pa.Array:
        words = split_normalized_words(self.items["text"].combine_chunks())
        return pa.LargeListArray.from_arrays(words.bounds, words.strings())

    @cached_property
    def _profiles(self) -> list[tuple[np.ndarray, dict[int, float], float]]:
        """Each item's word hashes, shingle weights keyed by hash, and total weight."""
        words = split_normalized_words(self.items["text"].combine_chunks())
        profiles = []
        for item, item_hashes in enumerate(
            np.split(words.hashes(), words.bounds[1:])[:-1]
        ):
            width, item_words = (
                min(len(item_hashes), self.closeness.shingle_words),
                self._words[item].as_py(),
            )
            weight_by_shingle = dict(self.items["shingles"][item].as_py())
            weights = [
                weight_by_shingle[" ".join(item_words[pos : pos + width])]
                for pos in range(len(item_hashes) - width + 1)
            ]
            profiles.append(
                (
                    item_hashes,
                    dict(
                        zip(
                            window_hashes(item_hashes, width).tolist(),
                            weights,
                            strict=False,
                        )
                    ),
                    sum(weights),
                )
            )
        return profiles

    @cached_property
    def _anchors(self) -> dict[int, tuple[pd.Index, list[list[int]]]]:
        """Inverted index per shingle width of each item's top-weighted shingles, enough that any match contains one."""
        postings_by_width = defaultdict(lambda: defaultdict(list))
        for item, (item_hashes, weights, total_weight) in enumerate(self._profiles):
            allowed_missing_weight = total_weight * (
                1 - self.closeness.min_similarity + _FLOAT_TOLERANCE
            )
            for key in sorted(weights, key=weights.get, reverse=True):
                postings_by_width[min(len(item_hashes), self.closeness.shingle_words)][
                    key
                ].append(item)
                allowed_missing_weight -= weights[key]
                if allowed_missing_weight < 0:
                    break
        return {
            width: (pd.Index(np.fromiter(postings, np.uint64)), list(postings.values()))
            for width, postings in postings_by_width.items()
        }

    @cached_property
    def _indexes(self) -> dict[int, dict[int, tuple[np.ndarray, HammingIndex]]]:
        """Items and their Hamming index, keyed by fingerprint shingle width and then by ascending item length."""
        words = split_normalized_words(self.items["text"].combine_chunks())
        hashes = words.hashes()
        indexes = defaultdict(dict)
        for length in np.unique(words.counts).tolist():
            items = np.flatnonzero(words.counts == length)
            width = min(length, _FINGERPRINT_SHINGLE_WORDS)
            item_hashes = hashes[
                (words.bounds[items, None] + np.arange(length)).ravel()
            ]
            fingerprints = _compute_fingerprints(item_hashes, length)[::length].copy()
            indexes[width][length] = items, HammingIndex(
                fingerprints, self.closeness.radius
            )
        return indexes


def _compute_fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    width = min(length, _FINGERPRINT_SHINGLE_WORDS)
    return next(
        sliding_fingerprints(window_hashes(hashes, width), [length - width + 1])
    )


def _sliding_sums(values: np.ndarray, window_size: int) -> np.ndarray:
    prefix_sums = np.cumulative_sum(values, include_initial=True)
    return prefix_sums[window_size:] - prefix_sums[:-window_size]


def _count_shingles(words: list[str], width: int) -> Counter:
    return Counter(
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )
