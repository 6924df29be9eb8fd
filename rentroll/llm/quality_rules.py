"""Quality filters in native Spark SQL: repetition counts and distance from a per-language profile.

A language profile consists of two histograms over all documents in that language: one of character classes, and one
of the most frequent words plus a bin for all other words. Each document is compared with both by Jensen-Shannon
distance. Apart from the join with the profiles, all document metrics are computed row by row.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.llm.words import WHITE_SPACE
from rentroll.sources.scratch import materialize

# Three of the character classes. The rest are whitespace, lowercase or caseless letters, and a catch-all.
_CAPITALS = r"\p{Lu}\p{Lt}"
_DIGITS = r"\p{N}"
_PUNCTUATION = r""".,;:'"()?\-"""
_PLAIN = r"a-z \p{Ll}\p{Lo}\p{M}"
_BREAKS = r"\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
_NUM_CHAR_CLASSES = 6
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to be kept.

    A sample of size ``n`` drawn from the profile itself has a squared distance of about ``0.18 * bins / n``. Each
    squared threshold is raised by ``noise * bins / n``, so short texts and low-resource languages are not rejected
    because of sampling noise.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.25
    noise: float = 0.36


def build_language_profiles(
    documents: DataFrame, num_common_words: int = 16
) -> DataFrame:
    """Return one row per ``lang``, including null, with ``class_counts``, ``common_words`` and ``word_counts``.

    Words are lowercased, and frequency ties are broken by sort order. The last element of ``word_counts`` is the
    total for all other words.
    """
    lang_key = F.struct("lang").alias("key")
    texts_df = documents.select("lang", F.coalesce("text", F.lit("")).alias("text"))
    doc_classes_df = texts_df.select(
        lang_key, _character_counts(F.col("text"))["classes"].alias("classes")
    )
    class_sums = (F.sum(F.col("classes")[i]) for i in range(_NUM_CHAR_CLASSES))
    class_counts_df = doc_classes_df.groupBy("key").agg(
        F.array(*class_sums).alias("class_counts")
    )

    words_df = texts_df.select(
        "lang",
        F.explode(F.split(_normalize_whitespace(F.lower("text")), " ")).alias("word"),
    )
    word_counts_df = (
        words_df.filter(F.col("word") != "").groupBy("lang", "word").count()
    )
    totals_df = word_counts_df.groupBy(lang_key).agg(F.sum("count").alias("n_words"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words_df = word_counts_df.withColumn("rank", rank).filter(
        F.col("rank") <= num_common_words
    )
    ranked_words = F.sort_array(
        F.collect_list(F.struct("rank", "word", "count"))
    ).alias("top")
    common_words_df = top_words_df.groupBy(lang_key).agg(
        ranked_words, F.sum("count").alias("n_common")
    )
    profiles = class_counts_df.join(totals_df, "key").join(common_words_df, "key")
    word_counts_expr = "array_append(top.count, n_words - n_common) AS word_counts"
    return materialize(
        profiles.selectExpr(
            "key.lang", "class_counts", "top.word AS common_words", word_counts_expr
        )
    )


def apply_quality_rules(
    documents: DataFrame,
    profiles: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and filter flags to documents, which must have a ``lang`` column.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words`` (words covered by a repeated 3-gram), ``character_distance`` and
    ``word_distance``. ``base_failed`` flags texts that are too short (including null) or too repetitive. All other
    texts are ``kept`` unless a distance exceeds its threshold. Distances are null if the text is too short or its
    language has no profile.
    """
    docs_df = documents.select(
        F.struct("*").alias("row"), "lang", F.coalesce("text", F.lit("")).alias("text")
    )
    lookup_df = profiles.select(
        F.col("lang").alias("profiled"), "class_counts", "common_words", "word_counts"
    )
    joined_df = docs_df.join(
        lookup_df, F.col("lang").eqNullSafe(F.col("profiled")), "left"
    )
    # Use a generator so that the optimizer does not copy the metrics into every expression and filter that uses them.
    metrics_df = joined_df.select(
        "*", F.inline(F.array(_compute_text_metrics(F.col("text"))))
    ).select("*", "characters.*")

    has_min_words = F.col("n_words") >= max(thresholds.min_words, 1)
    base_failed = ~has_min_words | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col("n_words")
    )
    results = {
        name: F.col(name)
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    }
    results |= {"base_failed": base_failed, "kept": ~base_failed}
    for name, doc_counts, profile_counts, max_distance in (
        (
            "character_distance",
            F.col("classes"),
            F.col("class_counts"),
            thresholds.max_character_distance,
        ),
        (
            "word_distance",
            F.col("common"),
            F.col("word_counts"),
            thresholds.max_word_distance,
        ),
    ):
        results[name] = F.when(
            has_min_words, jensen_shannon_distance(doc_counts, profile_counts)
        )
        noise_margin = (
            thresholds.noise
            * F.array_size(profile_counts)
            / F.greatest(
                F.least(_array_sum(doc_counts), _array_sum(profile_counts)), F.lit(1)
            )
        )
        results["kept"] &= F.coalesce(
            results[name] ** 2 <= max_distance**2 + noise_margin, F.lit(True)
        )
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in documents.drop(*results).columns
    ]
    results_df = metrics_df.select(
        "row",
        F.struct(*(value.alias(name) for name, value in results.items())).alias(
            "results"
        ),
    )
    return results_df.select(*passthrough_cols, "results.*")


def jensen_shannon_distance(left_counts: Column, right_counts: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two arrays of counts."""

    def divergence_term(p: Column, q: Column) -> Column:
        return (
            sum(
                F.when(prob > 0, prob * F.log2(2 * prob / (p + q))).otherwise(0.0)
                for prob in (p, q)
            )
            / 2
        )

    def normalize(counts: Column) -> Column:
        return _bind_once(
            _array_sum(counts),
            lambda total: F.transform(counts, lambda count: F.try_divide(count, total)),
        )

    return F.sqrt(
        F.abs(
            _array_sum(
                F.zip_with(
                    normalize(left_counts), normalize(right_counts), divergence_term
                )
            )
        )
    )


def _compute_text_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, r"\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )

    def build_metrics(normalized_text: Column, words: Column) -> Column:
        return F.struct(
            _array_length(words).alias("n_words"),
            _character_counts(text).alias("characters"),
            _bind_once(
                non_blank_lines,
                lambda lines: _array_length(lines)
                - _array_length(F.array_distinct(lines)),
            ).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            _common_word_counts(
                normalized_text, _array_length(words), F.col("common_words")
            ).alias("common"),
        )

    return _bind_once(
        _normalize_whitespace(text),
        lambda s: _bind_once(
            F.array_remove(F.split(s, " "), ""), lambda words: build_metrics(s, words)
        ),
    )


def _character_counts(text: Column) -> Column:
    """Return a struct of ``word_chars``, ``n_symbols`` and ``classes``.

    Spaces and lowercase or caseless letters are stripped in one pass, leaving few characters to classify.
    """

    def build_counts(length: Column, n_spaces: Column, stripped_text: Column) -> Column:
        def count_matches(char_class: str) -> Column:
            return F.regexp_count(stripped_text, F.lit(f"[{char_class}]")).cast(
                "bigint"
            )

        explicit_classes = (_CAPITALS, _DIGITS, _PUNCTUATION)
        n_whitespace = n_spaces + count_matches(_BREAKS)
        n_lowercase = length - n_spaces - F.length(stripped_text)
        n_other = count_matches(f"^{_BREAKS}{''.join(explicit_classes)}")
        class_counts = F.array(
            n_whitespace, n_lowercase, *map(count_matches, explicit_classes), n_other
        ).alias("classes")
        return F.struct(
            (length - n_whitespace).alias("word_chars"),
            count_matches(_SYMBOLS).alias("n_symbols"),
            class_counts,
        )

    inputs = F.struct(
        F.length(text),
        _count_occurrences(text, F.lit(" ")),
        F.regexp_replace(text, f"[{_PLAIN}]+", ""),
    )
    return _bind_once(
        inputs,
        lambda fields: build_counts(fields["col1"], fields["col2"], fields["col3"]),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Duplicates are found by sorting, in ``O(n log n)`` time.

    All n-grams are first sorted as integers that pack a hash and a position. Only those that share a hash are then
    sorted and compared by text, to rule out collisions.
    """
    offsets = range(_REPEAT_NGRAM_SIZE)

    def pack_hash_and_position(start: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(*(words[start + offset] for offset in offsets)), 32)
            + start
        )

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(" ", *(words[start + offset] for offset in offsets))
        return F.struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(
        items: Column, get_key: Callable, get_start: Callable
    ) -> Column:
        def get_starts_if_equal(item: Column, next_item: Column) -> Column:
            return F.when(
                get_key(item) == get_key(next_item),
                F.array(get_start(item), get_start(next_item)),
            )

        pairs = _bind_once(
            F.sort_array(items),
            lambda arr: F.zip_with(
                arr, F.slice(arr, 2, F.array_size(arr)), get_starts_if_equal
            ),
        )
        return F.array_distinct(F.flatten(F.array_compact(pairs)))

    last_start = F.array_size(words) - _REPEAT_NGRAM_SIZE
    packed_keys = F.transform(F.sequence(F.lit(0), last_start), pack_hash_and_position)
    candidate_starts = find_duplicate_starts(
        packed_keys,
        lambda n: F.shiftright(n, 32),
        lambda n: n.bitwiseAND(2**31 - 1).cast("int"),
    )
    duplicate_starts = find_duplicate_starts(
        F.transform(candidate_starts, build_ngram),
        lambda ngram: ngram["text"],
        lambda ngram: ngram["start"],
    )
    covered_positions = F.flatten(
        F.transform(
            duplicate_starts,
            lambda start: F.array(*(start + offset for offset in offsets)),
        )
    )
    return F.when(
        last_start > 0, _array_length(F.array_distinct(covered_positions))
    ).otherwise(0)


def _common_word_counts(
    normalized_text: Column, n_words: Column, common_words: Column
) -> Column:
    """Return the count of each common word, followed by the total for all other words.

    Spaces are doubled so that adjacent words do not share a delimiter and can be counted by substring search.
    """
    space = F.lit(" ")

    def count_words(padded_text: Column) -> Column:
        return F.transform(
            common_words,
            lambda word: _count_occurrences(padded_text, F.concat(space, word, space)),
        )

    common_counts = _bind_once(
        F.concat(space, F.replace(F.lower(normalized_text), space, F.lit("  ")), space),
        count_words,
    )
    return _bind_once(
        common_counts,
        lambda counts: F.array_append(
            counts, n_words - _array_sum(counts).cast("bigint")
        ),
    )


def _count_occurrences(text: Column, substring: Column) -> Column:
    return (
        (F.octet_length(text) - F.octet_length(F.replace(text, substring)))
        / F.octet_length(substring)
    ).cast("bigint")


def _normalize_whitespace(text: Column) -> Column:
    """Replace each whitespace character with a space, so that the text can be split without a regex."""
    return F.regexp_replace(text, f"[{_BREAKS}]", " ")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly or inside lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _array_length(values: Column) -> Column:
    return F.array_size(values).cast("bigint")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
