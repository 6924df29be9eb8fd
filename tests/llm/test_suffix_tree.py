"""Test the suffix tree language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from rentroll.llm import queries, suffix_tree
from rentroll.llm.suffix_tree import fit_suffix_tree
from tests.llm import corpus
from tests.support.compare import assert_same_rows

END_TOKEN = " "


def tokenize_text(text):
    return [*corpus.split_words(corpus.lower_ascii(text)), END_TOKEN]


class ReferenceSuffixTree:
    def __init__(self, texts, depth=3):
        self.depth = depth
        self.following = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.following[history[start:]][token] += 1
        self.counts = self.following[()]
        self.size, self.state = self.counts.total(), cache(self.test)

    def steps(self, text):
        tokens = [END_TOKEN, *tokenize_text(text)]
        return [
            (tuple(tokens[max(i - self.depth, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def test(self, context):
        counts = self.following.get(context, Counter())
        parent_probs = {
            token: self.probability(context[1:], token)
            for token, count in counts.items()
            if count >= 3
        }
        context_count = counts.total()
        probs = {
            token: (counts[token] + 20 * p) / (context_count + 20)
            for token, p in parent_probs.items()
        }
        remaining_mass = 1 - sum(probs.values())
        backoff = remaining_mass / (1 - sum(parent_probs.values()))
        divergence = sum(
            p * math.log(p / parent_probs[token]) for token, p in probs.items()
        ) + remaining_mass * math.log(backoff)
        return (
            (probs, backoff)
            if probs and context_count * divergence > len(probs) * math.log(self.size)
            else ({}, 1)
        )

    def probability(self, context, token):
        if not context:
            return (self.counts[token] + 0.5) / (
                self.size + 0.5 * (len(self.counts) + 1)
            )
        probs, backoff = self.state(context)
        return probs.get(token) or backoff * self.probability(context[1:], token)

    def score(self, text):
        steps = self.steps(text)
        unigram_score = sum(
            math.log10(self.probability((), token)) for _, token in steps
        )
        n_in_vocab = sum(token in self.counts for _, token in steps)
        return (
            len(steps),
            n_in_vocab,
            unigram_score,
            sum(math.log10(self.probability(*step)) for step in steps),
        )


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_fold(
    spark, sample_dir
):
    rows = corpus.read_table_rows(sample_dir, "documents", "doc_id", "text")
    reference = ReferenceSuffixTree(
        [text for i, text in rows if corpus.assign_fold(i) != 1]
    )
    scores = {i: reference.score(text) for i, text in rows}
    expected = [
        (i, corpus.assign_fold(i) == 1, *metrics[:2], reference.size, *metrics[2:])
        for i, metrics in scores.items()
    ]
    assert_same_rows(queries.language_model_scores(spark, sample_dir), expected)
    assert (
        sum(
            score - unigram_score
            for _, held_out, *_, unigram_score, score in expected
            if held_out
        )
        > 0
    )


def test_only_informative_contexts_become_states(spark):
    # Synthetic phrases in which the third word depends on the first.
    rng = random.Random(0)
    texts = [" ".join(rng.choices(["a x b", "c x d"], k=40)) for _ in range(60)]
    tree = fit_suffix_tree(corpus.documents(spark, texts))
    reference = ReferenceSuffixTree(texts)
    assert [states_df.count() for states_df in tree.states[1:]] == [2, 0]
    for context in [("a", "x"), ("d", "c", "x"), (END_TOKEN,), ("never", "seen")]:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.counts, "unknown"]
        ) == pytest.approx(1)
    eval_texts = ["a x b", "a x d", "A new x b"]
    assert reference.score(eval_texts[0])[3] > reference.score(eval_texts[1])[3] + 1
    assert_same_rows(
        tree.score(corpus.documents(spark, eval_texts)),
        [(i, *reference.score(t)) for i, t in enumerate(eval_texts)],
    )


def test_learns_rare_phrase_among_millions_of_tokens(spark):
    # Synthetic filler makes the phrase's frequency less than one per million tokens.
    texts = ["a b " * 4_000] * 400 + ["seldom said"] * 3
    tree = fit_suffix_tree(corpus.documents(spark, texts), max_depth=1)
    reference = ReferenceSuffixTree(texts, depth=1)
    eval_texts = ["seldom said", "a b said"]
    assert "seldom" in reference.state((END_TOKEN,))[0]
    assert_same_rows(
        tree.score(corpus.documents(spark, eval_texts)),
        [(i, *reference.score(t)) for i, t in enumerate(eval_texts)],
    )


@pytest.mark.parametrize(("cache_rows", "filter_bytes"), [(0, 8), (40, 256)])
def test_scores_are_unchanged_when_cache_and_filter_overflow(
    spark, cache_rows, filter_bytes
):
    rng = random.Random(1)
    phrases = [
        f"{corpus.generate_text(seed, 1)} of the {corpus.generate_text(100 + seed, 2)}"
        for seed in range(40)
    ]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(80)] + [
        "",
        "",
        "",
        corpus.generate_text(999, 30),
    ]
    tree = fit_suffix_tree(
        corpus.documents(spark, texts[:-1]),
        cache_rows=cache_rows,
        filter_bytes=filter_bytes,
    )
    reference = ReferenceSuffixTree(texts[:-1])
    assert len(tree.cache.commonest) <= cache_rows < tree.weights.count()
    assert (
        tree.cache.weighted.slots.nbytes <= filter_bytes
        and not tree.states[-1].isEmpty()
    )
    assert_same_rows(
        tree.score(corpus.documents(spark, texts)),
        [(i, *reference.score(t)) for i, t in enumerate(texts)],
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (4, "Two words"),
        (None, "nameless"),
        (None, "echo echo"),
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.create_docs_df(spark, rows), "key", "row", "score"
    )
    reference = ReferenceSuffixTree([text for _, text in rows])
    assert_same_rows(
        fit_suffix_tree(docs_df).score(docs_df),
        [(i, *reference.score(text)) for i, text in rows],
    )


def test_handles_empty_input(spark):
    tree = fit_suffix_tree(corpus.documents(spark, []))
    assert tree.score(corpus.documents(spark, [])).collect() == []
    assert_same_rows(
        tree.score(corpus.documents(spark, ["all unknown"])), [(0, 3, 0, 0.0, 0.0)]
    )


def test_deduplicates_weight_lookups_within_chunk(spark, monkeypatch):
    # Synthetic texts with 120,000 words but only a few distinct n-grams.
    texts = ["a x b c x d " * 200] * 100
    docs_df = corpus.documents(spark, texts).coalesce(1)
    original_look_up = suffix_tree._look_up
    captured_dfs = []
    monkeypatch.setattr(
        suffix_tree,
        "_look_up",
        lambda *args: captured_dfs.append(args[0]) or original_look_up(*args),
    )
    scores_df = fit_suffix_tree(docs_df, max_depth=1, cache_rows=0).score(docs_df)
    expected = ReferenceSuffixTree(texts, depth=1).score(texts[0])
    assert_same_rows(scores_df, [(i, *expected) for i in range(len(texts))])
    assert (
        0
        < sum(chunk.lookups for chunk in captured_dfs[0].select("lookups").collect())
        < 20
    )
