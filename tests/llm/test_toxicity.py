"""Test deobfuscation against exhaustive search and toxicity scoring on held-out documents. The insults are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from rentroll.llm import queries
from rentroll.llm.deobfuscation import build_lattice
from rentroll.llm.toxicity import fit_toxicity
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_sorted_rows

OBFUSCATED_TERMS = {
    "1d10t": "idiot",
    "ID!OT": "idiot",
    "$tup1d": "stupid",
    "stuuuuupid": "stupid",
    "s t u p i d": "stupid",
    "l.o.s.e.r": "loser",
    "1-0-5-3-r": "loser",
    "l0000s3rrr": "loser",
}
BENIGN_TEXTS = [
    "it costs 1500 in 2024",
    "stop!! now!",
    "the well-known loser",
    "日本語 and ελληνικά",
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    insults = ["idiot", "stupid", "loser"]
    texts = [
        f"{corpus.generate_text(i, 30)} {insults[i % 3] if i % 4 == 0 else 'well known'} {i}"
        for i in range(400)
    ]
    labels_df = labels(spark, [(i, int(i % 4 == 0)) for i in range(400)])
    return fit_toxicity(corpus.documents(spark, texts + BENIGN_TEXTS), labels_df)


def test_restores_obfuscated_terms_and_preserves_plain_text(model):
    texts = pa.array(
        [f"kami\t{obfuscated} denra" for obfuscated in OBFUSCATED_TERMS] + BENIGN_TEXTS
    )
    expected = [
        f"kami {word} denra" for word in OBFUSCATED_TERMS.values()
    ] + BENIGN_TEXTS
    assert model.deobfuscator.restore(texts).to_pylist() == expected


def test_restores_doubled_letters_and_split_words(spark, model):
    # Synthetic obfuscated spellings.
    spellings = {
        "stuupid": "stupid",
        "iiddiioott": "idiot",
        "stu pid": "stupid",
        "st up id": "stupid",
        "l0s er": "loser",
    }
    texts = [f"kami {obfuscated} denra, well known" for obfuscated in spellings]
    scored_df = model.apply(corpus.documents(spark, texts), with_text=True).filter(
        "score > 0.5"
    )
    expected = [
        (i, f"kami {word} denra, well known")
        for i, word in enumerate(spellings.values())
    ]
    assert_same_rows(scored_df.select("doc_id", "restored"), expected)


def test_preserves_legitimate_doubled_letters_and_spaces(spark, model):
    texts = [
        f"{corpus.generate_text(seed, 50)} well known idiot"
        for seed in range(2000, 2020)
    ] + ["", "stu", "pid"]
    scored_df = model.apply(corpus.documents(spark, texts), with_text=True)
    assert_same_rows(scored_df.select("doc_id", "restored"), list(enumerate(texts)))


@pytest.mark.parametrize("stretch", ["1d10t", "k4m1 1", "b.a.d3nnn", "$$0l"])
def test_viterbi_finds_minimum_cost_path(model, stretch):
    def compute_path_cost(path):
        context, total = 0, 0.0
        for output, channel_cost in path:
            context, model_cost = model.deobfuscator.step(context, output)
            total += channel_cost + model_cost
        return total

    best_path = min(product(*build_lattice(stretch + " ")), key=compute_path_cost)
    assert model.deobfuscator.decode(stretch) + " " == "".join(
        output for output, _ in best_path
    )


def test_character_model_probabilities_sum_to_one(model):
    assert np.exp(-model.deobfuscator.costs).reshape(-1, 32).sum(
        axis=1
    ) == pytest.approx(1, abs=1e-4)


def test_score_is_invariant_to_obfuscation_and_padding(spark, model):
    texts = [
        f"{corpus.generate_text(1000 + n, 10 ** (n % 5))} {obfuscated}"
        for n, obfuscated in enumerate(OBFUSCATED_TERMS)
    ]
    obfuscated_df, plain_df = (
        model.apply(corpus.documents(spark, batch))
        for batch in (texts, list(OBFUSCATED_TERMS.values()))
    )
    assert_same_rows(
        obfuscated_df.filter("score > 0.5").select("doc_id", "score"),
        collect_sorted_rows(plain_df, "doc_id", "score"),
    )


def test_query_is_accurate_on_held_out_fold(spark, large_dir):
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, large_dir).collect()
    }
    assert sorted(scored) == sorted(
        i for (i,) in corpus.read_table_rows(large_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (corpus.assign_fold(i) == 0) and 0 <= row.score <= 1
        for i, row in scored.items()
    )
    ground_truth = corpus.read_table_rows(
        large_dir, "labels", "doc_id", "toxic", "quality"
    )
    ground_truth = [row for row in ground_truth if scored[row[0]].held_out]
    # Some low-quality documents are labelled toxic but no longer contain an insult, so perfect recall is not achievable.
    assert (
        np.mean([scored[i].predicted for i, toxic, _ in ground_truth if toxic]) >= 0.9
    )
    assert (
        np.mean(
            [
                scored[i].predicted
                for i, toxic, is_prose in ground_truth
                if toxic and is_prose
            ]
        )
        >= 0.95
    )
    assert (
        np.mean([scored[i].predicted for i, toxic, _ in ground_truth if not toxic])
        <= 0.01
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "nameless"),
        (20, "1d10t"),
        (20, "1d10t"),
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.create_docs_df(spark, rows), "score", "row", "label"
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text", "score"),
        [(*row, "extra") for row in rows[:-2]],
    )
    edge_case_model = fit_toxicity(
        docs_df,
        labels(spark, [(0, 1), (1, 0), (3, None), (None, 1), (20, 1), (20, 0), (7, 0)]),
    )
    scored_df = edge_case_model.apply(docs_df, with_text=True)
    assert scored_df.filter(
        "score BETWEEN 0 AND 1 AND restored IS NOT NULL"
    ).count() == len(rows)


def test_flags_no_documents_without_training_data(spark):
    untrained_model = fit_toxicity(corpus.documents(spark, []), labels(spark, []))
    assert untrained_model.apply(corpus.documents(spark, [])).collect() == []
    assert (
        untrained_model.drop_toxic(corpus.documents(spark, ["1d10t", None])).count()
        == 2
    )
