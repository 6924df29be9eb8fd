"""Tests for the ordinal quality classifier, evaluated on held-out documents."""

import random

import numpy as np
import pytest

from rentroll.llm import queries
from rentroll.llm.fitting import sample_labelled_documents, minimize
from rentroll.llm.grading import fit_grader
from tests.llm import corpus
from tests.support.compare import collect_sorted_rows


def create_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, grade int").coalesce(2)


def test_query_is_accurate_on_held_out_fold(spark, sample_dir):
    graded = {
        row.doc_id: row for row in queries.quality_grades(spark, sample_dir).collect()
    }
    assert sorted(graded) == sorted(
        i for (i,) in corpus.read_table_rows(sample_dir, "documents", "doc_id")
    )
    labels = corpus.read_table_rows(sample_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                graded[i].kept == quality
                for i, quality in labels
                if corpus.assign_fold(i) == 0
            ]
        )
        >= 0.97
    )


def test_learns_four_ordinal_grades(spark):
    # Synthetic reviews: higher grades have a higher proportion of positive words.
    rng = random.Random(0)
    positive_rates = {1: 0.05, 2: 0.35, 4: 0.65, 5: 0.95}
    grades = np.array(rng.choices(list(positive_rates), k=600))
    texts = [
        " ".join(
            rng.choices(
                ["fine", "dull"],
                [positive_rates[grade], 1 - positive_rates[grade]],
                k=100,
            )
        )
        for grade in grades
    ]
    docs_df = corpus.documents(spark, texts)
    grader = fit_grader(
        docs_df, create_ratings_df(spark, list(enumerate(grades.tolist()))[:400])
    )
    assert grader.grades.tolist() == list(positive_rates)
    assert (np.diff(grader.thresholds) > 0).all()
    predictions = (
        grader.apply(docs_df, min_grade=3)
        .where("doc_id >= 400")
        .toPandas()
        .sort_values("doc_id")
    )
    assert np.abs(predictions.expected_grade - grades[400:]).mean() < 0.25
    assert (predictions.kept == (grades[400:] >= 3)).mean() >= 0.98


def test_handles_edge_case_rows(spark):
    rows = [*enumerate(corpus.EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    docs_df = corpus.with_clashing_columns(
        corpus.create_docs_df(spark, rows), "label", "grade", "kept"
    )
    grader = fit_grader(
        docs_df,
        create_ratings_df(
            spark, [(0, 0), (3, 2), (3, 1), (4, None), (None, 7), (7, 0), (99, 9)]
        ),
    )
    assert grader.grades.tolist() == [0, 2]
    graded = grader.apply(docs_df, min_grade=2).collect()
    assert [(row.doc_id, row.text, row.label) for row in graded] == [
        (*row, "extra") for row in rows
    ]
    assert all(
        row.expected_grade == pytest.approx(2 * row.tail_probability) for row in graded
    )
    assert len({row.tail_probability for row in graded[:3]}) == 1
    assert all(row.kept for row in graded if row.text == "one")


@pytest.mark.parametrize(
    ("rated", "expected"), [([], (0.0, False)), ([(0, 3)], (3.0, True))]
)
def test_handles_fewer_than_two_grades_and_empty_input(spark, rated, expected):
    docs_df = corpus.documents(spark, ["a text"])
    grader = fit_grader(docs_df, create_ratings_df(spark, rated))
    assert collect_sorted_rows(grader.apply(docs_df, 1), "expected_grade", "kept") == [
        expected
    ]
    assert grader.apply(corpus.documents(spark, []), 1).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = corpus.documents(spark, ["text"] * 50)
    ratings_df = create_ratings_df(spark, [(i, 1) for i in range(500)])
    input_dfs = docs_df, docs_df.repartition(5)
    first, second = (
        collect_sorted_rows(sample_labelled_documents(df, ratings_df, "grade", 20))
        for df in input_dfs
    )
    assert len(first) == 20
    assert first == second


def test_minimize_converges_on_ill_conditioned_problem():
    scales = np.logspace(0, 3, 10)
    target = np.arange(10.0)
    solution = minimize(
        lambda x: (scales @ (x - target) ** 2, 2 * scales * (x - target)),
        np.zeros(10),
        500,
    )
    assert solution == pytest.approx(target, abs=1e-2)
