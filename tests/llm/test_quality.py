"""Tests for the ordinal regression quality model. The low-quality texts are synthetic."""

import numpy as np
import pytest

from faunaflow.llm import quality, queries
from faunaflow.llm.corpus import sample_labelled_documents
from faunaflow.llm.fitting import SparseMatrix
from faunaflow.llm.quality import fit_ordinal_model, grade_documents, select_documents
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support import collect_sorted_rows

RATINGS_SCHEMA = "doc_id bigint, grade int"


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(8_000, 2))
    weights = [2, -1]
    thresholds = [-1.5, 0.2, 2]
    grades = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = SparseMatrix(
        len(values), *np.indices(values.shape).reshape(2, -1), values.ravel()
    )
    model = quality._fit_ordinal_regression(features, grades, top_grade=3)
    assert [*model.weights[:2], *model.thresholds] == pytest.approx(
        weights + thresholds, abs=0.12
    )


def test_predicts_grades_for_unseen_texts(spark, corpus):
    def generate_noisy_text(doc_id: int) -> str:
        words = enumerate(generate_text(doc_id, 60).split())
        return " ".join(
            word if i % 3 < doc_id % 4 else f"{word.upper()}##" for i, word in words
        )

    docs = corpus(*map(generate_noisy_text, range(400)))
    ratings = spark.createDataFrame([(id, id % 4) for id in range(320)], RATINGS_SCHEMA)
    model = fit_ordinal_model(docs, ratings, top_grade=3)
    assert (np.diff(model.thresholds) > 0).all()
    graded = grade_documents(docs.filter("doc_id >= 320"), model, min_grade=2).collect()
    assert np.mean([abs(row.expected_grade - row.doc_id % 4) for row in graded]) < 0.3
    assert all(row.selected == (row.doc_id % 4 >= 2) for row in graded)
    assert sample_labelled_documents(docs, ratings, "grade", limit=50).count() == 50


def test_separates_low_and_high_quality_on_held_out_data(spark, sample_root):
    data_dir = f"{sample_root}/sf0.01"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        queries.quality_grades(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    selection_rates_df = (
        held_out_df.selectExpr("quality", "int(selected)")
        .groupBy("quality")
        .avg("selected")
    )
    [(_, false_positive_rate), (_, recall)] = collect_sorted_rows(selection_rates_df)
    assert false_positive_rate <= 0.1 and recall >= 0.98


def test_grading_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    ratings = spark.createDataFrame(
        [(None, 1), (1, 0), (4, None), (5, 1), (5, 2), (6, 9)], RATINGS_SCHEMA
    )
    graded = grade_documents(
        odd_docs, fit_ordinal_model(odd_docs, ratings, 2)
    ).collect()
    assert len(graded) == len(EDGE_CASE_ROWS)
    assert all(
        (0 < row.expected_grade < 2) == bool((row.text or "").strip()) for row in graded
    )

    untrained_model = fit_ordinal_model(no_docs, ratings, 2)
    assert grade_documents(no_docs, untrained_model).collect() == []
    non_blank_df = odd_docs.filter(odd_docs.text.rlike(r"\S"))
    assert collect_sorted_rows(
        select_documents(odd_docs, untrained_model)
    ) == collect_sorted_rows(non_blank_df)
