"""Tests for toxicity scoring and filtering. The toxic words defined here are synthetic."""

import os
import random

import numpy as np
import pytest

from lastleg.llm.ordinal import SparseRows, fit_ordinal
from lastleg.llm.toxicity import assess_toxicity, drop_toxic, train_severity_model
from tests.llm.corpus import (
    edge_case_texts,
    random_text,
    make_texts_df,
    with_conflicting_columns,
)

TOXIC_STEMS_BY_GRADE = {0: None, 1: "zurt", 2: "wyxx", 5: "vrusq"}


def make_text_with_toxicity_grade(seed, grade):
    rng = random.Random(seed)
    toxic_words = [
        TOXIC_STEMS_BY_GRADE[grade] + random_text(rng.random(), 1)
        for _ in range(3 * bool(grade))
    ]
    return " ".join([random_text(seed, rng.randint(50, 60)), *toxic_words])


@pytest.fixture(scope="module")
def model(spark):
    grades = [(i, [0, 0, 0, 0, 1, 1, 2, 5][i % 8]) for i in range(400)]
    documents = make_texts_df(
        spark,
        [(i, make_text_with_toxicity_grade(i, grade)) for i, grade in grades]
        + edge_case_texts(),
    )
    labels = spark.createDataFrame(
        [*grades, *grades[:9], (901, 5), (None, 5), (907, None)],
        "doc_id bigint, grade int",
    )
    return train_severity_model(
        with_conflicting_columns(documents), with_conflicting_columns(labels)
    )


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4)) * (rng.random((20_000, 4)) < 0.5)
    weights = np.array([3, -2, 0, 1])
    thresholds = np.array([-1, 0.5, 3])
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted_params = fit_ordinal(
        SparseRows(*features.nonzero(), features[features != 0]),
        4,
        grades,
        penalty=0.01,
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.12
    )


def test_predicts_grade_and_expected_severity_for_unseen_texts(spark, model):
    grades = list(TOXIC_STEMS_BY_GRADE) * 10
    documents = make_texts_df(
        spark,
        [
            (i, make_text_with_toxicity_grade(5000 + i, grade))
            for i, grade in enumerate(grades)
        ],
    )
    rows = assess_toxicity(documents, model).orderBy("doc_id").collect()
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    assert [(row.grade, row.rejected) for row in rows] == [
        (grade, grade > 0) for grade in grades
    ]
    assert [row.severity for row in rows] == pytest.approx(grades, abs=0.4)


def test_detects_toxicity_at_end_of_long_text_and_keeps_edge_case_rows(spark, model):
    documents = with_conflicting_columns(
        make_texts_df(
            spark, [*edge_case_texts(), (1, random_text(1, 20_000) + " VRUSQ!" * 60)]
        )
    )
    non_toxic = drop_toxic(documents, model)
    assert non_toxic.columns == documents.columns
    assert sorted(repr(row.doc_id) for row in non_toxic.collect()) == sorted(
        repr(row[0]) for row in edge_case_texts()
    )


def test_model_trained_on_uninformative_labels_rejects_no_documents(spark):
    documents = make_texts_df(spark, [(1, "some words"), (2, "other words"), (3, None)])
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id bigint, grade int")
    for training_labels in (labels, labels.filter("grade = 0"), labels.limit(0)):
        assert (
            drop_toxic(
                documents, train_severity_model(documents, training_labels)
            ).count()
            == 3
        )


def test_meets_recall_and_false_positive_rate_targets_on_held_out_data(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", "toxic AS grade", "toxic"
    )
    model = train_severity_model(
        documents, labels.filter("doc_id % 3 != 0"), max_examples=2000
    )
    rows = (
        assess_toxicity(
            documents.join(labels.filter("doc_id % 3 = 0"), "doc_id"), model
        )
        .drop("text")
        .collect()
    )
    assert np.mean([row.rejected for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.rejected for row in rows if not row.toxic]) <= 0.01
