"""Tests for the quality classifier's solver and its predictions on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallybox.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    filter_high_quality,
    with_quality_scores,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    random_words,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def make_document_text(doc_id):
    # Synthetic data: even IDs are low-quality documents that repeat "click here".
    words = random_words(doc_id, 30 + doc_id % 50, 300)
    return (
        " ".join(words)
        if doc_id % 2
        else " click here ".join(" ".join(words[n::3]) for n in range(3))
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [(n, make_document_text(n)) for n in range(200)] + [
        (None, "no id"),
        (1, make_document_text(1)),
        (201, None),
    ]
    labels = [(n, n % 2) for n in range(202)] + [(None, 1), (0, 1), (3, None), (5, 7)]
    return make_documents_df(spark, rows).withColumn(
        "label", F.lit("stale")
    ), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_solver_finds_max_margin_solution():
    examples = [np.array([0]), np.array([1]), np.array([0, 2])]
    weights, bias = dual_coordinate_descent(
        examples, np.array([1, -1, 1]), np.array([2.0, -3.0, 0.0]), 100, 0
    )
    assert [*weights, bias] == pytest.approx([1, 1, 0, 0], abs=0.05)


def test_filter_returns_high_quality_held_out_documents_unchanged(spark, model):
    docs_df = make_documents_df(
        spark, [(n, make_document_text(n)) for n in range(1000, 1100)]
    ).withColumn("score", F.lit("own"))
    assert sorted(filter_high_quality(docs_df, model).collect()) == sorted(
        docs_df.filter("doc_id % 2 = 1").collect()
    )


def test_score_is_independent_of_other_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 500_000), "same same", "same same"]
    scored_rows = with_quality_scores(
        make_documents_df(spark, [(None, text) for text in texts], 1), model
    ).collect()
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        assert row.score == model.scores(pa.array([row.text or ""]))[0]


def test_scoring_does_not_truncate_long_texts(model):
    long_text = random_text(0, 50_000)
    base_score, spam_score = model.scores(
        pa.array([long_text, f"{long_text} click here"])
    )
    assert spam_score < base_score


def test_fit_is_independent_of_partitioning_and_respects_sample_limits(training, model):
    docs_df, labels_df = training
    assert np.array_equal(
        fit_quality_model(docs_df.repartition(7), labels_df).weights, model.weights
    )
    for sample_limit in ({"max_examples": 20}, {"max_example_bytes": 5000}):
        sampled_model = fit_quality_model(docs_df, labels_df, **sample_limit)
        assert (
            0
            < np.count_nonzero(sampled_model.ratios)
            < np.count_nonzero(model.ratios) / 3
        )


def test_fit_handles_single_class_and_empty_training_data(spark, training):
    docs_df, labels_df = training
    texts = pa.array(["anything", ""])
    assert (
        fit_quality_model(docs_df, labels_df.filter("label = 0")).scores(texts) < 0.5
    ).all()
    untrained_model = fit_quality_model(make_documents_df(spark, []), labels_df)
    assert untrained_model.scores(texts).tolist() == [0.5, 0.5]
    assert (
        filter_high_quality(make_documents_df(spark, []), untrained_model).count() == 0
    )
