"""Toxicity classifier tests. All toxic phrases are synthetic test data."""

import random

import numpy as np
import pytest

from peerlens.llm import queries
from peerlens.llm.ftrl import Example, Ftrl
from peerlens.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    words,
)
from tests.support.results import collect_sorted_values

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def training(spark):
    """Return documents and labels. Both classes contain the same two words, exactly one word apart in toxic texts."""
    rng, rows = random.Random(1), []
    for doc_id in range(240):
        before, gap, after = (
            " ".join(words(rng, count)) for count in (15, 3 if doc_id % 4 else 1, 15)
        )
        rows.append((doc_id, f"{before} you {gap} fool {after}"))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    return make_documents(spark, rows), spark.createDataFrame(
        [*labels, (1, None), (None, 1), labels[0]], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(*training)


def test_l1_penalty_zeroes_uninformative_features():
    examples = [
        Example(np.array([i % 2, 2 + i]), np.ones(2), i % 2) for i in range(100)
    ]
    weights, _ = Ftrl().fit(examples, 200)
    assert weights[0] < 0 < weights[1] and not weights[2:].any()
    assert Ftrl(l1=0).fit(examples, 200)[0][2:102].all()


def test_learns_skip_gram_with_sparse_weights(spark, model):
    rows = enumerate(
        [
            "Well, YOU utter fool!",
            "you are not a fool",
            "it ends with you",
            "silly fool",
        ]
    )
    assert collect_sorted_values(
        score_toxicity(make_documents(spark, rows).coalesce(1), model).where(
            "predicted = 1"
        ),
        "doc_id",
    ) == [0]
    assert len(model.features) < 20


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = "harmless " * 50_000
    scored_df = score_toxicity(
        make_documents(
            spark, enumerate([clean_text, clean_text + "you old fool " * 500])
        ),
        model,
    )
    assert collect_sorted_values(scored_df, "doc_id", "predicted") == [(0, 0), (1, 1)]


def test_training_on_bounded_sample_is_independent_of_partitioning(training):
    documents_df, labels_df = training
    sample_limits = {"max_documents_per_class": 40, "max_text_bytes": 8000}
    first_model, second_model = (
        fit_toxicity_model(
            documents_df.repartition(num_partitions), labels_df, **sample_limits
        )
        for num_partitions in (1, 3)
    )
    assert first_model.weights.max() > 2 and np.array_equal(
        first_model.weights, second_model.weights
    )


def test_handles_edge_case_rows(spark, model):
    scores = collect_sorted_values(
        score_toxicity(make_edge_case_documents(spark), model), "score"
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and 0 < scores[0] <= scores[-1] < 0.3
    filtered_df = drop_toxic(make_edge_case_documents(spark), model)
    assert filtered_df.columns == make_edge_case_documents(
        spark
    ).columns and collect_sorted_values(filtered_df, "score") == ["extra"] * len(
        EDGE_CASE_ROWS
    )


def test_untrained_model_predicts_non_toxic(spark):
    untrained_model = fit_toxicity_model(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert set(
        collect_sorted_values(
            score_toxicity(make_edge_case_documents(spark), untrained_model),
            "predicted",
        )
    ) == {0}
    assert score_toxicity(make_documents(spark, []), untrained_model).isEmpty()


def test_predicts_held_out_labels(spark, given_dir, corpus):
    scored_pdf = queries.toxicity(spark, given_dir).toPandas()
    assert [(len(scored_pdf),)] == corpus.sql(
        "SELECT count(*) FROM documents"
    ).fetchall()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(corpus.sql("FROM labels").df())
    toxic_pdf, clean_pdf = (
        held_out_pdf[held_out_pdf.toxic == label] for label in (1, 0)
    )
    assert (
        np.mean(toxic_pdf.score.to_numpy()[:, None] > clean_pdf.score.to_numpy()) > 0.95
    )
    assert toxic_pdf.predicted.mean() > 0.6 and clean_pdf.predicted.mean() < 0.02
