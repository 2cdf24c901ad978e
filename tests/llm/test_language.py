import random
import zlib

import numpy as np
import pytest

from peerlens.llm import queries
from peerlens.llm.byte_network import ByteNetwork
from peerlens.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_languages,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    words,
)
from tests.support.results import collect_sorted_values

# Two synthetic languages that share an alphabet, so only letter order distinguishes them.
SYLLABLES = {"open": ("ka", "mo", "ti"), "shut": ("ak", "om", "it")}


def generate_text(language, num_words, seed=0):
    return " ".join(words(random.Random(seed), num_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (doc_id, generate_text(language, 40, doc_id), language)
        for doc_id, language in enumerate([*SYLLABLES] * 20)
    ]
    return make_documents(
        spark,
        [*rows, (50, None, "open"), (51, "kamo", None), (52, "42", "digits")],
        "lang",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.3, shape) for shape in [(256, 2), (6, 5), 5, (5, 3), 3])
    )
    windows = rng.integers(97, 123, (4, 12)).astype(np.uint8)
    classes = np.array([0, 1, 2, 1])
    for param_name, gradient in zip(
        network._fields, network.gradients(windows, classes)
    ):
        step = 1e-3 * np.sign(gradient)
        perturbed_networks = [
            network._replace(**{param_name: getattr(network, param_name) + sign * step})
            for sign in (1, -1)
        ]
        loss_plus, loss_minus = (
            -np.log(perturbed.probabilities(windows)[range(4), classes]).mean()
            for perturbed in perturbed_networks
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02
        )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rows = [
        (1, f"{generate_text('open', 3000)} {generate_text('shut', 9000)}"),
        (2, generate_text("open", 5).upper()),
    ]
    mixed, short = (
        identify_languages(make_documents(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (mixed.lang_pred, short.lang_pred) == ("shut", "open")
    assert mixed.score == pytest.approx(0.75, abs=0.05)
    assert collect_sorted_values(
        filter_languages(make_documents(spark, rows), model, min_score=0.85), "doc_id"
    ) == [2]
    assert collect_sorted_values(
        filter_languages(make_documents(spark, rows), model, languages=["shut"]),
        "doc_id",
    ) == [1]


def test_model_is_independent_of_partitioning(labelled, model):
    refitted_model = fit_language_model(labelled.repartition(3), steps=60)
    assert refitted_model.languages == ("open", "shut") and all(
        map(np.array_equal, refitted_model.network, model.network)
    )


def test_handles_edge_case_rows(spark, model):
    predictions = identify_languages(make_edge_case_documents(spark), model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(doc_id, 0) for doc_id in range(4)}
    filtered_df = filter_languages(make_edge_case_documents(spark), model)
    assert filtered_df.columns == make_edge_case_documents(
        spark
    ).columns and collect_sorted_values(filtered_df, "score") == ["extra"] * (
        len(EDGE_CASE_ROWS) - 4
    )


def test_empty_input_returns_untrained_model_and_no_rows(spark, model):
    empty_df = make_documents(spark, [], "lang")
    assert (
        fit_language_model(empty_df) == LanguageModel()
        and identify_languages(empty_df, model).isEmpty()
    )
    assert set(
        collect_sorted_values(
            identify_languages(make_edge_case_documents(spark), LanguageModel()),
            "lang_pred",
        )
    ) == {"und"}


def test_predicts_language_of_held_out_documents(spark, given_dir, corpus):
    true_labels = dict(corpus.sql("SELECT doc_id, lang FROM documents").fetchall())
    predictions = queries.language_id(spark, given_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
