import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from peerlens.llm import queries
from peerlens.llm.corpus import get_tokenizer_path
from peerlens.llm.token_counts import count_tokens, aggregate_token_counts
from peerlens.llm.unigram import UnigramVocabulary, read_piece_scores
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support.results import assert_same_rows, collect_sorted_values


@pytest.fixture(scope="module")
def piece_scores():
    return read_piece_scores(get_tokenizer_path(queries.COUNTING_VOCABULARY))


@pytest.fixture(scope="module")
def library_count(piece_scores):
    """Return a function that counts the tokens in a whole text using the tokenizers library's unigram model."""
    pieces = [
        *[(f"<0x{byte:02X}>", -99.0) for byte in range(256)],
        ("<?>", -99.0),
        *piece_scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 256, True))
    return lambda text: len(tokenizer.encode(f" {text}")) if text else 0


def brute_force_best_segmentation(word, scores):
    if not word:
        return 0, 0
    prefixes = [
        (piece, -score) for piece, score in scores.items() if word.startswith(piece)
    ]
    prefixes.append((word[0], 10 - min(scores.values())))
    candidates = [
        (cost, brute_force_best_segmentation(word[len(prefix) :], scores))
        for prefix, cost in prefixes
    ]
    return min(
        (cost + suffix_cost, num_tokens + 1)
        for cost, (suffix_cost, num_tokens) in candidates
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.lists(st.text("abc", min_size=1, max_size=7)),
)
def test_segmentation_with_shared_prefixes_prefers_best_score_then_fewest_tokens(
    scores, words
):
    counts = UnigramVocabulary.of(scores).count_tokens(pa.array(words, pa.binary()))
    assert counts.tolist() == [
        brute_force_best_segmentation(word, scores)[1] for word in words
    ]


def test_converts_ranks_to_log_probabilities(piece_scores):
    assert sum(map(math.exp, piece_scores.values())) == pytest.approx(1)
    assert piece_scores[" the"] > piece_scores[" theory"]


def test_handles_edge_case_rows(spark, piece_scores, library_count):
    vocabulary = UnigramVocabulary.of(piece_scores)
    counts_df = count_tokens(make_edge_case_documents(spark), vocabulary)
    expected = [
        {"doc_id": doc_id, "n_tokens": library_count(text)}
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)
    assert count_tokens(make_documents(spark, []), vocabulary).isEmpty()


def test_aggregation_includes_null_group_keys(spark):
    df = make_documents(
        spark, [(1, "a a", None), (2, "a", None), (3, None, "web")], "source"
    )
    totals_df = aggregate_token_counts(
        count_tokens(df, UnigramVocabulary.of({" a": -1})), "source"
    )
    assert collect_sorted_values(totals_df, "source", "n_documents", "n_tokens") == [
        (None, 2, 3),
        ("web", 1, 0),
    ]


def test_full_corpus_token_counts_match_library(
    spark, given_dir, corpus, library_count
):
    expected = [
        (doc_id, library_count(text))
        for doc_id, text, *_ in corpus.sql("FROM documents").fetchall()
    ]
    assert collect_sorted_values(
        queries.token_counts(spark, given_dir), "doc_id", "n_tokens"
    ) == sorted(expected)
