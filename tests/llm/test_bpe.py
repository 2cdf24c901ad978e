import hashlib
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from peerlens.llm import queries
from peerlens.llm.bpe import WordBpe
from peerlens.llm.corpus import get_tokenizer_path
from peerlens.llm.word_table import WordTokenCache
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support.results import assert_same_rows, collect_sorted_values

# Characters and strings that are edge cases for splitting, normalisation and lower-casing.
EDGE_CASE_FRAGMENTS = [
    *"aZé×ßİſ.,;:!?'1 \n\xa0\x85\x1f̸́Σ<|漢",
    "'s",
    "'LL",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path(queries.WORD_TOKENIZER)))


@pytest.fixture(scope="module")
def tokenizer():
    return WordBpe(get_tokenizer_path(queries.WORD_TOKENIZER))


def round_trip(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return {"ids": ids, "decoded": library.decode(ids, skip_special_tokens=False)}


def test_round_trip_in_small_blocks_matches_library_on_edge_case_and_random_texts(
    spark, tokenizer, library
):
    rng = random.Random(4)
    random_rows = [
        (doc_id, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=25)))
        for doc_id in range(100, 1100)
    ]
    df = make_edge_case_documents(spark).unionByName(
        make_documents(spark, random_rows), allowMissingColumns=True
    )
    encoded_df = tokenizer.encode(df, block_words=300).selectExpr(
        "*", "ids AS row", "'stale' AS text"
    )
    result_df = tokenizer.decode(encoded_df).toDF("doc_id", "ids", "decoded")
    assert_same_rows(
        result_df,
        [
            {"doc_id": doc_id, **round_trip(library, text)}
            for doc_id, text in EDGE_CASE_ROWS + random_rows
        ],
    )


def test_encode_handles_many_blocks_per_partition(spark, tokenizer, library):
    df = spark.range(1400, numPartitions=2).selectExpr(
        "id AS doc_id", "concat('word ', id) AS text"
    )
    expected = [
        {"doc_id": doc_id, "ids": round_trip(library, f"word {doc_id}")["ids"]}
        for doc_id in range(1400)
    ]
    assert_same_rows(tokenizer.encode(df, block_words=1), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_handles_empty_input_and_blank_texts(spark, tokenizer, rows):
    encoded_df = tokenizer.encode(make_documents(spark, rows)).selectExpr(
        "*", "size(ids) AS tokens"
    )
    assert collect_sorted_values(tokenizer.decode(encoded_df), "tokens", "text") == [
        (0, "")
    ] * len(rows)


def test_round_trip_plan_has_three_shuffles_and_one_broadcast_join(
    spark, tokenizer, capsys
):
    tokenizer.decode(
        tokenizer.encode(make_documents(spark, [(1, "some words")]))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("- Exchange") == 3 and plan.count("BroadcastHashJoin") == 1


def test_decode_skips_null_and_unknown_token_ids(spark, tokenizer, library):
    df = spark.createDataFrame(
        [(1, [320, None, 10**6, 49407]), (None, None)], "doc_id long, ids array<int>"
    )
    decoded = collect_sorted_values(tokenizer.decode(df), "text")
    assert decoded == [
        "",
        library.decode([320, 10**6, 49407], skip_special_tokens=False),
    ]


def test_word_cache_eviction_does_not_change_results(library):
    cache = WordTokenCache(library.to_str(), max_bytes=60)
    for batch in (["one", "two", "one"], ["two", "\xa0", "threefold"], [], ["one"]):
        assert cache.ids(pa.array(batch, pa.string())).to_pylist() == [
            library.encode(word).ids for word in batch
        ]


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="word-end"):
        WordBpe(get_tokenizer_path(queries.PACKING_TOKENIZER))


def test_full_corpus_digests_match_library(spark, given_dir, corpus, library):
    expected = []
    for doc_id, text in corpus.sql(
        "SELECT doc_id, text FROM documents ORDER BY 1"
    ).fetchall():
        ids, decoded = round_trip(library, text).values()
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        ]
        expected.append((doc_id, len(ids), *digests))
    result_df = queries.bpe_round_trip(spark, given_dir)
    assert (
        collect_sorted_values(
            result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
        )
        == expected
    )
