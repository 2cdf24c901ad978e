"""Pipeline tests on a synthetic corpus that contains a fake credential and synthetic toxic text."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from peerlens.llm.corpus import get_tokenizer_path
from peerlens.llm.queries import PACKING_TOKENIZER
from tests.llm.samples import make_documents, make_edge_case_documents, words

FAKE_TOKEN = hashlib.sha1(b"made up").hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    clean_texts = {doc_id: " ".join(words(rng, 80)) for doc_id in range(100, 180)}
    return clean_texts | {
        **{
            doc_id: " ".join([*words(rng, 80), "dolt", "oaf"])
            for doc_id in range(200, 240)
        },
        300: clean_texts[100],
        301: f"{clean_texts[101]} indeed",
        302: f'{" ".join(words(rng, 80))} token = "{FAKE_TOKEN}"',
    }


@pytest.fixture(scope="module")
def corpus_dir(spark, texts, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    df = make_documents(spark, [(*row, "xx") for row in texts.items()], "lang")
    df = make_edge_case_documents(spark).unionByName(df, allowMissingColumns=True)
    df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in texts if doc_id < 230]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, texts, corpus_dir
):
    pieces = corpus_pipeline.run(spark, corpus_dir).filter("piece = 0").collect()
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(PACKING_TOKENIZER)))
    decoded = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1])
        for row in pieces
    }
    assert len(decoded) == len(pieces)
    assert decoded.keys() == {None, *range(4, 10), 99, *range(100, 180), 302}
    assert all(decoded[doc_id] == texts[doc_id] for doc_id in range(100, 180))
    assert decoded[302] == texts[302].replace(FAKE_TOKEN, "[SECRET]")


def test_stages_preserve_schema_and_return_no_rows_for_empty_input(spark, corpus_dir):
    empty_df = make_edge_case_documents(spark).limit(0)
    *filtered_dfs, packed_df = [
        stage(spark, empty_df, corpus_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert (
        all(df.dtypes == empty_df.dtypes and df.isEmpty() for df in filtered_dfs)
        and packed_df.isEmpty()
    )
