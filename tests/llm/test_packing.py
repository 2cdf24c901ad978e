import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from peerlens.llm import queries
from peerlens.llm.corpus import get_tokenizer_path
from peerlens.llm.grouping_ga import Island
from peerlens.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from peerlens.llm.pieces import tokenize_into_pieces
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support.results import assert_same_rows, collect_sorted_values

PIECE_SCHEMA = "doc_id long, piece int, length long"

# Characters and strings where splitting a text into words could change its tokenization.
EDGE_CASE_FRAGMENTS = [
    *"aZéß.,!?'1   \n\t\xa0\x85\x1f   　漢🙂",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library_pieces():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.PACKING_TOKENIZER)))

    def split_into_pieces(rows):
        for doc_id, text in rows:
            ids = np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
            )
            for piece, stop in enumerate(reversed(range(len(ids), 0, -1024))):
                start = max(stop - 1024, 0)
                metadata = {
                    "doc_id": doc_id,
                    "piece": piece,
                    "start": start,
                    "length": stop - start,
                }
                yield metadata | {"ids": ids[start:stop].tobytes()}

    return split_into_pieces


def make_triplet_lengths(num_bins):
    """Return length triplets that exactly fill ``num_bins`` bins of 1000, an optimum best-fit decreasing misses."""
    rng = np.random.default_rng(5)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, 260, num_bins)
    return np.concatenate([first, second, 1000 - first - second])


def assert_contiguous_offsets(packed_pdf, capacity):
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        sorted_pdf["offset"] + sorted_pdf["length"] == end_offsets
    ).all() and end_offsets.max() <= capacity


def test_pieces_match_library_on_edge_case_and_random_texts(spark, library_pieces):
    rng = random.Random(6)
    extra_rows = [
        (doc_id, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=25)))
        for doc_id in range(100, 3100)
    ]
    extra_rows += [(-count, " a" * count) for count in (1022, 1023, 1024, 2047)]
    df = make_edge_case_documents(spark).unionByName(
        make_documents(spark, extra_rows), allowMissingColumns=True
    )
    assert_same_rows(
        queries.build_training_pieces(df), library_pieces(EDGE_CASE_ROWS + extra_rows)
    )


def test_rejects_tokenizer_that_drops_whitespace(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            make_documents(spark, []), get_tokenizer_path(queries.WORD_TOKENIZER), 8, 0
        )


def test_crossover_produces_valid_packings():
    island = Island(np.random.default_rng(7).integers(1, 100, 300), 100, [0])
    recipient, donor = island.founders(2)
    for _ in range(50):
        recipient, donor = donor, island.crossover(recipient, donor)
        loads = np.bincount(donor, island.lengths)
        assert len(donor) == 300 and 0 < loads.min() <= loads.max() <= 100


def test_island_ga_beats_best_fit_decreasing_and_is_independent_of_partitioning(spark):
    lengths = make_triplet_lengths(60)
    pieces_df = spark.createDataFrame(
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths.tolist())],
        PIECE_SCHEMA,
    )
    config = EvolutionConfig(pool_pieces=90, generations=40)
    groupings = []
    for num_partitions in (1, 5):
        packed_pdf = pack_pieces(
            pieces_df.repartition(num_partitions), 1000, config
        ).toPandas()
        assert_contiguous_offsets(packed_pdf, 1000)
        groupings.append(
            sorted(packed_pdf.groupby("sequence_id")["doc_id"].agg(sorted))
        )
    assert groupings[0] == groupings[1] and sorted(packed_pdf["doc_id"]) == list(
        range(180)
    )
    assert len(groupings[0]) <= Island(lengths, 1000, [0]).founders(1)[0].max()


def test_packs_and_assembles_edge_case_pieces(spark):
    rows = [
        (1, 0, 4, b"full"),
        (None, None, 3, b"bcd"),
        (2, 0, 1, b"a"),
        *[(3, 0, 2, b"xy")] * 2,
    ]
    pieces_df = spark.createDataFrame(rows, f"{PIECE_SCHEMA}, ids binary")
    packed_df = pack_pieces(
        pieces_df.withColumns(
            {name: lit("extra") for name in ("item", "offset", "row")}
        ),
        4,
    )
    assert collect_sorted_values(packed_df, "item", "row") == [("extra", "extra")] * 5
    sequences = collect_sorted_values(assemble_sequences(packed_df), "ids")
    assert (
        sorted(bytes(sorted(ids)) for ids in sequences) == [b"abcd", b"fllu", b"xxyy"]
        and b"xyxy" in sequences
    )


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 5), (2, 0, 0), (3, 0, None), (4, 0, 4)], PIECE_SCHEMA
            ),
            4,
        )


def test_full_corpus_packing_is_close_to_lower_bound(
    spark, given_dir, corpus, library_pieces
):
    packed_pdf = queries.sequence_packing(spark, given_dir).toPandas()
    expected = list(
        library_pieces(corpus.sql("SELECT doc_id, text FROM documents").fetchall())
    )
    for piece in expected:
        piece["ids_crc32"] = zlib.crc32(piece.pop("ids"))
    assert_same_rows(packed_pdf[list(expected[0])].to_dict("records"), expected)
    assert_contiguous_offsets(packed_pdf, 1024)
    assert (
        packed_pdf["sequence_id"].nunique() <= 1.02 * packed_pdf["length"].sum() / 1024
    )
