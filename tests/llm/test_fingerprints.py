import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit, size

from peerlens.llm.bloom_lookup import NUM_SUBTABLES, build_tables, count_keys, peel
from peerlens.llm.fingerprints import (
    CELLS_PER_SUBTABLE,
    compare_snapshots,
    compare_texts,
    paragraph_digests,
    split_paragraphs,
)
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support.results import collect_sorted_values


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_small_table_decodes_small_diff_of_large_sets_and_reports_failure_on_large_diff():
    keys = np.random.default_rng(9).integers(-(2**63), 2**63, 5000).tolist()
    old = build_tables(pa.array([keys[2:], keys[:100]]), 8)
    new = build_tables(pa.array([[0, *keys[3:]], []]), 8)
    peeled, decode_failed = peel(old - new)
    assert count_keys(old).tolist() == [4998, 100] and decode_failed.tolist() == [
        False,
        True,
    ]
    assert set(zip(*peeled)) == {(0, keys[2], 1), (0, 0, -1)}


def test_diffs_are_exact_and_only_large_diffs_are_retried(spark):
    rng = random.Random(10)
    versions = [(range(3000), range(1, 3001)), (range(3000), range(2000, 5000))]
    versions += [
        [rng.sample(range(40), rng.randrange(40)) for _ in "ab"] for _ in range(200)
    ]
    df = make_documents(
        spark,
        [(doc_id, *map(make_paragraphs, pair)) for doc_id, pair in enumerate(versions)],
        "new",
    )
    digests = {
        "old_set": paragraph_digests("text"),
        "new_set": paragraph_digests("new"),
    }
    results = (
        compare_texts(df.withColumns(digests), "text", "new")
        .orderBy("doc_id")
        .collect()
    )
    for row, (old, new) in zip(results, versions):
        diff, union = row.new_difference, {*old, *new}
        assert diff.removed == sorted({*row.old_set} - {*row.new_set})
        assert diff.added == sorted({*row.new_set} - {*row.old_set})
        assert diff.likeness == (len({*old} & {*new}) / len(union) if union else 1)
    assert (
        results[0].new_difference.cells == NUM_SUBTABLES * CELLS_PER_SUBTABLE
        and results[1].new_difference.cells > 4000
    )


def test_fingerprint_ignores_paragraph_order_duplicates_and_surrounding_whitespace(
    spark,
):
    (row,) = compare_texts(
        make_documents(spark, [(1, "a b\nc", " c\r\n\na b \nc\n")], "new"),
        "text",
        "new",
    ).collect()
    assert (
        row.text_fingerprint == row.new_fingerprint and row.new_difference.likeness == 1
    )


def test_splits_long_lines_at_sentence_boundaries_unless_disabled(spark):
    text = " One. Two and three!) Four and five. Six \n一二三四五六七八九十。百\nx"
    split_lines, whole_lines = (
        make_documents(spark, [(1, text)])
        .select(split_paragraphs("text", 10), split_paragraphs("text", None))
        .first()
    )
    assert split_lines == [
        "One. Two and three!)",
        "Four and five.",
        "Six",
        "一二三四五六七八九十。",
        "百",
        "x",
    ]
    assert whole_lines == [line.strip() for line in text.split("\n")]


def test_single_line_text_stays_similar_after_small_edit(spark):
    text = " ".join(f"Sentence {number}{' goes on' * 10}." for number in range(19))
    versions_df = make_documents(
        spark, [(1, text, text.replace("Sentence 7", "Remark 7"))], "new"
    )
    assert collect_sorted_values(
        compare_texts(versions_df, "text", "new"), "new_difference.likeness"
    ) == [0.9]
    assert collect_sorted_values(
        compare_texts(versions_df, "text", "new", cut_after=None),
        "new_difference.likeness",
    ) == [0.0]


def test_handles_edge_case_rows(spark):
    result_df = compare_texts(
        make_edge_case_documents(spark).withColumn("new", lit(None).cast("string")),
        "text",
        "new",
    )
    assert (
        collect_sorted_values(result_df, "new_difference.likeness")
        == [0.0] * (len(EDGE_CASE_ROWS) - 3) + [1.0] * 3
    )
    assert compare_texts(make_documents(spark, [], "new"), "text", "new").isEmpty()


def test_snapshots_are_compared_by_id(spark):
    old_df = make_documents(
        spark, [(1, make_paragraphs([1, 2, 3])), (2, "gone"), (None, "a"), (None, "b")]
    )
    new_df = make_documents(
        spark, [*[(1, make_paragraphs([2, 3, 4]))] * 2, (3, "new"), (None, "b\na")]
    )
    result_df = compare_snapshots(old_df, new_df).select(
        "doc_id", size("removed"), size("added"), "likeness"
    )
    assert collect_sorted_values(result_df, *result_df.columns) == [
        (None, 0, 0, 1.0),
        (1, 1, 1, 0.5),
        (2, 1, 0, 0.0),
        (3, 0, 1, 0.0),
    ]
