import math
import random
import zlib

import pytest
from pyspark.sql.functions import array, col, lit

from peerlens.llm import queries
from peerlens.llm.sharding import assign_shards, write_shards
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support.results import assert_same_rows, collect_sorted_values


def compute_sizes_and_checksums(rows):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return [
        {"doc_id": doc_id, "size": len(data) + 8, "text_crc32": zlib.crc32(data)}
        for doc_id, data in encoded
    ]


def assert_contiguous_slots(assignments_pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments_pdf.groupby("shard")["slot"]
    )


def reference_kd_tree_leaves(points, num_leaves):
    """Return the ids in each leaf of a k-d tree over (id, size, x, y) points, built by sorting at every node."""
    if num_leaves == 1:
        return [sorted(point[0] for point in points)]
    axis = max(
        (2, 3),
        key=lambda axis: max(point[axis] for point in points)
        - min(point[axis] for point in points),
    )
    points, num_left_leaves = sorted(points, key=lambda point: point[axis]), math.ceil(
        num_leaves / 2
    )
    target_size = sum(point[1] for point in points) * num_left_leaves / num_leaves
    split_index = min(
        range(len(points)),
        key=lambda count: abs(
            sum(point[1] for point in points[:count]) - target_size - 1e-6
        ),
    )
    return reference_kd_tree_leaves(
        points[:split_index], num_left_leaves
    ) + reference_kd_tree_leaves(points[split_index:], num_leaves - num_left_leaves)


def test_written_shards_match_exact_weighted_median_splits(spark, tmp_path):
    rng = random.Random(8)
    coordinates = [(0.0, 0.0), (1.0, 1.0 - 1e-4), (1.0 - 1e-4, 1.0)]
    coordinates += [(rng.random(), rng.random()) for _ in range(200)]
    rows = [
        (doc_id, f"{doc_id} " * rng.randint(1, 60), x, y)
        for doc_id, (x, y) in enumerate(coordinates)
    ]
    points = [(doc_id, len(text) + 8, x, y) for doc_id, text, x, y in rows]
    df = spark.createDataFrame(rows, "doc_id long, text string, x double, y double")
    assignments_df = assign_shards(
        df, ["x", "y"], target_bytes=sum(point[1] for point in points) // 5 + 1
    )
    write_shards(df, assignments_df, f"{tmp_path}/shards")

    written_pdf = spark.read.parquet(f"{tmp_path}/shards").toPandas()
    assert all(
        list(slots) == list(range(len(slots)))
        for _, slots in written_pdf.groupby("shard")["slot"]
    )
    # Both dimensions span their full range at the root, so the first split may use either axis.
    transposed = [(doc_id, size, y, x) for doc_id, size, x, y in points]
    leaves = list(written_pdf.groupby("shard")["doc_id"].agg(sorted))
    assert leaves in (
        reference_kd_tree_leaves(points, 5),
        reference_kd_tree_leaves(transposed, 5),
    )


def test_splits_large_duplicate_groups_and_colocates_small_ones(spark):
    rows = [
        (doc_id, "the same" if doc_id < 600 else f"pair {doc_id // 2}")
        for doc_id in range(900)
    ]
    df = make_documents(spark, rows).withColumn("source", lit("one source"))
    assignments_pdf = assign_shards(df, ["source"], shards=4).toPandas()
    assert_contiguous_slots(assignments_pdf)
    assert assignments_pdf.groupby("shard")["size"].sum().tolist() == pytest.approx(
        [900 * 16 / 4] * 4, abs=32
    )
    assert (
        assignments_pdf[assignments_pdf["doc_id"] >= 600]
        .groupby("text_crc32")["shard"]
        .nunique()
        .max()
        == 1
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_splits_large_group_of_identical_rows_independently_of_partitioning(
    spark, doc_id
):
    rows = [(doc_id, "the same")] * 9000 + [(i, f"text{i}") for i in range(1000, 2000)]
    df = make_documents(spark, rows).withColumn("source", lit("one source"))
    assignments_df = assign_shards(df, ["source"], shards=2)
    assignments_pdf = assignments_df.toPandas()
    assert_contiguous_slots(assignments_pdf)
    assert assignments_pdf.groupby("shard").size().tolist() == [5000, 5000]
    assert assignments_df.exceptAll(
        assign_shards(df.repartition(5), ["source"], shards=2)
    ).isEmpty()


def test_handles_edge_case_rows(spark):
    edge_case_value = array(*map(lit, [None, math.nan, math.inf, -1.7e308, 1.7e308]))[
        col("doc_id").cast("int") % 5
    ]
    assignments_df = assign_shards(
        make_edge_case_documents(spark).withColumn("figure", edge_case_value),
        ["figure", "n_chars", "size"],
        shards=3,
    )
    assert_same_rows(
        assignments_df.select("doc_id", "size", "text_crc32"),
        compute_sizes_and_checksums(EDGE_CASE_ROWS),
    )
    assert_contiguous_slots(assignments_df.toPandas())


def test_handles_empty_input_and_requires_target_bytes_or_shards(spark):
    assert assign_shards(
        make_documents(spark, [], "lang"), ["lang"], shards=2
    ).isEmpty()
    with pytest.raises(ValueError, match="either target_bytes or shards"):
        assign_shards(make_documents(spark, [], "lang"), ["lang"])


def test_full_corpus_shards_are_balanced(spark, given_dir, corpus):
    assignments_df = queries.kd_tree_shards(spark, given_dir)
    expected = compute_sizes_and_checksums(
        corpus.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert_same_rows(assignments_df.select("doc_id", "size", "text_crc32"), expected)
    assert set(collect_sorted_values(assignments_df, "law", "grown_shard")) == {
        ("bytes", None)
    }
    assignments_pdf = assignments_df.toPandas()
    assert_contiguous_slots(assignments_pdf)
    sizes = assignments_pdf.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(24))
        and (sizes - sizes.mean()).abs().max() <= assignments_pdf["size"].max()
    )
