import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from peerlens.llm import queries, queries_sql
from peerlens.llm.cover_tree import MARGIN, build_tree, find_linked_nodes
from peerlens.llm.embedding_duplicates import find_near_duplicate_vectors
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    disable_partition_coalescing,
    reference_connected_components,
)
from tests.support.results import assert_same_rows, collect_sorted_values

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree, order = build_tree(unit(np.random.default_rng(0).normal(size=(300, 3))))
    assert sorted(order) == list(range(300))
    for node_id in np.flatnonzero(tree.nodes["children"]):
        node = tree.nodes[node_id]
        children = tree.nodes[tree.below(np.array([node_id]))]
        scale = 2.0 ** (math.ceil(math.log2(node["radius"])) - 1)
        centres = tree.points[children["start"]]
        assert [*children["start"], node["stop"]] == [node["start"], *children["stop"]]
        assert children["radius"].max() <= scale + MARGIN
        assert (
            np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(centres), 1)
            ].min()
            > scale
        )


@pytest.mark.parametrize("dimensions", [2, 4, 16])
def test_traversal_yields_each_similar_pair_once_and_links_whole_subtrees(dimensions):
    rng = np.random.default_rng(dimensions)
    point_sets = [
        np.vstack(
            [rng.normal(size=(150, dimensions)), rng.normal(9, 0.1, (50, dimensions))]
        )
        for _ in "ab"
    ]
    left, right = (build_tree(unit(points))[0] for points in point_sets)
    left_ids, right_ids = map(
        np.concatenate, zip(*find_linked_nodes(left, right, 0.93))
    )
    pair_counts = np.zeros((200, 200), int)
    for left_node, right_node in zip(left.nodes[left_ids], right.nodes[right_ids]):
        pair_counts[
            left_node["start"] : left_node["stop"],
            right_node["start"] : right_node["stop"],
        ] += 1
    assert np.array_equal(pair_counts, left.points @ right.points.T >= 0.93)
    assert len(left_ids) <= pair_counts.sum() - 50 * 49


def test_traversal_of_wide_levels_with_leaves_and_clusters_matches_brute_force():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(1500, 64))
    point_sets = [
        centres[rng.integers(1500, size=900)] + rng.normal(0, 0.27, (900, 64))
        for _ in "ab"
    ]
    left, right = (build_tree(unit(points))[0] for points in point_sets)
    for other in (left, right):
        left_ids, other_ids = map(
            np.concatenate, zip(*find_linked_nodes(left, other, 0.93))
        )
        pair_counts = np.zeros((900, 900), int)
        for left_node, other_node in zip(left.nodes[left_ids], other.nodes[other_ids]):
            pair_counts[
                left_node["start"] : left_node["stop"],
                other_node["start"] : other_node["stop"],
            ] += 1
        assert pair_counts.sum() > 100 and np.array_equal(
            pair_counts, left.points @ other.points.T >= 0.93
        )


def test_large_duplicate_clusters_in_small_cells_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [rng.normal(size=(300, 5)), rng.normal(1, 0.2, (200, 5)), np.ones((250, 5))]
    )
    ids = (rng.permutation(750) - 300).tolist()
    labels = rng.choice(2, 750, p=[0.8, 0.2])
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    roots = reference_connected_components(
        ids, [(ids[i], ids[j]) for i, j in np.argwhere(adjacency)]
    )
    df = spark.createDataFrame(
        zip(ids, vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    with disable_partition_coalescing(spark):
        result_df = find_near_duplicate_vectors(df, 0.93, ["label"], cell_vectors=20)
        expected = zip(ids, adjacency.sum(axis=1) - 1, map(roots.get, ids))
        assert collect_sorted_values(
            result_df, "vec_id", "n_links", "component_id"
        ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    rows += [
        (30, [1e300, 1e300], 1),
        (31, [1e-320, 1e-320], 1),
        *[(32, [1.0, 1.0], 1)] * 2,
    ]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (None, *range(12), 20, 21, 22)
    ]
    expected_linked = [(30, 3, 30, True), (31, 3, 30, False), *[(32, 3, 30, False)] * 2]
    result_df = find_near_duplicate_vectors(df, 0.93, ["label"])
    assert (
        collect_sorted_values(result_df, *result_df.columns)
        == expected_singletons + expected_linked
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(
        spark.createDataFrame([], VECTOR_SCHEMA), 0.9
    ).isEmpty()


def test_full_table_matches_reference_sql(spark, given_dir, corpus):
    assert_same_rows(
        queries.embedding_dedup(spark, given_dir),
        corpus.sql(queries_sql.VECTOR_COMPONENTS_SQL),
    )


def test_vectors_with_same_id_have_separate_link_counts_and_share_a_component(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (1, [0.0, 1.0], 1),
        (2, [-1.0, 0.0], 1),
        (3, [-1.0, 0.0], 1),
        (3, [0.0, -1.0], 1),
    ]
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(rows, VECTOR_SCHEMA), 0.93
    )
    expected = [(1, 0, 1), (1, 0, 1), (2, 1, 2), (3, 0, 2), (3, 1, 2)]
    assert (
        collect_sorted_values(result_df, "vec_id", "n_links", "component_id")
        == expected
    )
