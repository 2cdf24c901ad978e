import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from peerlens.llm import minhash, queries, queries_sql
from peerlens.llm.minhash import drop_near_duplicates, find_near_duplicates
from peerlens.llm.overlap_bounds import prefix_filter_shingles
from peerlens.llm.shingles import ShingleSimilarity
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    disable_partition_coalescing,
    make_edge_case_documents,
    reference_connected_components,
    words,
)
from tests.support.results import assert_same_rows, collect_sorted_values

UNIGRAM_RESEMBLANCE = ShingleSimilarity(words=1, percent=85)


def shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_deduplicate(rows, similarity):
    shingle_sets = {doc_id: shingles(text, similarity.words) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            shingle_sets.items(), 2
        )
        if left_set
        and 100 * len(left_set & right_set)
        >= similarity.percent * len(left_set | right_set)
    ]
    roots = reference_connected_components(shingle_sets, edges)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": roots[doc_id],
            "kept": roots[doc_id] == doc_id,
        }
        for doc_id, _ in rows
    ]


def make_numbered_words(numbers):
    return " ".join(f"w{number}" for number in numbers)


def make_near_duplicate_groups(num_groups, group_size):
    """Build near-duplicate groups from one template. Similarity across groups is 82%, just below the threshold."""
    return [
        (
            1000 * group + member,
            f"{make_numbered_words(range(90))} {make_numbered_words(range(100 * group, 100 * group + 9))} own{group}x{member}",
        )
        for group in range(1, num_groups + 1)
        for member in range(group_size)
    ]


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    texts = [
        make_numbered_words(range(1000 * pair + shift, 1000 * pair + shift + 80))
        for pair in range(200)
        for shift in (0, 20)
    ]
    signatures = UNIGRAM_RESEMBLANCE.signatures(
        *UNIGRAM_RESEMBLANCE.shingle_sets(pa.array(texts))
    )
    matches = signatures[::2] == signatures[1::2]
    assert [half.mean() for half in np.hsplit(matches, 2)] == pytest.approx(
        [0.6, 0.6], abs=0.01
    )
    assert matches.mean(axis=1).var() < 0.6 * 0.4 / UNIGRAM_RESEMBLANCE.permutations


def test_large_clusters_chains_and_near_misses_in_small_blocks_match_brute_force(spark):
    rng = random.Random(2)
    base_words = words(rng, 100)

    def make_variant(num_edits):
        replacements = dict(
            zip(rng.sample(range(100), num_edits), words(rng, num_edits, "qrstuvwxyz"))
        )
        return " ".join(
            replacements.get(position, word) for position, word in enumerate(base_words)
        )

    near_misses = [make_variant(num_edits) for num_edits in range(5, 25)]
    texts = [" ".join(base_words)] * 150 + [
        make_variant(rng.randint(1, 4)) for _ in range(140)
    ]
    texts += [*near_misses, *[f"{text.upper()}\tagain" for text in near_misses[::2]]]
    texts += [
        make_numbered_words(range(start, start + 100)) for start in range(1000, 1240, 8)
    ]
    texts += [
        make_numbered_words(range(100)),
        make_numbered_words(range(85)),
        make_numbered_words(range(16, 100)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with disable_partition_coalescing(spark):
        result_df = find_near_duplicates(
            make_documents(spark, rows), UNIGRAM_RESEMBLANCE, block_shingles=16 * 1024
        )
        assert_same_rows(result_df, brute_force_deduplicate(rows, UNIGRAM_RESEMBLANCE))


def test_prefix_filter_separates_clusters_without_losing_similar_pairs(spark):
    rng = random.Random(5)
    subsets = [
        (doc_id, make_numbered_words(rng.sample(range(900, 920), rng.randint(12, 20))))
        for doc_id in range(120)
    ]
    shingles_df = make_documents(
        spark, make_near_duplicate_groups(3, 20) + subsets
    ).select("doc_id", UNIGRAM_RESEMBLANCE.shingles("text"))
    buckets = defaultdict(set)
    for node, _, bucket in prefix_filter_shingles(
        shingles_df.toDF("node", "shingles"), UNIGRAM_RESEMBLANCE.percent
    ).collect():
        buckets[node].add(bucket)
    for (left_id, left_text), (right_id, right_text) in combinations(
        make_near_duplicate_groups(3, 20) + subsets, 2
    ):
        left_set = shingles(left_text, 1)
        right_set = shingles(right_text, 1)
        if 100 * len(left_set & right_set) >= UNIGRAM_RESEMBLANCE.percent * len(
            left_set | right_set
        ):
            assert buckets[left_id] & buckets[right_id]
        elif left_id // 1000 != right_id // 1000:
            assert not buckets[left_id] & buckets[right_id]


def test_comparison_cost_is_linear_for_overlapping_clusters(spark, monkeypatch):
    tile_row_counts = []
    original_compare = minhash._compare

    def count_and_compare(tiles, resemblance):
        tile_row_counts.append(tiles.count())
        return original_compare(tiles, resemblance)

    monkeypatch.setattr(minhash, "_compare", count_and_compare)
    rows = make_near_duplicate_groups(4, 100)
    result_df = find_near_duplicates(
        make_documents(spark, rows), UNIGRAM_RESEMBLANCE, block_shingles=16 * 1024
    )
    assert_same_rows(result_df, brute_force_deduplicate(rows, UNIGRAM_RESEMBLANCE))
    assert sum(tile_row_counts) < 2.5 * len(rows)


def test_handles_edge_case_rows(spark):
    short_rows = [
        (20, "Two  WORDS"),
        (21, "two\x0bwords"),
        (22, "words two"),
        (23, "two\xa0words"),
        (24, "É"),
        (25, "é"),
    ]
    df = make_edge_case_documents(spark).unionByName(
        make_documents(spark, short_rows), allowMissingColumns=True
    )
    assert_same_rows(
        find_near_duplicates(df),
        brute_force_deduplicate(EDGE_CASE_ROWS + short_rows, ShingleSimilarity()),
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_values(deduplicated_df, "doc_id") == [
        None,
        *range(10),
        20,
        22,
        23,
        24,
        25,
        99,
    ]


def test_full_corpus_matches_reference_sql(spark, given_dir, corpus):
    assert_same_rows(
        queries.minhash_dedup(spark, given_dir),
        corpus.sql(queries_sql.DOCUMENT_COMPONENTS_SQL),
    )


def test_rows_with_same_id_share_a_component_and_empty_texts_add_no_edges(spark):
    rows = [
        (1, "copied"),
        (5, "copied"),
        (5, "and another"),
        (5, None),
        (6, "and another"),
    ]
    rows += [
        (10, make_numbered_words(range(100))),
        (10, ""),
        (11, make_numbered_words(range(9, 109))),
        (11, ""),
    ]
    result_df = find_near_duplicates(make_documents(spark, rows), UNIGRAM_RESEMBLANCE)
    assert {*collect_sorted_values(result_df, "doc_id", "component_id")} == {
        (1, 1),
        (5, 1),
        (6, 1),
        (10, 10),
        (11, 11),
    }
    assert result_df.count() == len(rows)
