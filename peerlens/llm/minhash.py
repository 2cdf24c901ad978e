"""Near-duplicate document detection using banded min-max hashing (LSH), verified on full shingle sets.

1. Documents with identical shingle sets are deduplicated to one *representative*.
2. Representatives that share a band bucket, directly or transitively, form a *candidate group* (``neighbourhood``).
   Each bucket produces one edge per member rather than one per pair.
3. Each candidate group is verified exactly, in blocks of bounded size. Nearly all groups fit in one block.
4. In a larger group, the best-connected representative, the *pivot*, is replicated to every block. Sets connected
   to the pivot already form one component, so a large cluster of near duplicates takes linear work. Only the
   remaining *unmatched* sets (``stray``) are compared against every block.
5. Many unmatched sets usually indicate more clusters. Such a group is first split by prefix filtering on its rarest
   shingles, which loses no edges, and each subgroup gets its own pivot.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    sequence,
    struct,
    when,
)

from peerlens.llm.duplicate_groups import assign_components
from peerlens.llm.overlap_bounds import prune_by_overlap_bound, prefix_filter_shingles
from peerlens.llm.shingles import ShingleSimilarity
from peerlens.operators.components import connected_components, find_component_roots
from peerlens.operators.skew import salted_join
from peerlens.storage.scratch import materialize

BLOCK_SHINGLES = 2**19

# A short document counts as this many shingles, which also bounds the number of documents in a block.
_MIN_SET_COST = 1024
# Replicating every set to this many unmatched blocks shuffles less data than ranking its shingles would.
_MAX_UNSPLIT_UNMATCHED_BLOCKS = 4


def find_near_duplicates(
    documents: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    The component id is the smallest ``doc_id`` reachable through similar texts, and that document is kept.
    A text that is null or has no words matches nothing. Rows that share an id are treated as one document, connected
    through any of their texts. A row with a null id is not compared: it has no component and is kept.
    Buckets and candidate groups are never capped; ``block_shingles`` only sets the size of a task's unit of work.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    summaries = texts.select(
        "doc_id", similarity.summary("text").alias("summary")
    ).select("doc_id", "summary.*")
    summaries = materialize(
        summaries.withColumn("serial", monotonically_increasing_id()), "summaries"
    )
    comparable = summaries.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = comparable.groupBy("set_digest", "n_shingles", "buckets").agg(
        F.min("doc_id").alias("node"), count("*").alias("count")
    )
    representatives = materialize(representatives, "originals")

    bucketed = representatives.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    members = _build_candidate_groups(bucketed, block_shingles).join(
        texts.withColumnRenamed("doc_id", "node"), "node"
    )
    sets = materialize(
        members.distinct()
        .withColumn("shingles", similarity.shingles("text"))
        .drop("text"),
        "sets",
    )

    duplicate_sets = representatives.filter("count > 1").select(
        "set_digest", "node", "count"
    )
    exact_duplicates = salted_join(
        comparable,
        duplicate_sets,
        ["set_digest"],
        spread_by="serial",
        sizes=duplicate_sets,
    )
    edges = _verify_candidates(sets, similarity, block_shingles).union(
        exact_duplicates.select("doc_id", "node")
    )
    return assign_components(summaries, "doc_id", edges, "serial").select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return one row, with all its columns, for each document that ``find_near_duplicates`` keeps.

    Rows that share an id are deduplicated to one whose text sorts first. All rows with a null id are kept.
    """
    kept_ids = (
        find_near_duplicates(documents, similarity).filter("kept").select("doc_id")
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    )
    deduplicated = (
        rows.join(kept_ids, "doc_id", "left_semi")
        .withColumn("turn", row_number)
        .filter("turn = 1")
    )
    return deduplicated.select("row.*").union(documents.filter(isnull("doc_id")))


def _build_candidate_groups(bucketed: DataFrame, block_shingles: int) -> DataFrame:
    """Return each ``node`` that shares a ``bucket``, with its group's ``neighbourhood``, ``blocks`` and ``pivot``."""
    buckets = bucketed.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("count")
    )
    buckets = materialize(buckets.filter("count > 1"), "buckets")
    candidates = (
        salted_join(bucketed, buckets, ["bucket"], spread_by="node", sizes=buckets)
        .groupBy("node")
        .agg(
            collect_set("hub").alias("hubs"),
            F.sum("count").alias("company"),
            F.max("n_shingles").alias("n_shingles"),
        )
    )
    candidates = materialize(candidates, "candidates")
    members = candidates.join(
        connected_components(candidates.select("node", explode("hubs"))), "node", "left"
    )
    members = members.select(
        "node", "n_shingles", "company", coalesce("root", "node").alias("neighbourhood")
    )
    members = materialize(members, "members")

    group_sizes = members.groupBy("neighbourhood").agg(
        count("*").alias("count"),
        _block_count(lit(True), block_shingles).alias("blocks"),
        F.max(struct("company", "node"))["node"].alias("pivot"),
    )
    large_groups = materialize(group_sizes.filter("blocks > 1"), "large-neighbourhoods")
    members = salted_join(
        members,
        large_groups,
        ["neighbourhood"],
        "left",
        spread_by="node",
        sizes=large_groups,
    )
    return members.select(
        "node",
        "n_shingles",
        "neighbourhood",
        nvl("blocks", lit(1)).alias("blocks"),
        "pivot",
    )


def _verify_candidates(
    sets: DataFrame,
    similarity: ShingleSimilarity,
    block_shingles: int,
    divide: bool = True,
) -> DataFrame:
    """Return (``node``, ``root``) edges that give the same components as comparing all pairs in each group."""
    own_block = array(pmod(F.hash("node"), "blocks"))
    blocks = when(
        col("node") == col("pivot"), sequence(lit(0), col("blocks") - 1)
    ).otherwise(own_block)
    block_roots = materialize(
        _compare(sets.withColumn("tile", explode(blocks)), similarity), "links"
    )
    edges = block_roots.select("node", "root")
    unmatched = block_roots.filter("root != pivot_root").select("node")
    if unmatched.isEmpty():
        return edges

    candidates = prune_by_overlap_bound(sets.filter("blocks > 1"), similarity.percent)
    candidates = candidates.join(
        unmatched.distinct().withColumn("stray", lit(True)), "node", "left"
    )
    candidates = materialize(candidates.fillna({"stray": False}), "contenders")
    layout = _count_blocks(candidates, block_shingles)
    needs_split = (col("stray_blocks") > _MAX_UNSPLIT_UNMATCHED_BLOCKS) & divide
    if not layout.filter(needs_split).isEmpty():
        to_split = _join_block_layout(candidates, layout.filter(needs_split)).select(
            "node", "shingles"
        )
        subgroups = _build_candidate_groups(
            prefix_filter_shingles(to_split, similarity.percent), block_shingles
        ).join(to_split, "node")
        edges = edges.union(
            _verify_candidates(
                materialize(subgroups, "sets"), similarity, block_shingles, divide=False
            )
        )
    tiles = _tile_unmatched_sets(
        _join_block_layout(candidates, layout.filter(~needs_split))
    )
    return edges.union(_compare(tiles, similarity).select("node", "root"))


def _count_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Count the blocks needed for unmatched sets and for the other sets, in each group that has unmatched sets."""
    is_unmatched = col("stray")
    layout = sets.groupBy("neighbourhood").agg(
        count("*").alias("count"),
        _block_count(is_unmatched, block_shingles).alias("stray_blocks"),
        greatest(_block_count(~is_unmatched, block_shingles), lit(1)).alias(
            "other_blocks"
        ),
    )
    return materialize(layout.filter("stray_blocks > 0"), "layout")


def _join_block_layout(sets: DataFrame, layout: DataFrame) -> DataFrame:
    return salted_join(sets, layout, ["neighbourhood"], spread_by="node", sizes=layout)


def _tile_unmatched_sets(sets: DataFrame) -> DataFrame:
    """Hash unmatched and other sets into separate blocks, and build a tile per block pair with unmatched sets."""
    is_unmatched = col("stray")
    unmatched_blocks = col("stray_blocks")
    other_blocks = col("other_blocks")
    node_hash = F.hash("node")
    block = when(is_unmatched, pmod(node_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + pmod(node_hash, other_blocks)
    )
    partners = sequence(
        lit(0),
        when(is_unmatched, unmatched_blocks + other_blocks).otherwise(unmatched_blocks)
        - 1,
    )
    paired = sets.withColumn("partner", explode(array_remove(partners, block)))
    tile = least(block, "partner").cast("long") * (
        unmatched_blocks + other_blocks
    ) + greatest(block, "partner")
    return paired.withColumn("tile", tile)


def _block_count(condition: Column, block_shingles: int) -> Column:
    total_cost = F.sum(when(condition, greatest("n_shingles", lit(_MIN_SET_COST))))
    return least(ceil(total_cost / block_shingles), count_if(condition)).cast("int")


def _compare(tiles: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return one row per set and tile, with its component root (smallest node) and the pivot's root in that tile."""
    by_tile = tiles.select(
        "neighbourhood", "tile", "node", "pivot", "shingles"
    ).groupBy("neighbourhood", "tile")

    def compare_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        pivot = tile["pivot"][0].as_py()
        roots = find_component_roots(
            nodes,
            *np.nonzero(np.triu(similarity.alike(tile["shingles"].combine_chunks())))
        )
        pivot_root = pa.scalar(
            min(roots[nodes == pivot].tolist(), default=None), pa.int64()
        )
        return pa.table(
            {
                "node": nodes,
                "root": roots,
                "pivot_root": pa.repeat(pivot_root, len(nodes)),
            }
        )

    return by_tile.applyInArrow(compare_tile, "node long, root long, pivot_root long")
