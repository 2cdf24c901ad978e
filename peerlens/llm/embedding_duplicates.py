"""Exact grouping of near-duplicate vectors using dual-tree traversal of cover trees.

Distinct vectors are sorted by a locality-sensitive hash and split into *cells* of bounded size, with one tree per
cell. Spark joins the tree roots and prunes them by covering radius, then tasks traverse the candidate pairs.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    size,
    sqrt,
    struct,
    to_json,
    unhex,
    when,
    zip_with,
)

from peerlens.frames import get_parallelism
from peerlens.llm.arrays import (
    counts_to_offsets,
    segment_ids,
    segment_positions,
    chunk_by_size,
    mix64,
)
from peerlens.llm.cover_tree import (
    MARGIN,
    NODE_DTYPE,
    CoverTree,
    build_tree,
    chord_distance,
    find_linked_nodes,
)
from peerlens.llm.duplicate_groups import assign_components
from peerlens.operators.components import find_component_roots
from peerlens.operators.skew import salted_join
from peerlens.storage.scratch import materialize

VECTORS_PER_CELL = 1024

_CELL_SCHEMA = "scope string, centre array<double>, radius double, tree array<binary>"
_NUM_HYPERPLANES = 16
_NUM_STRIPES = 16
_CELLS_PER_TILE_SIDE = 16


class _Cell(NamedTuple):
    """A cover tree with each point's unique serial number, vector id and occurrence count."""

    serials: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    tree: CoverTree

    def pack(self) -> list[bytes]:
        return [
            array.tobytes()
            for array in (self.serials, self.ids, self.copies, *self.tree)
        ]

    @classmethod
    def unpack(cls, packed: Sequence[bytes]) -> "_Cell":
        serials, ids, copies, points, nodes = map(
            np.frombuffer, packed, [np.int64] * 3 + [np.float64, NODE_DTYPE]
        )
        return cls(serials, ids, copies, CoverTree(points.reshape(len(ids), -1), nodes))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float,
    within: Sequence[str] = (),
    cell_vectors: int = VECTORS_PER_CELL,
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two rows are linked if their ``within`` columns are equal and non-null and their ``embedding`` values have a
    cosine similarity of at least ``min_cosine``, in double precision. There are no false negatives. ``n_links``
    counts a row's direct links. ``component_id`` is the component's smallest ``vec_id``, and that row is kept.
    Vectors that are null, empty, zero or contain a null or non-finite value are never linked, nor are vectors of
    different lengths. Repeated rows count as duplicates of each other. Different vectors with the same id have
    separate link counts but share a component. A row with a null id has no links or component and is kept.
    ``cell_vectors`` only sets the size of a task's unit of work.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = (
        isnotnull("vec_id")
        & forall(vector, lambda x: F.abs(x) < np.inf)
        & exists(vector, lambda x: x != 0)
    )
    for name in within:
        is_valid &= isnotnull(name)
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        when(is_valid, to_json(struct(size(vector), *within))).alias("scope"),
        vector.alias("vector"),
    )
    digest = unhex(sha2(concat("scope", col("vector").cast("string")), 256))
    vectors = materialize(
        vectors.withColumns(
            {"digest": digest, "serial": monotonically_increasing_id()}
        ),
        "vectors",
    )
    distinct_vectors = (
        vectors.filter("digest IS NOT NULL")
        .groupBy("digest", "scope", "vector")
        .agg(
            F.min("serial").alias("serial"),
            F.min("vec_id").alias("node"),
            count("*").alias("count"),
        )
    )
    distinct_vectors = materialize(distinct_vectors, "originals")

    cells = materialize(
        _build_cells(distinct_vectors, cell_vectors).withColumn(
            "cell", monotonically_increasing_id()
        ),
        "cells",
    )
    matches = materialize(
        _compare_cell_pairs(
            cells, _candidate_cell_pairs(cells, min_cosine), min_cosine
        ),
        "links",
    )
    # Subtract one to exclude each vector's self-match.
    degrees = matches.groupBy("serial").agg((F.sum("links") - 1).alias("n_links"))
    degrees_by_digest = distinct_vectors.join(degrees, "serial").select(
        "digest", "node", "n_links"
    )
    link_counts = salted_join(
        vectors, degrees_by_digest, ["digest"], "left", spread_by="serial"
    ).fillna({"n_links": 0})
    link_counts = materialize(
        link_counts.select("vec_id", "serial", "node", "n_links"), "link-counts"
    )
    edges = matches.select("node", "root").union(link_counts.select("vec_id", "node"))
    return assign_components(link_counts, "vec_id", edges, "serial").select(
        "vec_id", "n_links", "component_id", "kept"
    )


def _build_cells(distinct_vectors: DataFrame, cell_vectors: int) -> DataFrame:
    hashed_df = distinct_vectors.select(
        "scope",
        _hyperplane_hash("vector").alias("orthant"),
        "serial",
        "node",
        "count",
        "vector",
    )
    sorted_df = hashed_df.repartitionByRange(
        "scope", "orthant", "node"
    ).sortWithinPartitions("scope", "orthant", "node")
    return sorted_df.mapInArrow(partial(_build_cell_trees, cell_vectors), _CELL_SCHEMA)


def _hyperplane_hash(vector_col: str) -> Column:
    """Compute a locality-sensitive hash with one sign bit per fixed random hyperplane."""

    @arrow_udf("long")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        values = vectors.flatten().to_numpy()
        row_indices = segment_ids(lengths)
        signs = mix64(segment_positions(lengths).astype(np.uint64) + 1)
        hashes = np.zeros(len(vectors), np.int64)
        for plane in range(_NUM_HYPERPLANES):
            hashes = 2 * hashes + (
                np.bincount(row_indices, np.where(signs >> plane & 1, values, -values))
                > 0
            )
        return pa.array(hashes)

    return hash_vectors(vector_col)


def _build_cell_trees(
    cell_vectors: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scope_sizes = np.bincount(batch["scope"].dictionary_encode().indices)
        for start, stop in pairwise(counts_to_offsets(scope_sizes).tolist()):
            for chunk in chunk_by_size(np.ones(stop - start, np.int64), cell_vectors):
                yield _build_cell_tree(batch[start:stop][chunk])


def _build_cell_tree(batch: pa.RecordBatch) -> pa.RecordBatch:
    vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    tree, order = build_tree(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    cell = _Cell(
        *(batch[name].to_numpy()[order] for name in ("serial", "node", "count")), tree
    )
    root = {"centre": [tree.points[0]], "radius": [tree.nodes[0]["radius"]]}
    return pa.record_batch({"scope": batch["scope"][:1], **root, "tree": [cell.pack()]})


def _candidate_cell_pairs(cells: DataFrame, min_cosine: float) -> DataFrame:
    """Pair each ``cell`` with itself, and once with every ``other_cell`` in its scope not pruned by the root bounds.

    The self-join is salted by stripe so that a large scope is spread over multiple tasks.
    """
    stripe = pmod(F.hash("cell"), lit(_NUM_STRIPES))
    stripes = explode(sequence(lit(0), lit(_NUM_STRIPES - 1)))
    roots = cells.select(
        "scope",
        "cell",
        "centre",
        "radius",
        stripe.alias("stripe"),
        stripes.alias("meets"),
    )
    other_roots = roots.toDF(
        "scope", "other_cell", "other_centre", "other_radius", "meets", "stripe"
    )
    squared_diffs = zip_with("centre", "other_centre", lambda x, y: (x - y) * (x - y))
    min_distance = (
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        - col("radius")
        - col("other_radius")
    )
    pairs = roots.join(other_roots, ["scope", "stripe", "meets"]).filter(
        "cell <= other_cell"
    )
    return pairs.filter(
        min_distance <= float(chord_distance(min_cosine)) + MARGIN
    ).select("cell", "other_cell")


def _compare_cell_pairs(
    cells: DataFrame, pairs: DataFrame, min_cosine: float
) -> DataFrame:
    """Find the links for all cell pairs. Adjacent pairs are grouped into tiles, so a tree is shuffled once per tile."""

    def traverse_tile(table: pa.Table) -> pa.Table:
        cell_ids, trees, partners = (
            table[name].to_pylist() for name in ("cell", "tree", "partners")
        )
        cells_by_id = dict(zip(cell_ids, map(_Cell.unpack, trees)))
        cell_pairs = (
            (cells_by_id[i], cells_by_id[j])
            for i, partner_ids in zip(cell_ids, partners)
            for j in partner_ids
        )
        return pa.Table.from_batches(
            [_find_cell_links(left, right, min_cosine) for left, right in cell_pairs]
        )

    tile = F.array(
        *[expr(f"{side} DIV {_CELLS_PER_TILE_SIDE}") for side in pairs.columns]
    ).alias("tile")
    endpoints = expr(
        "inline(array(struct(cell, other_cell AS partner), struct(other_cell AS cell, NULL AS partner)))"
    )
    tile_cells = (
        pairs.select(tile, endpoints)
        .groupBy("tile", "cell")
        .agg(collect_list("partner").alias("partners"))
    )
    tiles = tile_cells.join(cells.select("cell", "tree"), "cell").repartition(
        get_parallelism(cells.sparkSession), "tile"
    )
    return tiles.groupBy("tile").applyInArrow(
        traverse_tile, "serial long, node long, root long, links long"
    )


def _find_cell_links(left: _Cell, right: _Cell, min_cosine: float) -> pa.RecordBatch:
    """Return one row per linked vector, with its link count and smallest reachable id within this cell pair."""
    left_node_ids, right_node_ids = map(
        np.concatenate, zip(*find_linked_nodes(left.tree, right.tree, min_cosine))
    )
    left_nodes = left.tree.nodes[left_node_ids]
    right_nodes = right.tree.nodes[right_node_ids]
    serials = left.serials
    ids = left.ids
    copies = left.copies
    sides = [(left_nodes, right_nodes)]
    if right is not left:
        right_nodes["start"] += len(ids)
        right_nodes["stop"] += len(ids)
        serials = np.concatenate([serials, right.serials])
        ids = np.concatenate([ids, right.ids])
        copies = np.concatenate([copies, right.copies])
        sides.append((right_nodes, left_nodes))

    # A node covers a contiguous range of vectors, so apply range updates with difference arrays and prefix sums.
    copy_offsets, link_deltas, chain_deltas = counts_to_offsets(copies), *np.zeros(
        (2, len(ids) + 1), np.int64
    )
    for nodes, partners in sides:
        partner_copies = (
            copy_offsets[partners["stop"]] - copy_offsets[partners["start"]]
        )
        np.add.at(link_deltas, nodes["start"], partner_copies)
        np.subtract.at(link_deltas, nodes["stop"], partner_copies)
        np.add.at(chain_deltas, nodes["start"], 1)
        np.subtract.at(chain_deltas, nodes["stop"] - 1, 1)
    link_counts = np.cumsum(link_deltas)[:-1]
    connected_to_next = np.flatnonzero(np.cumsum(chain_deltas))
    endpoints = np.append(left_nodes["start"], connected_to_next), np.append(
        right_nodes["start"], connected_to_next + 1
    )
    roots = find_component_roots(ids, *endpoints)
    return pa.record_batch(
        {"serial": serials, "node": ids, "root": roots, "links": link_counts}
    ).filter(link_counts > 0)
