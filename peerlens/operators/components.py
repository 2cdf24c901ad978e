"""Distributed connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
)

from peerlens.operators.skew import salted_join
from peerlens.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``edges`` is an undirected edge list with two columns of long ids. Self-loops, duplicates and nulls are ignored.
    Each iteration contracts the edges within each partition to stars and then applies pointer jumping, so the
    iteration count is logarithmic in the longest path. Edges are partitioned by their larger endpoint to avoid
    skew from high-degree nodes, and each iteration is materialized to truncate lineage.
    """
    endpoints = edges.toDF("first", "second").filter(col("first") != col("second"))
    edges = endpoints.select(
        greatest("first", "second").alias("node"),
        least("first", "second").alias("root"),
    )
    while True:
        edges = materialize(
            edges.repartition("node").mapInArrow(
                _contract_to_stars, "node long, root long"
            ),
            "stars",
        )
        unconverged = materialize(_find_unconverged_nodes(edges), "unsettled")
        if unconverged.isEmpty():
            return edges
        with_parents = salted_join(
            edges, unconverged, ["root"], "left", spread_by="node", sizes=unconverged
        )
        edges = with_parents.select("node", coalesce("parent", "root").alias("root"))


def find_component_roots(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each node's component. ``src`` and ``dst`` give the edges as indices into ``ids``."""
    parents = np.arange(len(ids))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, parents, ids)
    return min_ids[parents]


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([batch["node"], batch["root"]], dtype=np.int64) for batch in batches
    ]:
        ids, indices = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
        roots = find_component_roots(ids, *indices.reshape(2, -1))
        yield pa.record_batch({"node": ids[roots < ids], "root": roots[roots < ids]})


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or a parent and children, as ``root`` with ``parent`` and child ``count``."""
    parent_edges = edges.select(col("node").alias("root"), col("root").alias("parent"))
    endpoints = parent_edges.unionByName(edges.select("root"), allowMissingColumns=True)
    nodes = endpoints.groupBy("root").agg(
        F.min("parent").alias("parent"),
        count("parent").alias("parents"),
        count_if(isnull("parent")).alias("count"),
    )
    return nodes.filter("parents > 1 OR (parents = 1 AND count > 0)").drop("parents")
