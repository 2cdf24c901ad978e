"""Approximate nearest-neighbour search for operators with a similar mix of vehicle types.

Operators with identical mixes are interchangeable, so each distinct mix keeps a few representative
operators and is queried only once. Mixes are partitioned into Voronoi cells around pivots. Each query
searches its own cell, then probes only the cells that could improve its result by more than the
tolerance. This bounds the error of every result, and denser data needs fewer probes. The candidates
and queries of a large cell are split into tiles of bounded size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from peerlens.frames import get_parallelism
from peerlens.operators.fleets import aggregate_by_type, weighted_efficiency
from peerlens.operators.skew import salted_join
from peerlens.schemas import FLEET_KEY
from peerlens.storage.scratch import materialize

NUM_PEERS = 5
TOLERANCE = 0.04
MIXES_PER_CELL = 2_000

# Pivots are serialized with every task. Beyond MAX_PIVOTS, cells grow instead and are split into more tiles.
MIN_PIVOTS = 8
MAX_PIVOTS = 8_192

_MIX_KEY = ["year", "mix"]
_CELL_KEY = ["year", "cell"]
_MIX_SCHEMA = "year int, mix array<struct<type:string,share:double>>"
_CANDIDATES_SCHEMA = f"{_MIX_SCHEMA}, found array<struct<distance:double,operator_id:string,efficiency:double>>"
_QUERY_BATCH_SIZE = 512


def find_nearest_fleets(
    normalized: DataFrame,
    num_peers: int = NUM_PEERS,
    tolerance: float = TOLERANCE,
    mixes_per_cell: int = MIXES_PER_CELL,
) -> DataFrame:
    """Return the ``num_peers`` other operators with the nearest mix, and their efficiency, per operator and year.

    ``distance`` is the exact Euclidean distance between the two mixes. At each ``position`` it exceeds the
    distance an exact search would return by at most ``tolerance``; a tolerance of zero makes the search exact.
    """
    fleets = materialize(_compute_fleet_mixes(normalized), "fleet-mixes")
    # Fetch one extra neighbour, because an operator may match itself.
    neighbours = _search_nearest_mixes(fleets, num_peers + 1, tolerance, mixes_per_cell)
    peers = F.slice(
        F.filter("found", lambda peer: peer["operator_id"] != col("operator_id")),
        1,
        num_peers,
    )
    return (
        salted_join(fleets, neighbours, _MIX_KEY, spread_by="operator_id")
        .select(
            *FLEET_KEY, "weighted_efficiency", posexplode(peers).alias("place", "peer")
        )
        .selectExpr(
            *FLEET_KEY,
            "place + 1 AS position",
            "peer.operator_id AS peer_operator_id",
            "peer.distance",
            "weighted_efficiency",
            "peer.efficiency AS peer_efficiency",
        )
    )


def _compute_fleet_mixes(normalized: DataFrame) -> DataFrame:
    counts = sort_array(collect_list(struct("type", "vehicles")))
    shares = transform(
        counts,
        lambda entry: struct(
            entry["type"].alias("type"),
            (entry["vehicles"] / F.sum("vehicles")).alias("share"),
        ),
    )
    return (
        aggregate_by_type(normalized)
        .groupBy(FLEET_KEY)
        .agg(shares.alias("mix"), weighted_efficiency())
    )


def _search_nearest_mixes(
    fleets: DataFrame, k: int, tolerance: float, mixes_per_cell: int
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(_MIX_KEY).orderBy("operator_id")
    )
    representatives = materialize(
        fleets.withColumn("place", row_number)
        .filter(col("place") <= k)
        .selectExpr(
            *_MIX_KEY, "operator_id", "weighted_efficiency", "place = 1 AS seeks"
        ),
        "mix-delegates",
    )
    pivots = _choose_pivots(representatives.filter("seeks"), mixes_per_cell)
    candidates = materialize(_assign_to_cells(representatives, pivots), "mix-cells")
    own_cell_matches = _search_cells(
        candidates, candidates.filter("seeks"), k, mixes_per_cell
    )
    own_cell_top_k = materialize(
        _merge_nearest_candidates(own_cell_matches, k), "home-finds"
    )
    search_radius = coalesce(get("found", k - 1)["distance"] - tolerance, lit(math.inf))
    probes = _assign_to_cells(
        own_cell_top_k.select(*_MIX_KEY, search_radius.alias("reach")).filter(
            "reach > 0"
        ),
        pivots,
    )
    probe_matches = _search_cells(
        candidates, materialize(probes, "visitors"), k, mixes_per_cell
    )
    return materialize(
        _merge_nearest_candidates(own_cell_top_k.union(probe_matches), k), "finds"
    )


def _merge_nearest_candidates(matches: DataFrame, k: int) -> DataFrame:
    return matches.groupBy(_MIX_KEY).agg(
        F.slice(sort_array(flatten(collect_list("found"))), 1, k).alias("found")
    )


def _choose_pivots(mixes: DataFrame, mixes_per_cell: int) -> pa.Array:
    """Sample pivots deterministically by hash, sizing the sample for the year with the most mixes."""
    max_mixes_per_year = (
        mixes.groupBy("year").count().agg(F.max("count")).first()[0] or 0
    )
    num_pivots = min(
        max(math.ceil(max_mixes_per_year / mixes_per_cell), MIN_PIVOTS), MAX_PIVOTS
    )
    return (
        mixes.select("mix")
        .distinct()
        .orderBy(xxhash64("mix"))
        .limit(num_pivots)
        .toArrow()["mix"]
        .combine_chunks()
    )


def _assign_to_cells(mixes: DataFrame, pivots: pa.Array) -> DataFrame:
    """Add each mix's own ``cell`` or, given a ``reach`` column, emit a row per other cell within that radius."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(_QUERY_BATCH_SIZE):
                row_indices, cells = _find_cell_assignments(chunk, pivots)
                yield chunk.take(row_indices).append_column(
                    "cell", pa.array(cells, pa.int32())
                )

    repartitioned = mixes.repartition(get_parallelism(mixes.sparkSession), *_MIX_KEY)
    return repartitioned.mapInArrow(assign_batches, f"{mixes.schema.toDDL()}, cell int")


def _find_cell_assignments(
    mixes: pa.RecordBatch, pivots: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    points, centres = _to_dense_matrices(mixes["mix"], pivots)
    sq_distances = _squared_distances(points, centres)
    row_indices = np.arange(len(points))
    own_cells = sq_distances.argmin(axis=1)
    if "reach" not in mixes.column_names:
        return row_indices, own_cells
    # The distance to the hyperplane bisecting two pivots is a lower bound for every mix in the other cell.
    sq_diffs = sq_distances - sq_distances[row_indices, own_cells, None]
    pivot_distances = np.sqrt(_squared_distances(centres[own_cells], centres))
    lower_bounds = np.divide(
        sq_diffs,
        2 * pivot_distances,
        out=np.zeros_like(sq_diffs),
        where=pivot_distances > 0,
    )
    lower_bounds[row_indices, own_cells] = np.inf
    return np.nonzero(lower_bounds < mixes["reach"].to_numpy()[:, None])


def _search_cells(
    candidates: DataFrame, queries: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Search each cell in tiles, pairing every block of its queries with every block of its candidates."""
    combined = candidates.withColumn("seeks", lit(False)).unionByName(
        queries.selectExpr(*_MIX_KEY, "cell", "true AS seeks"), allowMissingColumns=True
    )
    is_query = col("seeks")
    sizes = combined.groupBy(_CELL_KEY).agg(
        F.count("*").alias("count"),
        ceil(count_if(is_query) / tile_size).alias("seeker_parts"),
        greatest(ceil(count_if(~is_query) / tile_size), lit(1)).alias("resident_parts"),
    )
    sizes = materialize(sizes, "cell-sizes")
    salt = F.hash("mix", "operator_id")
    tiles = salted_join(
        combined,
        sizes.filter("seeker_parts > 0"),
        _CELL_KEY,
        spread_by=salt,
        sizes=sizes,
    )
    for side, is_on_side in {"seeker": is_query, "resident": ~is_query}.items():
        num_blocks = col(f"{side}_parts")
        block_ids = when(is_on_side, array(pmod(salt, num_blocks))).otherwise(
            sequence(lit(0), num_blocks - 1)
        )
        tiles = tiles.withColumn(f"{side}_part", explode(block_ids))
    tile_key = [*_CELL_KEY, "seeker_part", "resident_part"]
    repartitioned = tiles.repartition(
        get_parallelism(candidates.sparkSession), *tile_key
    )
    return repartitioned.groupBy(tile_key).applyInArrow(
        lambda tile: _search_cell(tile, k), _CANDIDATES_SCHEMA
    )


def _search_cell(tile: pa.Table, k: int) -> pa.Table:
    """Return up to ``k`` nearest candidates for each query in one tile of a cell, sorted by distance."""
    queries = tile.filter(tile["seeks"])
    candidates = tile.filter(pc.is_valid(tile["operator_id"])).sort_by("operator_id")
    query_vectors, candidate_vectors = _to_dense_matrices(
        queries["mix"].combine_chunks(), candidates["mix"].combine_chunks()
    )
    count = min(k, len(candidate_vectors))
    indices = np.empty((len(query_vectors), count), int)
    distances = np.empty((len(query_vectors), count))
    for start in range(0, len(query_vectors) if count else 0, _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        indices[batch] = np.argpartition(
            _squared_distances(query_vectors[batch], candidate_vectors), count - 1
        )[:, :count]
        distances[batch] = np.linalg.norm(
            query_vectors[batch, None] - candidate_vectors[indices[batch]], axis=2
        )
    order = np.lexsort((indices, distances))
    peers = candidates.take(np.take_along_axis(indices, order, 1).ravel())
    fields = [
        np.take_along_axis(distances, order, 1).ravel(),
        peers["operator_id"],
        peers["weighted_efficiency"],
    ]
    matches = pc.make_struct(
        *fields, field_names=["distance", "operator_id", "efficiency"]
    ).combine_chunks()
    offsets = np.arange(len(query_vectors) + 1, dtype=np.int32) * count
    return queries.select(_MIX_KEY).append_column(
        "found", pa.ListArray.from_arrays(offsets, matches)
    )


def _to_dense_matrices(*groups: pa.Array) -> list[np.ndarray]:
    """Convert groups of mixes to dense matrices with aligned columns, one per type found in any group."""
    entries = [mixes.flatten() for mixes in groups]
    types = pc.unique(
        pa.chunked_array([entry.field("type").cast(pa.string()) for entry in entries])
    ).sort()
    matrices = [np.zeros((len(mixes), len(types))) for mixes in groups]
    for matrix, mixes, entry in zip(matrices, groups, entries):
        row_indices = np.repeat(
            np.arange(len(mixes)), pc.list_value_length(mixes).to_numpy()
        )
        matrix[row_indices, pc.index_in(entry.field("type"), types).to_numpy()] = (
            entry.field("share").to_numpy()
        )
    return matrices


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T,
        0.0,
    )
