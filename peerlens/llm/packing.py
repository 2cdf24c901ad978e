"""Best-fit bin packing of pieces into training sequences, using an island-model grouping genetic algorithm.

Pieces that fill a sequence skip the search. The rest are hash-partitioned into *pools* of bounded size, each a
representative sample of all lengths. Several *islands* evolve packings of each pool as separate Spark groups. Between
epochs, a shuffle migrates each island's best packing to the next island. Finally, each pool's best packing is selected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from peerlens.frames import get_parallelism
from peerlens.llm.grouping_ga import Island
from peerlens.storage.scratch import materialize

_PACKING_SCHEMA = (
    "pool long, island long, lengths array<int>, packing array<int>, cost double"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. For any settings, work scales linearly with the number of pieces."""

    pool_pieces: int = 8192
    islands: int = 3
    population: int = 3
    epochs: int = 3
    generations: int = 8
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add or replace each row's ``sequence_id`` and ``offset``. Pieces in a sequence are contiguous from offset 0.

    Reads ``doc_id``, ``piece`` and ``length``; a length outside 1 to ``capacity`` raises ``ValueError``. Duplicate rows
    and rows with a null id are packed like any other, and empty input gives empty output. Which pieces share a sequence
    does not depend on the input's partitioning, but the sequence ids do.
    """
    rows = pieces.select(struct("*").dropFields("sequence_id", "offset").alias("row"))
    rows = materialize(rows.withColumn("item", monotonically_increasing_id()), "pieces")
    length = col("row.length")
    is_valid = nvl(length.between(1, capacity), lit(False))
    short_count, invalid_count = rows.agg(
        count_if(length < capacity), count_if(~is_valid)
    ).first()
    if invalid_count:
        raise ValueError(f"{invalid_count:,} pieces do not have 1 to {capacity} tokens")

    short_pieces = rows.filter(length < capacity)
    piece_hash = xxhash64("row.doc_id", "row.piece")
    pool_id = pmod(piece_hash, lit(max(math.ceil(short_count / config.pool_pieces), 1)))
    member = struct(
        piece_hash.alias("draw"), length.cast("int").alias("length"), "item"
    )
    pools = short_pieces.groupBy(pool_id.alias("pool")).agg(
        sort_array(collect_list(member)).alias("members")
    )
    pools = materialize(pools, "pools")

    placements = pools.join(_find_best_packings(pools, capacity, config), "pool")
    placements = placements.select(
        "pool", inline(arrays_zip("members", "packing"))
    ).select("pool", "packing", "members.*")
    window = (
        Window.partitionBy("pool", "packing")
        .orderBy("draw", "item")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placements = placements.select(
        "item",
        first("item").over(window).alias("sequence_id"),
        (F.sum("length").over(window) - col("length")).alias("offset"),
    )
    full_pieces = rows.filter(length == capacity).select("row.*", "item", lit(0))
    return (
        short_pieces.join(placements, "item")
        .select("row.*", "sequence_id", "offset")
        .union(full_pieces)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its pieces' concatenated ``ids`` and their ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences.withColumns(
        {"doc_ids": col("parts.doc_id"), "offsets": col("parts.offset"), "ids": ids}
    ).drop("parts")


def _find_best_packings(
    pools: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each pool's lowest-cost ``packing``. Each row is one packing; empty islands get an initial population."""
    island_ids = explode(sequence(lit(0), lit(config.islands - 1)).cast("array<long>"))
    packings = pools.select(
        "pool",
        island_ids.alias("island"),
        col("members.length").alias("lengths"),
        lit(None).cast("array<int>").alias("packing"),
    )
    for epoch in range(config.epochs):
        packings = _run_epoch(packings, capacity, config, epoch)
    return packings.groupBy("pool").agg(
        F.min(struct("cost", "packing"))["packing"].alias("packing")
    )


def _run_epoch(
    packings: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    """Evolve each island and migrate a copy of its best packing to the next. Task retries are deterministic."""

    def evolve_island(rows: pa.Table) -> pa.Table:
        pool_id = rows["pool"][0].as_py()
        island_id = rows["island"][0].as_py()
        island = Island(
            rows["lengths"][0].values.to_numpy(),
            capacity,
            (config.seed, pool_id, island_id, epoch),
        )
        existing = sorted(
            (row.values.to_numpy() for row in rows["packing"].drop_null()),
            key=np.ndarray.tobytes,
        )
        initial_population = existing or island.founders(config.population)
        ranked = island.evolve(
            initial_population, config.population, config.generations
        )
        costs, survivors = zip(*ranked, ranked[0])
        return pa.table(
            {
                "pool": [pool_id] * len(costs),
                "island": [island_id] * len(ranked)
                + [(island_id + 1) % config.islands],
                "lengths": [island.lengths] * len(costs),
                "packing": survivors,
                "cost": costs,
            }
        )

    # Islands are small but compute-heavy, so adaptive query execution must not coalesce these partitions.
    repartitioned = packings.repartition(
        get_parallelism(packings.sparkSession), "pool", "island"
    )
    return repartitioned.groupBy("pool", "island").applyInArrow(
        evolve_island, _PACKING_SCHEMA
    )
