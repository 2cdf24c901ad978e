"""Assign documents to size-balanced shards, colocating similar ones in the leaves of a k-d tree over their metadata.

The tree is built level by level, and all nodes of a level share the same scans of a narrow table. Exact weighted
medians are found by iterative histogram refinement, so a node's rows are never sorted or collected.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    floor,
    isnull,
    least,
    length,
    lit,
    nvl,
    nvl2,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from peerlens.frames import get_parallelism
from peerlens.functions.literals import literal
from peerlens.operators.skew import salted_join
from peerlens.storage.scratch import materialize

ID_BYTES = 8
# Duplicate texts stay in one shard unless their total size exceeds both this shard fraction and the largest document.
MAX_UNSPLIT_GROUP_FRACTION = 0.02

# A key packs a coordinate into its high bits and a hash into its low bits, so a split can separate tied documents.
_COORDINATE_STEPS = 2**22
_TIEBREAK_BITS = 40
_NO_SPLIT = 2**62
_BINS_PER_SCAN = 2**14
_MIN_BINS_PER_NODE = 16
_SLOT_RANGES_PER_TASK = 4
_DUPLICATES_PER_CHUNK = 2**12


@dataclass
class _MedianSearch:
    """Search state for a node's split point: in ``[low, high]`` on ``axis``, ``wanted`` bytes into that range."""

    axis: int
    low: int
    high: int
    wanted: float
    cut: int | None = None

    def narrow(self, bins: Sequence[tuple[int, int, int]]) -> None:
        """Narrow the range to the bin containing the median. Each bin is ``(min key, max key, total bytes)``."""
        for self.low, self.high, bin_bytes in sorted(bins):
            if bin_bytes >= self.wanted:
                break
            self.wanted -= bin_bytes
        if self.low == self.high:
            self.cut = self.low if 2 * self.wanted >= bin_bytes else self.low - 1


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (dense 0-based index in the shard) per row.

    Pass either ``target_bytes`` per shard or the number of ``shards``. A row's size is the UTF-8 byte length of its
    text plus ``ID_BYTES``; null text is treated as empty. Each node is split on the dimension with the widest
    normalized range, at the weighted median, or at a proportional quantile if the node has an odd number of leaves.
    Numeric values keep their order and other types are hashed; null and non-finite numbers sort first.
    Duplicate texts are colocated, subject to ``MAX_UNSPLIT_GROUP_FRACTION``. A row hash breaks ties and orders the
    slots, so the result is independent of partitioning. Duplicate rows and rows with a null id each get their own
    slot, and large groups of them are split like any other. Shards are empty only if the documents are too few or
    too large.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give one or more dimensions, and either target_bytes or shards as a positive number"
        )
    text_bytes = coalesce("text", lit("")).cast("binary")
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    metadata = documents.select(
        "doc_id",
        (length(text_bytes).cast("long") + ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
        *[
            _coordinate(documents, dimension).alias(axis)
            for dimension, axis in zip(dimensions, axes)
        ],
    )
    metadata = materialize(_add_row_hash(metadata), "metadata")
    total_bytes, max_doc_bytes, *ranges = metadata.agg(
        F.sum("size"), F.max("size"), *map(_min_max, axes)
    ).first()
    shards = shards or max(math.ceil((total_bytes or 0) / target_bytes), 1)
    max_unsplit_bytes = max(
        max_doc_bytes or 0, MAX_UNSPLIT_GROUP_FRACTION * (total_bytes or 0) / shards
    )
    points = materialize(
        _add_axis_keys(metadata, dict(zip(axes, ranges)), max_unsplit_bytes), "points"
    )
    return _add_slots(
        materialize(_partition_by_kd_tree(points, axes, shards).drop(*axes), "shards"),
        shards,
    ).drop("draw")


def write_shards(documents: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write documents to a new Parquet dataset partitioned by ``shard`` and sorted by ``slot``. Ids must be unique."""
    sharded = documents.drop("shard", "slot").join(
        assignments.select("doc_id", "shard", "slot"), "doc_id", "left"
    )
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _coordinate(documents: DataFrame, dimension: str) -> Column:
    if isinstance(documents.schema[dimension].dataType, NumericType):
        value = col(dimension).cast("double")
        return when(F.abs(value) < math.inf, value)
    return xxhash64(dimension).cast("double")


def _add_row_hash(df: DataFrame) -> DataFrame:
    """Add ``draw``, a row hash that differs even for duplicates, which are counted and numbered in bounded chunks."""
    count, start = col("count"), col("first")
    chunk_starts = explode(sequence(lit(0), count - 1, lit(_DUPLICATES_PER_CHUNK)))
    chunks = df.groupBy(df.columns).count().withColumn("first", chunk_starts)
    chunks = chunks.repartition(get_parallelism(df.sparkSession), *df.columns, start)
    numbered = chunks.withColumn(
        "repeat",
        explode(sequence(start, least(start + _DUPLICATES_PER_CHUNK, count) - 1)),
    )
    return numbered.select(*df.columns, xxhash64(*df.columns, "repeat").alias("draw"))


def _min_max(column: str) -> Column:
    return array(F.min(column), F.max(column))


def _add_axis_keys(
    df: DataFrame, ranges: dict[str, list[float]], max_unsplit_bytes: float
) -> DataFrame:
    """Compute an integer key for each axis. Rows in a small group of duplicate texts share the same keys."""
    duplicate_groups = df.groupBy("text_hash").agg(
        F.count("*").alias("count"),
        F.sum("size").alias("group_size"),
        struct([F.min(axis).alias(axis) for axis in ranges]).alias("corner"),
    )
    duplicate_groups = materialize(duplicate_groups.filter("count > 1"), "equal-texts")
    small_groups = duplicate_groups.filter(col("group_size") <= max_unsplit_bytes)
    df = salted_join(
        df,
        small_groups,
        ["text_hash"],
        "left",
        spread_by="draw",
        sizes=duplicate_groups,
    )
    tiebreaker = shiftrightunsigned(
        nvl2("corner", "text_hash", "draw"), 64 - _TIEBREAK_BITS
    )
    keys = []
    for axis, (low, high) in ranges.items():
        coordinate = when(isnull("corner"), col(axis)).otherwise(col("corner")[axis])
        normalized = try_divide(
            coordinate / 2 - lit(low) / 2, lit(high) / 2 - lit(low) / 2
        )
        quantized = nvl(floor(normalized * (_COORDINATE_STEPS - 1)), lit(0))
        keys.append((shiftleft(quantized, _TIEBREAK_BITS) + tiebreaker).alias(axis))
    return df.select("doc_id", "size", "text_crc32", "draw", *keys)


def _partition_by_kd_tree(
    points: DataFrame, axes: Sequence[str], shards: int
) -> DataFrame:
    """Build the k-d tree and add ``shard``. Node ``n`` has children ``2n`` and ``2n + 1`` in the next level."""
    points, leaf_counts = points.withColumn("node", lit(0)), [shards]
    while max(leaf_counts) > 1:
        medians = _find_medians(points, axes, leaf_counts)
        is_right_child = _split_key(axes, medians) > _lookup_by_node(
            [median.cut for median in medians]
        )
        points = points.withColumn("node", 2 * col("node") + is_right_child.cast("int"))
        leaf_counts = [
            half for count in leaf_counts for half in (count - count // 2, count // 2)
        ]
    return points.withColumn(
        "shard", _lookup_by_node([0, *accumulate(leaf_counts)]).cast("int")
    ).drop("node")


def _find_medians(
    points: DataFrame, axes: Sequence[str], leaf_counts: Sequence[int]
) -> list[_MedianSearch]:
    """Find the split point of each node in a level, given its target number of leaves."""
    medians = [_MedianSearch(0, 0, 0, 0, _NO_SPLIT) for _ in leaf_counts]
    for node, size, *ranges in (
        points.groupBy("node").agg(F.sum("size"), *map(_min_max, axes)).collect()
    ):
        if leaf_counts[node] > 1:
            widths = [high - low for low, high in ranges]
            axis = widths.index(max(widths))
            medians[node] = _MedianSearch(
                axis,
                *ranges[axis],
                size * math.ceil(leaf_counts[node] / 2) / leaf_counts[node],
            )

    key = _split_key(axes, medians)
    while num_pending := sum(median.cut is None for median in medians):
        num_bins = max(_BINS_PER_SCAN // num_pending, _MIN_BINS_PER_NODE)
        low = _lookup_by_node(
            [median.low if median.cut is None else None for median in medians]
        )
        high = _lookup_by_node([median.high for median in medians])
        bin_width = _lookup_by_node(
            [(median.high - median.low) // num_bins + 1 for median in medians]
        )
        bin_start = when(key.between(low, high), key - pmod(key - low, bin_width))
        histogram = points.groupBy("node", bin_start).agg(
            F.min(key), F.max(key), F.sum("size")
        )
        bins_by_node = defaultdict(list)
        for node, start, *bin_stats in histogram.collect():
            if start is not None:
                bins_by_node[node].append(tuple(bin_stats))
        for node, bins in bins_by_node.items():
            medians[node].narrow(bins)
    return medians


def _split_key(axes: Sequence[str], medians: Sequence[_MedianSearch]) -> Column:
    return array(*axes)[
        _lookup_by_node([median.axis for median in medians]).cast("int")
    ]


def _lookup_by_node(values: Sequence[int | None]) -> Column:
    return literal(values, "array<long>")[col("node")]


def _add_slots(df: DataFrame, shards: int) -> DataFrame:
    """Number each shard's rows in ``draw`` order. Hash ranges are sorted separately and offset by cumulative counts."""
    range_bits = max(
        math.ceil(
            math.log2(_SLOT_RANGES_PER_TASK * get_parallelism(df.sparkSession) / shards)
        ),
        1,
    )
    bucketed = df.withColumn("range", shiftright("draw", 64 - range_bits))
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("count")
    offsets = (
        bucketed.groupBy("shard", "range")
        .count()
        .select("shard", "range", preceding_count.alias("before"))
    )
    row_num = row_number().over(
        Window.partitionBy("shard", "range").orderBy("draw", "doc_id")
    )
    return bucketed.join(offsets, ["shard", "range"]).select(
        *df.columns, (col("before") + row_num - 1).alias("slot")
    )
