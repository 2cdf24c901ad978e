"""Approximate statistics from mergeable sketches, for datasets too large to sort or count exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from peerlens.operators.buckets import PEER_KEYS, size_bucket
from peerlens.operators.metrics import METRIC
from peerlens.storage.scratch import materialize

QUARTILE_RANK_ERROR = 0.0005

# The percentile error is at most 1 / (2 * PERCENTILE_MARKS) + 1 / PERCENTILE_ACCURACY, or half a percentage point.
PERCENTILE_MARKS = 127
PERCENTILE_ACCURACY = 1000

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
COUNT_SKETCH_BITS = 14


def estimate_size_buckets(normalized_df: DataFrame) -> DataFrame:
    """Estimate the upper edges of the four size buckets and return the exact record count of each."""
    sizes_df = normalized_df.select("size").dropna()
    edges = sizes_df.approxQuantile("size", [0.25, 0.5, 0.75], QUARTILE_RANK_ERROR)
    buckets = [
        struct(
            lit(index).alias("size_bucket"),
            upper_edge.alias("upper_edge"),
            count_if(size_bucket(col("size"), edges) == index).alias("records"),
            count("*").alias("total_records"),
        )
        for index, upper_edge in enumerate([*map(lit, edges), F.max("size")])
    ]
    counts_df = sizes_df.agg(array(buckets).alias("buckets")).select(inline("buckets"))
    return counts_df.filter(col("total_records") > 0)


def estimate_peer_percentiles(df: DataFrame) -> DataFrame:
    """Add the exact ``peer_count`` and an approximate ``percentile_co2``, without sorting the records.

    Each group is summarized by evenly spaced quantiles. Averaging the number of quantiles below a value
    and the number at or below it handles ties the same way as the exact percentile.
    """
    probabilities = [
        (index + 0.5) / PERCENTILE_MARKS for index in range(PERCENTILE_MARKS)
    ]
    group_stats_df = df.groupBy(*PEER_KEYS).agg(
        count(METRIC).alias("peer_count"),
        percentile_approx(METRIC, probabilities, PERCENTILE_ACCURACY).alias("_marks"),
    )
    joined_df = df.join(
        materialize(group_stats_df, "peer-marks"), list(PEER_KEYS), "left"
    )
    estimate = (
        f"least((_below + _up_to) / {2 * PERCENTILE_MARKS} + 0.5D / peer_count, 1D)"
    )
    return (
        joined_df.transform(_count_marks, "<", "_below")
        .transform(_count_marks, "<=", "_up_to")
        .withColumn(
            "percentile_co2",
            expr(f"if({METRIC} IS NULL OR _marks IS NULL, NULL, {estimate})"),
        )
        .drop("_marks", "_below", "_up_to")
    )


def estimate_fleet_counts(records_df: DataFrame) -> DataFrame:
    """Count records exactly and estimate distinct vehicles and operators by type and year, with subtotals.

    Sketches are built once at the finest grain and merged for the subtotals.
    """
    sketches_df = records_df.groupBy("type", "year").agg(
        count("*").alias("records"),
        _sketch("entity_id").alias("entities"),
        _sketch("operator_id").alias("operators"),
    )
    level = get(lit(["type_year", "type", "year", "all"]), grouping_id().cast("int"))
    return (
        sketches_df.cube("type", "year")
        .agg(
            level.alias("level"),
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("entities")).alias("entities"),
            hll_sketch_estimate(hll_union_agg("operators")).alias("operators"),
        )
        .select("level", "type", "year", "records", "entities", "operators")
    )


def _count_marks(df: DataFrame, comparison: str, name: str) -> DataFrame:
    """Add the count of quantiles satisfying ``comparison`` with the metric, by binary search unrolled for codegen."""
    result_df = df.withColumn(name, lit(0))
    for bit in reversed(range(PERCENTILE_MARKS.bit_length())):
        condition = f"get(_marks, {name} + {2**bit - 1}) {comparison} {METRIC}"
        result_df = result_df.withColumn(
            name, expr(f"{name} + if({condition}, {2**bit}, 0)")
        )
    return result_df


def _sketch(column: str) -> Column:
    # Hash the IDs first because the sketch ignores empty strings.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), COUNT_SKETCH_BITS
    )
