"""Benchmark each vehicle's CO2 per km against its peer group.

Input records must have peer group columns, such as those added by ``add_peer_groups``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    element_at,
    explode,
    regr_slope,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from peerlens.functions.numbers import snap_to_zero
from peerlens.operators.buckets import PEER_KEYS
from peerlens.operators.metrics import METRIC, filter_measured
from peerlens.operators.quantiles import group_quantiles
from peerlens.operators.standing import RankSpec, add_rank_stats
from peerlens.storage.scratch import materialize

CLUSTER_KEYS = ("year", "cluster")
MIN_PEERS = 20
PROFILE_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def peer_scores(keys: Sequence[str] = PEER_KEYS) -> RankSpec:
    """Return the benchmark's ``RankSpec``, so it can be computed together with other rank statistics."""
    return RankSpec(
        keys, count="peer_count", percentile="percentile_co2", zscore="zscore_co2"
    )


def add_peer_scores(
    peer_records: DataFrame, keys: Sequence[str] = PEER_KEYS
) -> DataFrame:
    """Add ``peer_count``, ``percentile_co2`` and ``zscore_co2`` within the groups defined by ``keys``."""
    return add_rank_stats(peer_records, METRIC, peer_scores(keys))


def filter_comparable(peer_records: DataFrame) -> DataFrame:
    """Keep the records that have both a metric and a peer group."""
    return filter_measured(peer_records).dropna(subset=PEER_KEYS)


def score_with_fallback(
    peer_records: DataFrame, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Score comparable records, adding the adjacent age bands to groups smaller than ``min_peers``.

    A record is ranked in its own group and replicated to each adjacent small group, so it is processed
    at most three times. ``widened`` marks the members of small groups.
    """
    comparable = filter_comparable(peer_records)
    band = col("age_bucket")
    is_small_group = col("count") < min_peers
    source_bands = when(is_small_group, sequence(band - 1, band + 1)).otherwise(
        array(band)
    )
    comparison_sets = (
        comparable.groupBy(*PEER_KEYS)
        .count()
        .withColumns({"widened": is_small_group, "_scored_band": band})
        .withColumn("age_bucket", explode(source_bands))
        .drop("count")
    )
    replicated = comparable.join(
        materialize(comparison_sets, "comparison-sets"), list(PEER_KEYS)
    )
    scored = add_peer_scores(
        replicated, ("year", "type", "size_bucket", "_scored_band")
    )
    return scored.filter(col("_scored_band") == band).drop("_scored_band")


def compute_percentile_trends(peer_records: DataFrame) -> DataFrame:
    """Compute each vehicle's yearly peer percentiles and their slope. A negative slope is a relative improvement."""
    history = col("history")
    return (
        add_peer_scores(filter_comparable(peer_records))
        .groupBy("entity_id")
        .agg(
            sort_array(collect_list(struct("year", "percentile_co2"))).alias("history"),
            snap_to_zero(regr_slope("percentile_co2", "year")).alias("slope"),
        )
        .select(
            "entity_id",
            history["year"].alias("years"),
            history["percentile_co2"].alias("percentiles"),
            element_at(history, -1)["percentile_co2"].alias("latest_percentile"),
            "slope",
        )
    )


def profile_peer_groups(peer_records: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation and exact quantiles of the metric per peer group."""
    comparable = filter_comparable(peer_records)
    std = when(F.min(METRIC) < F.max(METRIC), stddev_pop(METRIC)).otherwise(0.0)
    moments = comparable.groupBy(*PEER_KEYS).agg(
        count("*").alias("members"),
        avg(METRIC).alias("mean_co2_per_km"),
        std.alias("std_co2_per_km"),
    )
    return moments.join(
        group_quantiles(comparable, PEER_KEYS, METRIC, PROFILE_QUANTILES),
        list(PEER_KEYS),
    )
