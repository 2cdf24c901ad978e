"""Queries for vehicle peer benchmarks and rankings."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators.benchmark import (
    add_peer_scores,
    compute_percentile_trends,
    profile_peer_groups,
    score_with_fallback,
)
from peerlens.operators.metrics import METRIC
from peerlens.operators.neighbours import score_against_neighbours
from peerlens.operators.ranking import (
    TYPE_KEYS,
    add_ranks,
    rank_stable,
    get_top_and_bottom,
)
from peerlens.operators.sketches import estimate_peer_percentiles
from peerlens.plans.inputs import load_grouped_records, load_normalized_records
from peerlens.schemas import RECORD_KEY


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's percentile and z-score within its peer group (type, size, age and year)."""
    scored_df = add_peer_scores(load_grouped_records(spark, data_dir))
    return scored_df.select(
        *RECORD_KEY, METRIC, "peer_count", "percentile_co2", "zscore_co2"
    )


def peer_fallback_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peer scores, expanding groups of fewer than 20 records to include adjacent age buckets."""
    scored_df = score_with_fallback(load_grouped_records(spark, data_dir))
    return scored_df.select(
        *RECORD_KEY, "widened", "peer_count", "percentile_co2", "zscore_co2"
    )


def peer_percentile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer percentiles to within one point, from sketches and without sorting any record."""
    estimates_df = estimate_peer_percentiles(load_grouped_records(spark, data_dir))
    return estimates_df.select(*RECORD_KEY, METRIC, "peer_count", "percentile_co2")


def nearest_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record against its 20 nearest neighbours by size and age within the same type and year."""
    return score_against_neighbours(load_normalized_records(spark, data_dir))


def percentile_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's yearly peer percentiles and their regression slope."""
    return compute_percentile_trends(load_grouped_records(spark, data_dir))


def peer_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and exact quantiles of CO2 per km for each peer group."""
    return profile_peer_groups(load_grouped_records(spark, data_dir))


def entity_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's records within their type and across the fleet; rank 1 has the lowest CO2 per km."""
    ranked_df = add_ranks(load_normalized_records(spark, data_dir))
    return ranked_df.select(*RECORD_KEY, "type", METRIC, "rank_in_type", "rank_global")


def top_bottom_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 lowest and 10 highest vehicles by CO2 per km for each type and year, including ties."""
    top_bottom_df = get_top_and_bottom(
        load_normalized_records(spark, data_dir), TYPE_KEYS, METRIC
    )
    return top_bottom_df.select(
        "type", "year", "side", "entity_id", "operator_id", "rank", METRIC
    )


def stable_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicles with stable CO2 per km over three years, requiring at least 20 of them per type and year."""
    return rank_stable(load_normalized_records(spark, data_dir))
