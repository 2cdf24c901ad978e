"""Queries that benchmark operators by their fleets."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators.fleet_mix import find_nearest_fleets
from peerlens.operators.fleets import (
    get_top_and_bottom_operators,
    compute_fleet_composition,
    compare_with_similar_fleets,
    compare_with_whole_fleet,
)
from peerlens.plans.inputs import load_grouped_records, load_normalized_records


def operator_vs_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize peer percentiles and compare actual CO2 with that expected from peer rates, per operator and year."""
    return compare_with_whole_fleet(load_grouped_records(spark, data_dir))


def operator_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's vehicle and distance shares by vehicle type and size bucket."""
    return compute_fleet_composition(load_grouped_records(spark, data_dir))


def operator_similar_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's percentile among operators with the same main vehicle type and a similar share of it."""
    return compare_with_similar_fleets(load_normalized_records(spark, data_dir))


def operator_nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors by type composition, with their efficiency, for each operator and year."""
    return find_nearest_fleets(load_normalized_records(spark, data_dir))


def operator_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten operators per type and year, among those with at least three vehicles of that type."""
    return get_top_and_bottom_operators(load_normalized_records(spark, data_dir))
