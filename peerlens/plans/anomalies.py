"""Anomaly detection queries."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators.anomaly import (
    flag_against_autoregression,
    flag_against_history,
    flag_anomalies,
    flag_shifts_against_peers,
    peer_tail,
)
from peerlens.operators.benchmark import add_peer_scores, filter_comparable
from peerlens.operators.metrics import METRIC, filter_measured
from peerlens.plans.inputs import load_grouped_records, load_normalized_records
from peerlens.schemas import RECORD_KEY


def self_history_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records more than two standard deviations from the mean of the vehicle's previous three records."""
    flagged = flag_against_history(load_normalized_records(spark, data_dir))
    return flagged.select(
        *RECORD_KEY, METRIC, "rolling_mean", "rolling_std", "self_flag"
    )


def peer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the bottom or top 5% of their peer group."""
    return (
        add_peer_scores(filter_comparable(load_grouped_records(spark, data_dir)))
        .select(
            *RECORD_KEY,
            METRIC,
            "percentile_co2",
            "peer_count",
            peer_tail().alias("side")
        )
        .filter("side IS NOT NULL")
    )


def combined_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records that are outliers against both the vehicle's history and its peer group."""
    flagged = flag_anomalies(
        add_peer_scores(filter_measured(load_grouped_records(spark, data_dir)))
    )
    return flagged.select(*RECORD_KEY, "self_flag", "peer_flag", "anomaly")


def peer_adjusted_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag level shifts in a vehicle's CO2 per km relative to its peer group median."""
    return flag_shifts_against_peers(load_grouped_records(spark, data_dir))


def autoregressive_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records with large residuals under an AR(1) model fitted per vehicle type."""
    return flag_against_autoregression(load_normalized_records(spark, data_dir))
