"""Queries for per-record features and the tables derived from the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from peerlens.operators.buckets import add_peer_groups
from peerlens.operators.gap_fill import impute_records
from peerlens.operators.history import add_temporal_features, compute_history_trends
from peerlens.operators.metrics import METRIC
from peerlens.operators.sketches import estimate_size_buckets
from peerlens.plans.inputs import load_normalized_records
from peerlens.schemas import RECORD_COLUMNS, RECORD_KEY
from peerlens.sources.datasets import (
    dataset_path,
    read_dataset,
    read_for_parsing,
    create_store_with_external_records,
    create_working_copy,
)
from peerlens.workflows.analysis import (
    analyse_fleet,
    build_features,
    build_operator_years,
    refresh,
)


def normalized_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fuel and CO2 per km for each record with positive distance and fuel."""
    columns = ("operator_id", "type", "fuel_per_km", METRIC, "km_per_year")
    return load_normalized_records(spark, data_dir).select(*RECORD_KEY, *columns)


def size_age_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a size quartile, age bucket and peer group. Fail on duplicate size bucket edges."""
    grouped = add_peer_groups(load_normalized_records(spark, data_dir), strict=True)
    return grouped.select(*RECORD_KEY, "size_bucket", "age_bucket", "peer_group")


def size_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate size bucket edges from a quantile sketch and return them with exact record counts per bucket."""
    return estimate_size_buckets(load_normalized_records(spark, data_dir))


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag, three-year rolling mean and three-year trend of each vehicle's CO2 per km."""
    columns = (
        METRIC,
        "co2_per_km_lag1",
        "window_points",
        "rolling_mean_3y",
        "trend_co2_3y",
    )
    return add_temporal_features(load_normalized_records(spark, data_dir)).select(
        *RECORD_KEY, *columns
    )


def entity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and slope of CO2 per km over each vehicle's full history."""
    return compute_history_trends(load_normalized_records(spark, data_dir))


def entity_year_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored records, with nulls imputed from the column median or mode."""
    return impute_records(read_dataset(spark, data_dir, "entity_year")).select(
        *RECORD_COLUMNS, "filled_cells"
    )


def fleet_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis: metrics, buckets, lagged value, cluster, peer scores and ranks."""
    return analyse_fleet(spark, dataset_path(data_dir, "entity_year"))


def features_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store's features table and read it back."""
    return build_features(create_store_with_external_records(spark, data_dir)).drop(
        "created_at"
    )


def operator_year_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store's operator-year table of fleet size, efficiency and type composition, and read it back."""
    operator_years = build_operator_years(
        create_store_with_external_records(spark, data_dir)
    ).drop("created_at")
    return operator_years.withColumn(
        "composition_vector", from_json("composition_vector", "map<string,double>")
    )


def annual_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the submitted rows into the store, then recompute and publish percentiles and ranks for all years."""
    return refresh(
        create_working_copy(spark, data_dir, "entity_year"),
        read_for_parsing(spark, data_dir, "report_rows"),
    )
