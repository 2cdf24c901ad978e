"""Queries for peer groups learned by clustering rather than defined by rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from peerlens.models.clusters import (
    DEFAULT_CLUSTER_MODEL,
    USAGE_FEATURES,
    fit_clusters,
    refit_clusters,
    build_weighted_points,
)
from peerlens.operators.benchmark import CLUSTER_KEYS, add_peer_scores
from peerlens.operators.metrics import METRIC
from peerlens.plans.inputs import load_normalized_records
from peerlens.schemas import RECORD_KEY
from peerlens.storage.scratch import output_path


def cluster_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clusters with the default model and score each record within its cluster and year."""
    scored = add_peer_scores(
        DEFAULT_CLUSTER_MODEL.assign(load_normalized_records(spark, data_dir)),
        CLUSTER_KEYS,
    )
    return scored.select(*RECORD_KEY, "cluster", METRIC, "percentile_co2", "zscore_co2")


def peer_clusters_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a six-cluster model on size and age, and assign each record to a cluster."""
    records = load_normalized_records(spark, data_dir)
    model = fit_clusters(records)
    model.save(spark, f"{output_path(spark, 'peer-clusters')}/model.json")
    feature_cols = [
        zeroifnull(feature).cast("double").alias(f"point_{feature}")
        for feature in model.features
    ]
    return model.assign(records).select(
        *RECORD_KEY, *feature_cols, "cluster", *model.centre_columns()
    )


def usage_clusters_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a six-cluster model on standardized size, age and distance, and assign each record to a cluster."""
    records = load_normalized_records(spark, data_dir)
    model = fit_clusters(records, USAGE_FEATURES, standardize=True)
    model.save(spark, f"{output_path(spark, 'usage-clusters')}/model.json")
    return model.assign(records).select(*RECORD_KEY, "cluster", *model.centre_columns())


def peer_centres_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the default model with ten k-means iterations and return each cluster's centroid, member count and cost."""
    points = build_weighted_points(load_normalized_records(spark, data_dir))
    return refit_clusters(DEFAULT_CLUSTER_MODEL, points).describe(points)
