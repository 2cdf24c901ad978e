"""The end-to-end fleet analysis pipeline and its derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, to_json

from peerlens.concurrency import run_concurrently
from peerlens.frames import repartition_by_row_count
from peerlens.models.clusters import NUM_CLUSTERS, SEED, fit_clusters
from peerlens.operators.anomaly import flag_anomalies
from peerlens.operators.benchmark import CLUSTER_KEYS, add_peer_scores, peer_scores
from peerlens.operators.buckets import PEER_KEYS, add_peer_groups
from peerlens.operators.fleets import rank_fleets, summarize_fleets
from peerlens.operators.history import (
    add_temporal_features,
    require_one_record_per_year,
)
from peerlens.operators.metrics import METRIC, normalize
from peerlens.operators.projection import project
from peerlens.operators.ranking import RANKINGS
from peerlens.operators.standing import add_rank_stats
from peerlens.sources.datasets import read_records
from peerlens.storage.scratch import scoped_scratch
from peerlens.storage.store import Store, add_audit_timestamps
from peerlens.workflows.merge import upsert

ANALYSIS_COLUMNS = (
    "entity_id",
    "year",
    "fuel_per_km",
    METRIC,
    "size_bucket",
    "age_bucket",
    "co2_per_km_lag1",
    "cluster",
    "percentile_co2",
    "zscore_co2",
    "rank_in_type",
    "rank_global",
)

# Maps analysis columns to their names in features_entity_year.
STORED_FEATURE_NAMES = {
    "zscore_co2": "zscore_co2_peer",
    "percentile_co2": "percentile_co2_peer",
    "co2_per_km_lag1": "co2_prev_1y",
    "cluster": "cluster_id",
}


def analyse_fleet(
    spark: SparkSession,
    source: str,
    within_clusters: bool = False,
    clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Compute metrics, buckets, the lagged metric, cluster, peer scores and ranks for each record with valid usage.

    Args:
        source: A store directory, a Parquet path, or a catalog table as ``table:<name>``.
        within_clusters: Define peer groups by cluster instead of by vehicle type and buckets.

    Raises:
        CoincidingEdges: If the sizes do not form four distinct buckets.
    """
    clustered = _add_peer_groups_and_clusters(
        normalize(read_records(spark, source)),
        strict=True,
        clusters=clusters,
        seed=seed,
    )
    peer_stats = peer_scores(CLUSTER_KEYS if within_clusters else PEER_KEYS)
    return add_temporal_features(
        add_rank_stats(clustered, METRIC, peer_stats, *RANKINGS)
    ).select(*ANALYSIS_COLUMNS)


def build_features(store: Store) -> DataFrame:
    """Overwrite features_entity_year with one row per stored record with valid usage."""
    with scoped_scratch(store.spark):
        scored = add_peer_scores(
            _add_peer_groups_and_clusters(normalize(store.entity_year.read()))
        )
        features = require_one_record_per_year(
            add_temporal_features(scored)
        ).withColumnsRenamed(STORED_FEATURE_NAMES)
        return store.features_entity_year.replace(
            add_audit_timestamps(features.drop("created_at"))
        )


def build_operator_years(store: Store) -> DataFrame:
    """Overwrite operator_year with fleet summaries. Fleet composition is serialized as JSON."""
    fleets = summarize_fleets(normalize(store.entity_year.read()))
    serialized_fleets = fleets.withColumn(
        "composition_vector", to_json("composition_vector")
    )
    return store.operator_year.replace(add_audit_timestamps(serialized_fleets))


def publish_scores(store: Store) -> None:
    """Score all vehicles and operators, and overwrite the four published tables queryable via ``Store.sql``."""
    with scoped_scratch(store.spark):
        _publish_peer_scores(store)
        _publish_anomalies_and_projections(store)


def refresh(store: Store, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the store, then recompute and publish the scores for all years.

    A full recompute is needed because new sizes shift the quartiles, which changes historical peer groups.
    Anomalies, projections and operator ranks are also refreshed if they were previously published.
    Every step is idempotent, so an interrupted job can simply be rerun.
    """
    upsert(store, feed)
    with scoped_scratch(store.spark):
        scores = _publish_peer_scores(store)
        if store.published_anomalies.exists():
            _publish_anomalies_and_projections(store)
    return scores


def _publish_peer_scores(store: Store) -> DataFrame:
    records = normalize(store.entity_year.read()).withColumn(
        "from_reports", isnotnull("submission_id")
    )
    return store.published_scores.replace(
        add_rank_stats(add_peer_groups(records), METRIC, peer_scores(), *RANKINGS)
    )


def _publish_anomalies_and_projections(store: Store) -> None:
    records = normalize(store.entity_year.read())
    scores = store.published_scores.read()
    row_count = scores.count()
    run_concurrently(
        lambda: store.published_anomalies.replace(
            flag_anomalies(repartition_by_row_count(scores, row_count, "entity_id"))
        ),
        lambda: store.published_projections.replace(
            project(repartition_by_row_count(records, row_count, "entity_id"))
        ),
        lambda: store.published_operator_ranks.replace(rank_fleets(records)),
    )


def _add_peer_groups_and_clusters(
    normalized: DataFrame,
    strict: bool = False,
    clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each record a rule-based peer group and a cluster from a newly fitted model."""
    with_peer_groups, model = run_concurrently(
        lambda: add_peer_groups(normalized, strict),
        lambda: fit_clusters(normalized, clusters=clusters, seed=seed),
    )
    return model.assign(with_peer_groups)
