"""Summary and lookup queries on the store's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from peerlens.frames import union_all
from peerlens.operators.inventory import (
    count_by,
    describe_coverage,
    describe_types,
    count_monthly_outcomes,
    summarize_store,
)
from peerlens.operators.metrics import nullify_non_finite
from peerlens.operators.sketches import estimate_fleet_counts
from peerlens.schemas import RECORD_COLUMNS, RECORD_KEY
from peerlens.sources.datasets import (
    read_dataset,
    create_store_with_external_records,
    create_working_copy,
)
from peerlens.workflows.analysis import publish_scores

RECORDS_BY_TYPE_AND_YEAR_SQL = "SELECT * FROM entity_year WHERE type = ? AND year = ?"
FIRST_RECORDS_BY_VEHICLE_SQL = (
    "SELECT * FROM entity_year WHERE entity_id = ? ORDER BY year LIMIT ?"
)
SCORES_BY_OPERATOR_SQL = """
    SELECT entity_id, year, operator_id, type, co2_per_km, percentile_co2, rank_in_type, rank_global, anomaly,
           target_year, forecast, rank_in_year AS operator_rank
    FROM entity_year
    LEFT JOIN published_operator_ranks USING (operator_id, year)
    LEFT JOIN published_scores USING (entity_id, year)
    LEFT JOIN published_anomalies USING (entity_id, year)
    LEFT JOIN (SELECT * FROM published_projections WHERE horizon = :horizon) USING (entity_id)
    WHERE operator_id = :operator_id
"""
SCORE_KEYS = {
    "published_scores": RECORD_KEY,
    "published_anomalies": RECORD_KEY,
    "published_projections": ["entity_id"],
}


def ingestion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row with totals, years covered, the 10 largest operators and the type distribution."""
    return summarize_store(
        read_dataset(spark, data_dir, "entity_year"),
        read_dataset(spark, data_dir, "upload_log"),
    )


def type_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count, average CO2 and average distance for each vehicle type."""
    return describe_types(read_dataset(spark, data_dir, "entity_year"))


def entity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vehicle's reported years, missing years and operators."""
    return describe_coverage(read_dataset(spark, data_dir, "entity_year"))


def fleet_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle and operator counts by type and year, with subtotals."""
    return estimate_fleet_counts(read_dataset(spark, data_dir, "entity_year"))


def upload_log_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, skipped and failed uploads and ingested rows per month."""
    return count_monthly_outcomes(read_dataset(spark, data_dir, "upload_log"))


def type_year_lookup(
    spark: SparkSession,
    data_dir: str,
    vehicle_type: str = "long-haul",
    year: int = 2023,
) -> DataFrame:
    """Return all records for a vehicle type and year using parameterized SQL."""
    records_df = create_store_with_external_records(spark, data_dir).sql(
        RECORDS_BY_TYPE_AND_YEAR_SQL, [vehicle_type, year]
    )
    return nullify_non_finite(records_df).select(RECORD_COLUMNS)


def entity_history_lookup(
    spark: SparkSession, data_dir: str, entity_id: str | None = None, limit: int = 5
) -> DataFrame:
    """Return a vehicle's earliest records, defaulting to the vehicle with the most records."""
    store = create_store_with_external_records(spark, data_dir)
    if entity_id is None and (
        top_entity := count_by(store.entity_year.read(), "entity_id").first()
    ):
        entity_id = top_entity.entity_id
    return nullify_non_finite(
        store.sql(FIRST_RECORDS_BY_VEHICLE_SQL, [entity_id, limit])
    ).select(RECORD_COLUMNS)


def published_scores_lookup(
    spark: SparkSession, data_dir: str, operator_id: str | None = None, horizon: int = 5
) -> DataFrame:
    """Publish all scores, then query one operator's records and scores, defaulting to the one with the most records."""
    store = create_store_with_external_records(spark, data_dir)
    publish_scores(store)
    if operator_id is None and (
        top_operator := count_by(store.entity_year.read(), "operator_id").first()
    ):
        operator_id = top_operator.operator_id
    return store.sql(
        SCORES_BY_OPERATOR_SQL,
        {"operator_id": operator_id, "horizon": horizon},
        SCORE_KEYS,
    )


def store_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, load it and clear its upload log, returning table row counts at each stage."""
    store = create_working_copy(spark, data_dir)
    counts_by_stage = {"empty": store.table_counts()}
    store.create()
    counts_by_stage["created"] = store.table_counts()
    for table_name in ("entity_year", "upload_log"):
        store.load(
            table_name, read_dataset(spark, data_dir, table_name), check_keys=False
        )
    store.create()
    counts_by_stage["loaded"] = store.table_counts()
    store.upload_log.clear()
    counts_by_stage["cleared"] = store.table_counts()
    return union_all(
        counts_df.select(lit(stage).alias("stage"), "*")
        for stage, counts_df in counts_by_stage.items()
    )
