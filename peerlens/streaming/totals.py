"""Yearly totals per operator, updated incrementally from the stream of report rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from peerlens.operators.metrics import has_usage
from peerlens.operators.submissions import (
    join_stored_records,
    get_latest_records,
    supersedes_stored,
)
from peerlens.schemas import (
    BIGINT,
    DOUBLE,
    FLEET_KEY,
    INT,
    RECORD_KEY,
    STRING,
    TIMESTAMP,
    struct,
)
from peerlens.storage.scratch import materialize
from peerlens.streaming.batches import for_each_batch
from peerlens.streaming.state import NUM_BUCKETS, BucketedState

# The latest report per vehicle and year. operator_id is null if the report counts toward no operator's total.
CONTRIBUTION_SCHEMA = struct(
    entity_id=STRING,
    year=INT,
    received_at=TIMESTAMP,
    submission_id=BIGINT,
    row_no=INT,
    operator_id=STRING,
    km=DOUBLE,
    co2=DOUBLE,
    former_operator_id=STRING,
    batch_number=BIGINT,
)
MEASURE_FIELDS = {"fleet_size": BIGINT, "total_km": DOUBLE, "total_co2": DOUBLE}
TOTAL_SCHEMA = struct(
    operator_id=STRING,
    year=INT,
    **MEASURE_FIELDS,
    parts=ArrayType(struct(vehicle_bucket=INT, **MEASURE_FIELDS))
)

_SUBTOTAL_KEY = [*FLEET_KEY, "vehicle_bucket"]


class OperatorTotals:
    """Maintain operator totals in which a corrected report supersedes the original.

    Each total stores one subtotal per vehicle bucket, and a batch recomputes the subtotals it affects.
    Subtracting old values would accumulate floating-point error, especially when an extreme value is retracted.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, num_buckets: int = NUM_BUCKETS
    ):
        self._state = BucketedState(spark, state_dir, num_buckets)
        self._contributions = self._state.table(
            "contributions", CONTRIBUTION_SCHEMA, RECORD_KEY
        )
        self._totals = self._state.table("totals", TOTAL_SCHEMA, FLEET_KEY)

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return for_each_batch(feed, self.take, self._state.checkpoint, trigger_interval)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's contributions, then update the totals. Both steps are idempotent."""
        incoming = materialize(
            self._state.with_bucket(get_latest_records(batch_df), "entity_id"),
            "incoming-records",
        )
        affected_buckets = self._contributions.partitions_of(incoming)
        self._contributions.merge(
            _get_changed_contributions(
                incoming, self._contributions.read(affected_buckets), batch_id
            )
        )

        subtotals = _recompute_affected_subtotals(
            self._contributions.read(affected_buckets), batch_id
        )
        subtotals = materialize(
            self._state.with_bucket(subtotals, *FLEET_KEY), "fleet-parts"
        )
        self._totals.merge(
            _merge_subtotals(
                subtotals, self._totals.read(self._totals.partitions_of(subtotals))
            )
        )

    def read(self) -> DataFrame:
        """Return the totals for all non-empty fleets."""
        efficiency = try_divide("total_co2", "total_km").alias("weighted_efficiency")
        return (
            self._totals.read()
            .filter("fleet_size > 0")
            .select(*FLEET_KEY, *MEASURE_FIELDS, efficiency)
        )


def _get_changed_contributions(
    incoming: DataFrame, contributions: DataFrame, batch_id: int
) -> DataFrame:
    updates = join_stored_records(incoming, contributions, "operator_id").filter(
        supersedes_stored()
    )
    return updates.withColumns(
        {
            "operator_id": when(has_usage(), col("operator_id")),
            "former_operator_id": col("stored.operator_id"),
            "batch_number": lit(batch_id),
        }
    )


def _recompute_affected_subtotals(contributions: DataFrame, batch_id: int) -> DataFrame:
    contributions = contributions.withColumnRenamed("bucket", "vehicle_bucket")
    operator_ids = explode(array_compact(array("operator_id", "former_operator_id")))
    changed_rows = contributions.filter(col("batch_number") == batch_id).withColumn(
        "operator_id", operator_ids
    )
    affected_keys = materialize(
        changed_rows.select(_SUBTOTAL_KEY).distinct(), "touched-parts"
    )
    subtotals = (
        contributions.join(affected_keys, _SUBTOTAL_KEY, "left_semi")
        .groupBy(_SUBTOTAL_KEY)
        .agg(
            count("*").alias("fleet_size"),
            F.sum("km").alias("total_km"),
            F.sum("co2").alias("total_co2"),
        )
    )
    return affected_keys.join(subtotals, _SUBTOTAL_KEY, "left").fillna(
        {"fleet_size": 0}
    )


def _merge_subtotals(subtotals: DataFrame, totals: DataFrame) -> DataFrame:
    existing_subtotals = totals.join(subtotals, FLEET_KEY, "left_semi").select(
        *FLEET_KEY, "bucket", inline("parts")
    )
    merged_subtotals = existing_subtotals.join(
        subtotals, _SUBTOTAL_KEY, "left_anti"
    ).unionByName(subtotals)
    subtotal_array = collect_list(F.struct("vehicle_bucket", *MEASURE_FIELDS)).alias(
        "parts"
    )
    return merged_subtotals.groupBy(*FLEET_KEY, "bucket").agg(
        subtotal_array, *[F.sum(measure).alias(measure) for measure in MEASURE_FIELDS]
    )
