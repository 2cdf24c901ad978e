"""Daily volume and data quality metrics for the stream of report rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, to_date, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from peerlens.frames import union_all
from peerlens.operators.submissions import ROW_KEY, has_critical_values, parse_feed
from peerlens.schemas import BIGINT, DATE, struct
from peerlens.storage.table import Table
from peerlens.streaming.batches import for_each_batch

# Maps each null-count metric to the parsed column it checks.
NULL_COUNT_COLUMNS = {
    "null_entity_name": "entity_id",
    "null_year": "year",
    "null_co2": "co2",
    "null_km": "km",
}
COUNT_COLUMNS = (
    "deliveries",
    "distinct_rows",
    "submissions",
    "storable_rows",
    *NULL_COUNT_COLUMNS,
)

DAILY_COUNTS_SCHEMA = struct(day=DATE, **dict.fromkeys(COUNT_COLUMNS, BIGINT))


class IntakeQualityMonitor:
    """Maintain daily counts. A redelivered row increments only ``deliveries``, however late it arrives.

    Deduplication state for rows and submissions is in Spark's state store, so each batch looks up only its own keys.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self._checkpoint = f"{state_dir}/checkpoint"
        self._daily = Table(spark, f"{state_dir}/daily_counts", DAILY_COUNTS_SCHEMA)

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        counts = daily_counts(feed)
        return for_each_batch(
            counts,
            lambda batch_df, _: self._daily.replace(batch_df),
            self._checkpoint,
            trigger_interval,
            "complete",
        )

    def read(self) -> DataFrame:
        """Return the current daily counts."""
        return self._daily.read()


def daily_counts(feed: DataFrame) -> DataFrame:
    """Compute daily volume and data quality counts for a streaming or batch feed."""
    flags = {
        "storable_rows": has_critical_values(),
        **{name: isnull(column) for name, column in NULL_COUNT_COLUMNS.items()},
    }
    dated_rows = feed.withColumn("day", to_date("received_at"))
    flagged_rows = parse_feed(dated_rows).select(
        *ROW_KEY, "day", *[flag.cast("int").alias(name) for name, flag in flags.items()]
    )
    increments = [
        dated_rows.selectExpr("day", "1 AS deliveries"),
        flagged_rows.dropDuplicates(ROW_KEY).withColumn("distinct_rows", lit(1)),
        dated_rows.select("day", "submission_id")
        .dropDuplicates()
        .withColumn("submissions", lit(1)),
    ]
    return (
        union_all(increments)
        .groupBy("day")
        .agg(*[zeroifnull(F.sum(column)).alias(column) for column in COUNT_COLUMNS])
    )
