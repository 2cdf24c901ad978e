"""Alerts for incoming reports that deviate from the vehicle's historical baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from peerlens.operators.anomaly import compute_prior_baselines, deviates_from_baseline
from peerlens.operators.metrics import METRIC, filter_measured, normalize
from peerlens.operators.submissions import ROW_KEY, storable_rows
from peerlens.schemas import BIGINT, DOUBLE, INT, RECORD_KEY, STRING, struct
from peerlens.storage.scratch import materialize
from peerlens.streaming.batches import for_each_batch
from peerlens.streaming.state import NUM_BUCKETS, BucketedState

ALERT_SCHEMA = struct(
    submission_id=BIGINT,
    row_no=INT,
    entity_id=STRING,
    year=INT,
    co2_per_km=DOUBLE,
    rolling_mean=DOUBLE,
    rolling_std=DOUBLE,
)


class HistoryAlerts:
    """Check reports against a snapshot of ``records`` taken at init. Streamed reports never update the baselines."""

    def __init__(
        self, records: DataFrame, state_dir: str, num_buckets: int = NUM_BUCKETS
    ):
        self._state = BucketedState(records.sparkSession, state_dir, num_buckets)
        history = filter_measured(normalize(records)).select(*RECORD_KEY, METRIC)
        self._history = self._state.index("history", history, "entity_id")
        self._alerts = self._state.table("alerts", ALERT_SCHEMA)

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return for_each_batch(
            feed,
            lambda batch_df, _: self.take(batch_df),
            self._state.checkpoint,
            trigger_interval,
        )

    def take(self, batch_df: DataFrame) -> None:
        """Append alerts for rows not already flagged, so that redeliveries and replays are idempotent."""
        reports = normalize(storable_rows(batch_df)).select(
            *ROW_KEY, *RECORD_KEY, METRIC
        )
        reports = materialize(self._state.with_bucket(reports, "entity_id"), "reports")
        affected_buckets = self._alerts.partitions_of(reports)
        baselines = materialize(
            compute_prior_baselines(reports, self._history.read(affected_buckets)),
            "baselines",
        )
        alerts = (
            reports.join(baselines, RECORD_KEY)
            .filter(deviates_from_baseline(METRIC))
            .distinct()
        )
        self._alerts.append(
            alerts.join(self._alerts.read(affected_buckets), ROW_KEY, "left_anti")
        )

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read().drop("bucket")
