"""Queries that replay a full dataset through a streaming job, with restarts, and return its stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators.metrics import nullify_non_finite
from peerlens.schemas import RECORD_COLUMNS
from peerlens.sources.datasets import (
    read_aliases,
    read_dataset,
    read_for_parsing,
    create_working_copy,
)
from peerlens.sources.reports import CsvReader
from peerlens.storage.scratch import output_path
from peerlens.streaming.alerts import HistoryAlerts
from peerlens.streaming.file_intake import FileIntake
from peerlens.streaming.quality import IntakeQualityMonitor
from peerlens.streaming.replay import replay
from peerlens.streaming.totals import OperatorTotals
from peerlens.streaming.upsert import start_upsert


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and stage new report files, deduplicated by content, and return each report with its copy count."""
    reader = CsvReader(read_aliases(spark, data_dir))
    intake = FileIntake(
        reader,
        read_dataset(spark, data_dir, "upload_log"),
        output_path(spark, "file-intake"),
    )
    replay(read_for_parsing(spark, data_dir, "report_files"), intake.start)
    return intake.contents()


def stream_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream containing late, duplicate and corrected rows, and return the stored records."""
    store = create_working_copy(spark, data_dir, "entity_year")
    replay(
        read_for_parsing(spark, data_dir, "report_rows"), partial(start_upsert, store)
    )
    return nullify_non_finite(store.entity_year.read()).select(
        *RECORD_COLUMNS, "submission_id"
    )


def stream_operator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream into yearly operator totals, retracting values superseded by corrections."""
    totals = OperatorTotals(spark, output_path(spark, "operator-totals"))
    replay(read_for_parsing(spark, data_dir, "report_rows"), totals.start)
    return totals.read()


def stream_history_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each incoming report that deviates from its vehicle's stored history."""
    alerts = HistoryAlerts(
        read_dataset(spark, data_dir, "entity_year"),
        output_path(spark, "history-alerts"),
    )
    replay(read_for_parsing(spark, data_dir, "report_rows"), alerts.start)
    return alerts.read()


def stream_intake_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a stream's daily volume and null counts, deduplicating redelivered rows."""
    monitor = IntakeQualityMonitor(spark, output_path(spark, "intake-quality"))
    replay(read_for_parsing(spark, data_dir, "report_rows"), monitor.start)
    return monitor.read()
