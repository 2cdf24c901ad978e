import hashlib
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from peerlens.schemas import REPORT_ROWS
from peerlens.sources.landing import read_upload_stream
from peerlens.sources.reports import CsvReader
from peerlens.storage.table import Table
from peerlens.streaming.alerts import HistoryAlerts
from peerlens.streaming.file_intake import FileIntake
from peerlens.streaming.quality import IntakeQualityMonitor
from peerlens.streaming.totals import OperatorTotals
from tests.support.inputs import make_dataframe, make_record, make_submission_row
from tests.support.results import collect_sorted_values

REPORT = b"entity name,year,co2,km\nA,2020,1,1\nB,2020,,1"


@contextmanager
def fail_before_write_to(table_name):
    """Fail a batch just before it writes to the given table, allowing earlier writes to succeed."""
    original_write = Table._write

    def write_or_fail(table, *args):
        if table.path.endswith(table_name):
            raise RuntimeError("stopped on purpose")
        return original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Table, "_write", write_or_fail)
        yield


def test_corrections_reassign_and_remove_vehicles_idempotently_after_failure(
    spark, tmp_path
):
    totals = OperatorTotals(spark, str(tmp_path))
    first_batch = [
        make_submission_row(1, "stays", co2="0.1"),
        make_submission_row(2, "moves", co2="1e20"),
        make_submission_row(3, "goes", operator_id="x"),
    ]
    totals.take(make_dataframe(spark, "report_rows", first_batch), 0)
    second_batch = [
        make_submission_row(4, "moves", day=1, operator_id="other", co2="7"),
        make_submission_row(5, "goes", day=1, km="0"),
        make_submission_row(6, "stays", day=-1, co2="99"),
    ]
    with fail_before_write_to("totals"):
        totals.take(make_dataframe(spark, "report_rows", second_batch), 1)
    for _ in range(2):
        totals.take(make_dataframe(spark, "report_rows", second_batch), 1)
        fleets = collect_sorted_values(
            totals.read(), "operator_id", "fleet_size", "total_co2"
        )
        assert fleets == [("acme", 1, 0.1), ("other", 1, 7.0)]


def test_daily_counts_deduplicate_batches_and_rows_and_update_state_incrementally(
    spark, tmp_path
):
    monitor = IntakeQualityMonitor(spark, f"{tmp_path}/quality")

    def append_and_run_stream(*rows):
        if rows:
            make_dataframe(spark, "report_rows", rows).coalesce(1).write.parquet(
                f"{tmp_path}/feed", "append"
            )
        query = monitor.start(
            spark.readStream.schema(REPORT_ROWS).parquet(f"{tmp_path}/feed")
        )
        query.awaitTermination()
        return query.lastProgress

    append_and_run_stream(*[make_submission_row(1, "a", row_no=-i) for i in range(100)])
    with fail_before_write_to("daily_counts"):
        append_and_run_stream(
            make_submission_row(1, "a", row_no=0),
            make_submission_row(1, None, row_no=2),
            make_submission_row(2, "b", km="-"),
        )
    assert sorted(
        state.numRowsUpdated for state in append_and_run_stream().stateOperators
    ) == [1, 1, 2]
    counts = collect_sorted_values(
        monitor.read(),
        "deliveries",
        "distinct_rows",
        "submissions",
        "storable_rows",
        "null_km",
    )
    assert counts == [(103, 102, 2, 100, 1)]


def test_content_is_staged_once_across_restarts_regardless_of_filename_or_mtime(
    spark, tmp_path
):
    intake = FileIntake(
        CsvReader(), make_dataframe(spark, "upload_log", []), f"{tmp_path}/intake"
    )
    first_batch = make_dataframe(
        spark, "report_files", [{"file_id": 1, "filepath": "a.csv", "content": REPORT}]
    )
    with fail_before_write_to("contents"):
        intake.take(first_batch)
    intake.take(first_batch)

    (tmp_path / "landing/_late").mkdir(parents=True)
    # The unreadable file content is synthetic.
    for name, content in {
        "not text.csv": b"\xff",
        "_late/_old copy.csv": REPORT,
        ".empty.csv": b"",
    }.items():
        (tmp_path / "landing" / name).write_bytes(content)
        if "old" in name:
            os.utime(tmp_path / "landing" / name, (0, 0))
        intake.start(
            read_upload_stream(spark, f"{tmp_path}/landing")
        ).awaitTermination()
    contents = collect_sorted_values(
        intake.contents(), "status", "copies", "rows_parsed", "rows_staged"
    )
    assert contents == [
        ("invalid", 1, 0, 0),
        ("unreadable", 1, 0, 0),
        ("valid", 2, 2, 1),
    ]
    assert collect_sorted_values(intake.staged_rows(), "entity_name") == ["A"]


def test_alerts_are_written_exactly_once_across_restarts(spark, tmp_path):
    entity_id = hashlib.md5(b"a").hexdigest()[:12]
    history = [
        make_record(entity_id, year, co2=co2)
        for year, co2 in {2016: 1.0, 2017: 2.0, 2019: 3.0, 2020: 50.0}.items()
    ]
    spike_row = make_submission_row(1, "a", co2="9")
    normal_row = make_submission_row(2, "a")
    short_history_row = make_submission_row(3, "a", year="2019", co2="9")
    for batch in (
        [spike_row, normal_row, short_history_row],
        [spike_row, make_submission_row(4, "a", co2="8")],
    ):
        make_dataframe(spark, "report_rows", batch).write.parquet(
            f"{tmp_path}/feed", "append"
        )
        alerts = HistoryAlerts(
            make_dataframe(spark, "entity_year", history), f"{tmp_path}/alerts"
        )
        alerts.start(
            spark.readStream.schema(REPORT_ROWS).parquet(f"{tmp_path}/feed")
        ).awaitTermination()
    assert collect_sorted_values(
        alerts.read(), "submission_id", "rolling_mean", "rolling_std"
    ) == [(1, 2.0, 1.0), (4, 2.0, 1.0)]
