"""Tests for the data shuffled and written when publishing operator reports."""

from peerlens.operators.metrics import normalize
from peerlens.workflows.documents import publish_operator_reports
from tests.support.inputs import make_dataframe, make_record
from tests.support.plans import shuffled_columns, capture_write_plans
from tests.support.results import read_sheet_rows


def test_assessed_vehicles_are_shuffled_once_with_only_report_columns(spark, tmp_path):
    records = [
        make_record(f"v{i}", year, co2=float(i // 7))
        for i in range(25)
        for year in (2020, 2021)
    ]
    records += [make_record("v24", 2022), make_record("v24", 2021, operator_id="small")]
    normalized_df = normalize(make_dataframe(spark, "entity_year", records))
    limits_df = make_dataframe(spark, "emission_limits", [])
    with capture_write_plans(spark) as plans:
        reports_df = publish_operator_reports(
            normalized_df, limits_df, f"{tmp_path}/table", vehicles_per_part=10
        )

    (assessment_columns,) = [
        columns
        for plan in plans
        for columns in shuffled_columns(plan)
        if "anomaly" in columns
    ]
    assert not assessment_columns & {"created_at", "fuel", "zscore_co2", "limits"}
    reports = reports_df.orderBy("operator_id", "year", "part").collect()
    part_sizes = [(report.part, report.parts, report.vehicles) for report in reports]
    assert part_sizes == [(1, 3, 10), (2, 3, 10), (3, 3, 5)] * 2 + [(1, 1, 1)] * 2
    vehicle_rows = [
        row
        for report in reports[:3]
        for row in read_sheet_rows(report.content, "Vehicles")[1:]
    ]
    assert [float(row[3]) for row in vehicle_rows] == [i // 7 for i in range(25)]
    assert len({row[0] for row in vehicle_rows}) == 25
