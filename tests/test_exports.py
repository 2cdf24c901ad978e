import json
from pathlib import Path

import pytest

from peerlens.operators.metrics import normalize
from peerlens.plans.exports import operator_report_documents
from peerlens.plans.inputs_sql import ANOMALY_CTES, FLEET_CTES
from peerlens.workflows.documents import publish_operator_reports, save_as_files
from peerlens.workflows.exports import (
    export_annual_reports,
    export_operators,
    export_vehicles,
)
from tests.support.inputs import make_dataframe, make_record
from tests.support.results import (
    assert_same_rows,
    read_sheet_rows,
    collect_sorted_values,
)


def make_normalized_df(spark, records):
    return normalize(make_dataframe(spark, "entity_year", records))


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    ids = ["a,b", 'say "hi"', '"', "two\nlines", "cr\r\nlf", "cr\r"]
    ids += [" padded\t", " ", "", "\xc5se", "#1", "a\\", "null"]
    records = [
        make_record(i, operator_id=operator_id, co2=(i + 1) / 7e5)
        for i, operator_id in enumerate(ids)
    ]
    exported_df = export_annual_reports(
        make_normalized_df(spark, records), str(tmp_path)
    )
    assert collect_sorted_values(exported_df, "total_co2", "operator_id") == [
        (row["co2"], row["operator_id"]) for row in records
    ]


def test_reexporting_a_year_overwrites_only_its_partition(spark, tmp_path):
    def export(co2, years=None):
        records = [make_record("a", year, co2=co2) for year in (2020, 2021, 2022)]
        return export_annual_reports(
            make_normalized_df(spark, records), str(tmp_path), years
        )

    export(1.0)
    exported_rows = collect_sorted_values(
        export(5.0, [2021]), "year", "total_co2", "previous_rank"
    )
    assert exported_rows == [(2020, 1.0, None), (2021, 5.0, 1), (2022, 1.0, 1)]
    assert sorted(partition_dir.name for partition_dir in tmp_path.glob("**/*/")) == [
        "year=2020",
        "year=2021",
        "year=2022",
    ]
    assert collect_sorted_values(
        spark.read.csv(str(tmp_path), header=True), "total_co2"
    ) == ["1.0", "1.0", "5.0"]
    assert (
        next(tmp_path.glob("year=2020/*.csv"))
        .read_text()
        .startswith("operator_id,vehicles,")
    )


def test_rerun_overwrites_all_exports_without_stale_rows(spark, tmp_path):
    for name, year in [("old", 2019), ("new", 2020)]:
        df = make_normalized_df(spark, [make_record(name, year, operator_id=name)])
        export_vehicles(df, f"{tmp_path}/vehicles")
        export_operators(
            df, make_dataframe(spark, "emission_limits", []), f"{tmp_path}/operators"
        )
        export_annual_reports(df, f"{tmp_path}/reports")
    assert collect_sorted_values(
        spark.read.json(f"{tmp_path}/vehicles"), "entity_id"
    ) == ["new"]
    assert collect_sorted_values(
        spark.read.json(f"{tmp_path}/operators"), "operator_id"
    ) == ["new"]
    assert collect_sorted_values(
        spark.read.csv(f"{tmp_path}/reports", header=True), "operator_id", "year"
    ) == [("new", 2020)]


def test_json_export_includes_null_fields(spark, tmp_path):
    export_vehicles(
        make_normalized_df(spark, [make_record("a", type=None)]), str(tmp_path)
    )
    (line,) = "".join(file.read_text() for file in tmp_path.glob("*.json")).splitlines()
    null_fields = {"percentile": None, "peer_group": None}
    assert json.loads(line) == {
        "entity_id": "a",
        "year": 2020,
        **null_fields,
        "anomaly_flag": False,
        "forecast": [],
    }


def test_operator_workbooks_contain_each_vehicle_once(spark, tmp_path):
    def read_rows(path: Path, sheet_name: str):
        return read_sheet_rows(path.read_bytes(), sheet_name)

    operator = "../A&B <1>"
    records = [make_record(f"v{i}", co2=float(i + 10)) for i in range(30)]
    records += [
        make_record("own", year, operator_id=operator, co2=co2)
        for year, co2 in [(2019, 1.0), (2020, 2.0)]
    ]
    limits_df = make_dataframe(
        spark,
        "emission_limits",
        [{"type": "tanker", "from_year": 2020, "max_co2_per_km": 4.5}],
    )
    documents_df = publish_operator_reports(
        make_normalized_df(spark, records),
        limits_df,
        f"{tmp_path}/table",
        vehicles_per_part=10,
    )
    assert save_as_files(documents_df, f"{tmp_path}/files") == 5

    part_paths = sorted(tmp_path.glob("files/2020/report-acme-*.xlsx"))
    vehicle_ids = [
        row[0]
        for part_path in part_paths
        for row in read_rows(part_path, "Vehicles")[1:]
    ]
    assert len(part_paths) == 3 and vehicle_ids == [f"v{i}" for i in range(30)]
    (report_path,) = tmp_path.glob("files/2020/report-___A_B__1_-*.xlsx")
    vehicle = dict(zip(*read_rows(report_path, "Vehicles")))
    assert read_rows(report_path, "Summary")[0] == ["Operator", operator]
    assert float(vehicle["Peer percentile"]) == pytest.approx(1 / 31)
    assert [
        vehicle[header]
        for header in ("Rank overall", "CO2 per km in 3 years", "Over the limit from")
    ] == [
        "1",
        "5.0",
        "2023",
    ]


def test_full_dataset_workbooks_match_reference_scores(spark, data_dir, duck):
    actual_rows = []
    for document in operator_report_documents(spark, data_dir).collect():
        headers, *rows = read_sheet_rows(document.content, "Vehicles")
        for row in rows:
            cells = {header: cell for header, cell in zip(headers, row) if cell}
            actual_rows.append(
                {
                    "operator_id": document.operator_id,
                    "year": document.year,
                    "entity_id": cells["Vehicle"],
                    "rank_global": int(cells["Rank overall"]),
                    "anomaly": cells["Anomaly"] == "1",
                    "percentile_co2": (
                        float(cells["Peer percentile"])
                        if "Peer percentile" in cells
                        else None
                    ),
                }
            )
    reference_sql = f"WITH {FLEET_CTES}, {ANOMALY_CTES} SELECT {', '.join(actual_rows[0])} FROM flagged WHERE operator_id IS NOT NULL"
    assert_same_rows(actual_rows, duck.sql(reference_sql))
