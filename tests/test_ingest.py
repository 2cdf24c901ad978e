import pytest
from pyspark.sql.functions import spark_partition_id

from peerlens.operators.inventory import count_outcomes
from peerlens.operators.sheets import RECORDS_PER_CHUNK, list_unreadable, parse_rows
from peerlens.schemas import RECORD_COLUMNS
from peerlens.sources.landing import UNREADABLE_FILE_MESSAGE, read_uploads
from peerlens.sources.reports import CsvReader, WorkbookReader
from peerlens.storage.store import Store
from peerlens.workflows.ingest import ingest, store_records
from tests.support.inputs import make_text_rows_xml, make_xlsx
from tests.support.results import assert_same_rows, collect_sorted_values

HEADER = "Entity Name,year,CO2,distance\n"

# Uploads in processing order, each with its expected status. The errors are synthetic.
UPLOADS = {
    "a first.csv": (f"{HEADER}A,2020,1,1\nB,2020,1,1\nno figures,2020,,", "success"),
    "b clash.csv": (f"{HEADER}B,2020,2,2\nC,2020,2,2", "error"),
    "c clash with a loser.CSV": (f"{HEADER}C,2020,3,3", "success"),
    "d copy [1] 100%.txt": (f"{HEADER}C,2020,3,3", "skipped"),
    "e wrong suffix.bak": (f"{HEADER}D,2020,4,4", "error"),
    "f its right copy.csv": (f"{HEADER}D,2020,4,4", "success"),
    "g repeat.csv": (f"{HEADER}E,2020,5,5\nE,2020.0,5,5", "error"),
    "h fraction.csv": (f"{HEADER}F,2020,6,6\n,2020.5,,", "error"),
    "i blank column.csv": (f"{HEADER}G,2020,N/A,7", "validation_failed"),
    "j empty.csv": ("", "validation_failed"),
    "k two fuels.csv": ("fuel,fuel_kl\n1,\n,2", "error"),
    "l own ids.csv": (
        "km,entity_id,km,period,co2,company name\n,id 8,8,2021,8,H\n,,9,2021,9,I",
        "success",
    ),
    "m nothing storable.csv": (f"{HEADER}J,FY2020,1,1", "success"),
    "n nothing storable.csv": (f"{HEADER}J,FY2020,1,1", "skipped"),
    "o/nested copy.csv": (f"{HEADER}D,2020,4,4", "skipped"),
}


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    for name, (text, _) in UPLOADS.items():
        (landing_dir / name).parent.mkdir(exist_ok=True)
        (landing_dir / name).write_text(text)
    return str(landing_dir)


@pytest.fixture(scope="module")
def unbroken(spark, landing, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    return store, ingest(store, landing, CsvReader())


def collect_statuses(outcomes):
    return [
        status for _, status in collect_sorted_values(outcomes, "file_id", "status")
    ]


def contents(store):
    return store.entity_year.read().select(
        *RECORD_COLUMNS, "file_id"
    ), store.upload_log.read().drop("uploaded_at")


def make_uploads(spark, filepath, *file_contents):
    rows = [
        (file_id, filepath, content) for file_id, content in enumerate(file_contents)
    ]
    return spark.createDataFrame(
        rows, "file_id bigint, filepath string, content binary"
    )


def test_each_file_is_ingested_atomically(unbroken):
    store, outcomes = unbroken
    assert collect_statuses(outcomes) == [status for _, status in UPLOADS.values()]
    assert collect_sorted_values(store.entity_year.read(), "km", "file_id") == [
        (1.0, 1),
        (1.0, 1),
        (3.0, 3),
        (4.0, 6),
        (8.0, 12),
    ]
    assert collect_sorted_values(
        store.entity_year.read().where("year = 2021"), "entity_id"
    ) == ["id 8"]
    assert (
        store.entity_year.read()
        .where("created_at IS NULL OR updated_at IS NULL")
        .isEmpty()
    )
    assert collect_sorted_values(
        count_outcomes(outcomes), "successful", "skipped", "failed"
    ) == [(5, 3, 7)]
    assert all(table.exists() for table in store.tables.values())


def test_upload_log_records_first_attempt_per_distinct_content(unbroken):
    log_df = unbroken[0].upload_log.read()
    assert (
        "".join(name[0] for name in collect_sorted_values(log_df, "filename"))
        == "abceghijklm"
    )
    assert log_df.where(
        "(status = 'success') != (error_message IS NULL) OR uploaded_at IS NULL"
    ).isEmpty()


def test_ingest_is_idempotent(unbroken, landing):
    store, _ = unbroken
    before = contents(store)
    rerun_statuses = collect_statuses(ingest(store, landing, CsvReader()))
    assert "success" not in rerun_statuses and rerun_statuses.count("skipped") == 9
    for after_df, before_df in zip(contents(store), before):
        assert_same_rows(after_df, before_df)


@pytest.mark.parametrize("files_before_the_stop", [2, len(UPLOADS)])
def test_resumed_ingest_matches_uninterrupted_run(
    spark, store, unbroken, landing, files_before_the_stop
):
    store_records(
        store,
        read_uploads(spark, landing).where(f"file_id <= {files_before_the_stop}"),
        CsvReader(),
    )
    assert store.upload_log.read().isEmpty() and not store.entity_year.read().isEmpty()
    ingest(store, landing, CsvReader())
    for resumed_df, expected_df in zip(contents(store), contents(unbroken[0])):
        assert_same_rows(resumed_df, expected_df)


def test_path_list_sets_order_and_known_content_can_be_retried(store, landing):
    names = [
        "b clash.csv",
        "a first.csv",
        "absent.csv",
        "b clash.csv",
        *["m nothing storable.csv"] * 2,
    ]
    outcomes = ingest(
        store, [f"{landing}/{name}" for name in names], CsvReader(), skip_known=False
    )
    assert collect_statuses(outcomes) == [
        "success",
        "error",
        "error",
        "error",
        "success",
        "success",
    ]
    assert collect_sorted_values(outcomes.where("file_id = 3"), "error_message") == [
        UNREADABLE_FILE_MESSAGE
    ]


def test_path_list_handles_special_characters_and_empty_or_missing_files(
    spark, landing
):
    names = ["d copy [1] 100%.txt", "j empty.csv", "absent.csv"]
    uploads = collect_sorted_values(
        read_uploads(spark, [f"{landing}/{name}" for name in names]),
        "file_id",
        "content",
    )
    assert uploads == [(1, UPLOADS[names[0]][0].encode()), (2, b""), (3, None)]
    assert collect_sorted_values(
        read_uploads(spark, [f"{landing}/absent.csv"]), "content"
    ) == [None]


def test_ingests_hidden_and_large_files(spark, store, tmp_path):
    names = [".dot.csv", "_2024 return.csv", "_late/year=1/b.csv", "a.csv"]
    for name, row_count in zip(names, [1, 2, 3, 20_000]):
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(
            HEADER + "".join(f"{name} {i},2020,1,1\n" for i in range(row_count))
        )
    outcomes = ingest(store, f"{tmp_path}/in", CsvReader()).orderBy("file_id").collect()
    assert [row.filepath.partition("/in/")[2] for row in outcomes] == names
    assert [row.rows_ingested for row in outcomes] == [1, 2, 3, 20_000]
    assert (outcomes[0].columns_found, outcomes[0].validation_errors) == (
        ["entity_name", "year", "co2", "km"],
        [],
    )
    hidden_file = tmp_path / "in" / names[1]
    assert (
        collect_sorted_values(
            read_uploads(spark, [str(hidden_file), f"file:{hidden_file}"]), "content"
        )
        == [hidden_file.read_bytes()] * 2
    )


@pytest.mark.parametrize(
    "reader", [CsvReader(skip_records=2), CsvReader(detect_header=True)]
)
def test_skips_title_lines_before_header(spark, reader):
    sheets = reader.sheets(
        make_uploads(
            spark, "a.csv", f"Yearly return\n\n{HEADER}\nA,2020,1,2".encode(), b""
        )
    )
    assert collect_sorted_values(parse_rows(sheets), "row_no", "entity_name", "km") == [
        (2, "A", 2.0)
    ]


def test_large_file_is_parsed_in_parallel_with_file_level_column_detection(spark):
    row_count = 6 * RECORDS_PER_CHUNK
    text = "km,co2,fuel\n" + "\n".join(str(i) for i in range(1, row_count + 1)) + ",5"
    sheets = CsvReader().sheets(make_uploads(spark, "a.csv", text.encode()))
    parsed_pdf = parse_rows(sheets).withColumn("task", spark_partition_id()).toPandas()
    assert collect_sorted_values(sheets, "columns_found") == [["km", "co2"]]
    assert (
        sorted(parsed_pdf["row_no"]) == list(range(1, row_count + 1))
        and (parsed_pdf["row_no"] == parsed_pdf["km"]).all()
    )
    assert parsed_pdf["task"].nunique() > 2


def test_unreadable_files_are_listed_with_reason(spark):
    # The invalid file contents are synthetic.
    sheets = CsvReader().sheets(
        make_uploads(spark, "a.csv", b"\xff", b"mass,size\n1,2", b"mass,size\n1,")
    )
    reasons = collect_sorted_values(list_unreadable(sheets), "file_id", "reason")
    assert reasons == [
        (0, "The content is not UTF-8 text"),
        (1, "More than one column stands for size"),
    ]


def test_explicit_sheet_name_overrides_auto_detection(spark, store):
    def make_sheet_xml(entity_name):
        return make_text_rows_xml(
            HEADER.strip().split(","), [entity_name, "2020", "1", "1"]
        )

    uploads = make_uploads(
        spark,
        "a.xlsx",
        make_xlsx({"Data": make_sheet_xml("A"), "Fleet": make_sheet_xml("B")}),
        make_xlsx({"Data": make_sheet_xml("C")}),
    )
    outcomes = ingest(store, uploads, WorkbookReader(sheet_name="Fleet"))
    assert collect_sorted_values(outcomes, "file_id", "sheet_name", "status") == [
        (0, "Fleet", "success"),
        (1, None, "error"),
    ]
