import pytest
from pyspark.sql.functions import raise_error

from peerlens.schemas import INT, STRING, struct
from peerlens.sources.datasets import read_records
from peerlens.storage.files import SharedPath, escape_glob
from peerlens.storage.scratch import CHECKPOINT_SETTING, materialize, scoped_scratch
from peerlens.storage.store import KeyViolation, Store
from peerlens.storage.table import Table
from tests.support.inputs import make_dataframe, make_record
from tests.support.results import collect_sorted_values

SCHEMA = struct(name=STRING, year=INT, value=INT)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "odd [name]"), SCHEMA, ["name", "year"], "year")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def content(table):
    return collect_sorted_values(table.read(), *SCHEMA.names)


def test_failed_write_preserves_existing_data(table, rows):
    table.append(rows(("a", 2020, 1)))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            rows(("b", 2020, 2)).withColumn("value", raise_error("stopped midway"))
        )
    assert content(table) == [("a", 2020, 1)]


def test_direct_parquet_read_returns_only_current_rows(spark, table, rows):
    assert table.append(rows(("a", 2020, 1))) == 1 and table.append(rows()) == 0
    table.replace(rows(("b", 2021, 2)))
    table.append(rows(("c", 2021, 3)))
    assert collect_sorted_values(
        spark.read.parquet(escape_glob(table.path)), "name", "year"
    ) == [("b", 2021), ("c", 2021)]
    table.clear()
    assert (
        table.exists() and content(table) == [] and table.read().dtypes == rows().dtypes
    )


def test_merge_rewrites_only_affected_partitions_and_needs_no_join_on_read(
    table, rows, capsys
):
    table.append(rows(("a", 2020, 1), ("b", 2020, 1), ("b", 2019, 1)))
    unaffected_files = table.read([2019]).inputFiles()
    table.merge(rows(("a", 2020, 2), ("c", 2021, 2)))
    table.merge(rows(("a", 2020, None)))
    assert content(table) == [
        ("a", 2020, None),
        ("b", 2019, 1),
        ("b", 2020, 1),
        ("c", 2021, 2),
    ]
    assert table.read([2019, 1999]).inputFiles() == unaffected_files
    table.read().explain()
    assert "Join" not in capsys.readouterr().out


@pytest.mark.parametrize("renames", range(6))
def test_failure_between_renames_causes_no_data_loss(table, rows, monkeypatch, renames):
    old_rows = [("a", 2020, 1), ("b", 2020, 1), ("c", 2021, 1)]
    new_rows = [("a", 2020, 2), ("b", 2020, 1), ("c", 2021, 2)]
    table.replace(rows(*old_rows))
    remaining_moves = [SharedPath.move_to] * renames
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            SharedPath, "move_to", lambda *paths: remaining_moves.pop()(*paths)
        )
        table.replace(rows(*new_rows), [2020, 2021])
    assert content(table) == (new_rows if renames else old_rows)


def test_external_records_are_read_only(spark, tmp_path):
    make_dataframe(spark, "entity_year", [make_record("a")]).write.parquet(
        f"{tmp_path}/records"
    )
    store = Store(spark, f"{tmp_path}/store", records=f"{tmp_path}/records")
    with pytest.raises(PermissionError):
        store.entity_year.clear()
    assert collect_sorted_values(
        store.sql("SELECT * FROM entity_year"), "entity_id"
    ) == ["a"]


def test_load_modes_enforce_key_uniqueness(spark, store):
    def load(mode, *entity_ids):
        return store.load(
            "entity_year",
            make_dataframe(spark, "entity_year", map(make_record, entity_ids)),
            mode,
        )

    assert load("append", "a", "b") == 2
    for mode, entity_ids in [("append", "bc"), ("skip", "cc"), ("replace", "cc")]:
        with pytest.raises(KeyViolation):
            load(mode, *entity_ids)
    assert load("skip", "b", "c") == 1
    assert collect_sorted_values(store.entity_year.read(), "entity_id") == [
        "a",
        "b",
        "c",
    ]
    assert load("replace", "z") == 1
    assert collect_sorted_values(read_records(spark, store.path), "entity_id") == ["z"]


def test_sql_parameters_are_bound_as_literals(spark, store):
    # Synthetic SQL injection payload.
    payload = "x' OR '1' = '1"
    store.entity_year.append(
        make_dataframe(
            spark, "entity_year", [make_record("a", type=payload), make_record("b")]
        )
    )
    assert collect_sorted_values(
        store.sql("SELECT * FROM entity_year WHERE type = ?;", [payload]), "entity_id"
    ) == ["a"]
    named_param_query = "WITH t AS (SELECT * FROM entity_year) SELECT '{n}' AS text, count(*) AS n FROM t WHERE year = :year"
    assert collect_sorted_values(
        store.sql(named_param_query, {"year": 2020}), "text", "n"
    ) == [("{n}", 2)]
    assert not spark.catalog.tableExists("entity_year")


def test_read_records_from_catalog_table_requires_all_columns(spark):
    make_dataframe(spark, "entity_year", [make_record("a")]).createOrReplaceTempView(
        "some_records"
    )
    assert read_records(spark, "table:some_records").count() == 1
    spark.table("some_records").drop("km").createOrReplaceTempView("fewer_columns")
    with pytest.raises(ValueError, match="lacks the columns km"):
        read_records(spark, "table:fewer_columns")


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scoped_scratch_removes_only_its_own_files(spark):
    outer_df = materialize(spark.range(1), "numbers")
    with scoped_scratch(spark):
        scoped_files = materialize(outer_df, "copy").inputFiles()
    assert not any(SharedPath(spark, file).exists() for file in scoped_files)
    assert outer_df.count() == 1
