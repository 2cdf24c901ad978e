"""Readers for the Parquet input datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerlens import schemas
from peerlens.concurrency import run_concurrently
from peerlens.frames import collect_bounded, conform_to_schema
from peerlens.storage.files import SharedPath, escape_glob
from peerlens.storage.scratch import output_path
from peerlens.storage.store import Store

SCHEMAS = {
    "entity_year": schemas.ENTITY_YEAR,
    "upload_log": schemas.UPLOAD_LOG,
    "report_files": schemas.REPORT_FILES,
    "report_workbooks": schemas.REPORT_WORKBOOKS,
    "report_rows": schemas.REPORT_ROWS,
    "publication_rows": schemas.PUBLICATION_ROWS,
    "publication_workbooks": schemas.PUBLICATION_WORKBOOKS,
    "header_aliases": schemas.HEADER_ALIASES,
    "emission_limits": schemas.EMISSION_LIMITS,
}

MAX_ALIASES = 10_000

# Per raw dataset: its key columns, and the minimum size in bytes at which repartitioning is worthwhile.
_REPARTITION_SPECS = {
    "report_files": (("file_id",), 2**19),
    "report_workbooks": (("workbook_id",), 2**17),
    "publication_workbooks": (("workbook_id",), 2**17),
    "report_rows": (("submission_id", "row_no"), 2**21),
    "publication_rows": (("sheet_id", "row_no"), 2**21),
}
_ROW_GROUP_BYTES = 128 * 2**20


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset, which may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder from a literal path, without glob expansion."""
    return spark.read.load(escape_glob(path), "parquet", schema)


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return read_parquet(spark, dataset_path(data_dir, name), SCHEMAS[name])


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw dataset, repartitioning it if it has too few row groups to use all cores.

    Parsing costs several times as much as a shuffle. Large datasets are never repartitioned.
    """
    df = read_dataset(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) >= parallelism:
        return df
    key_columns, min_bytes = _REPARTITION_SPECS[name]
    should_repartition = (
        min_bytes
        <= SharedPath(spark, dataset_path(data_dir, name)).size()
        < parallelism * _ROW_GROUP_BYTES / 2
    )
    return df.repartition(parallelism, *key_columns) if should_repartition else df


def read_aliases(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Read the mapping from known report headers to canonical column names."""
    return dict(
        collect_bounded(
            read_dataset(spark, data_dir, "header_aliases"),
            MAX_ALIASES,
            "header aliases",
        )
    )


def read_records(spark: SparkSession, source: str) -> DataFrame:
    """Read yearly records from a store folder, a Parquet path, or a catalog table given as ``table:<name>``."""
    if source.startswith("table:"):
        records = spark.table(source.removeprefix("table:"))
    elif (store_table := Store(spark, source).entity_year).exists():
        records = store_table.read()
    else:
        records = read_parquet(spark, source)
    if missing_columns := [
        column for column in schemas.RECORD_COLUMNS if column not in records.columns
    ]:
        raise ValueError(f"{source} lacks the columns {', '.join(missing_columns)}")
    return conform_to_schema(records, schemas.ENTITY_YEAR)


def create_working_copy(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Create a store and seed each of ``tables`` from the dataset of the same name."""
    store = Store(spark, output_path(spark, "store"))
    if tables:
        run_concurrently(
            *[
                partial(store.tables[name].replace, read_dataset(spark, data_dir, name))
                for name in tables
            ]
        )
    return store


def create_store_with_external_records(spark: SparkSession, data_dir: str) -> Store:
    """Create a store that reads records directly from the ``entity_year`` dataset, for jobs that do not modify them."""
    return Store(
        spark,
        output_path(spark, "store"),
        records=dataset_path(data_dir, "entity_year"),
    )
