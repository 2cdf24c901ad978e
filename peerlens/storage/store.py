"""Data store for yearly records, their two derived tables, the upload log, and the published scores."""

from collections.abc import Mapping, Sequence
from typing import Any, Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col
from pyspark.sql.types import StructType

from peerlens import schemas
from peerlens.frames import conform_to_schema, repartition_by_row_count, create_local_df
from peerlens.functions.clock import utc_now
from peerlens.schemas import FLEET_KEY, RECORD_KEY
from peerlens.storage.figures import save_run_metrics
from peerlens.storage.table import Table

TABLE_NAMES = ("entity_year", "features_entity_year", "operator_year", "upload_log")
PUBLISHED_TABLE_NAMES = (
    "published_scores",
    "published_anomalies",
    "published_operator_ranks",
    "published_projections",
)

# Audit columns that default to the load time when missing from the input.
_TIMESTAMP_COLUMNS = ("created_at", "updated_at", "uploaded_at")

LoadMode = Literal["append", "replace", "skip"]
Parameters = Sequence[Any] | Mapping[str, Any]
JoinKeys = Mapping[str, Sequence[str]]


class KeyViolation(ValueError):
    """Raised before any write when a load would introduce a duplicate key or a null key column."""


class Store:
    """A collection of tables under one shared root directory.

    Args:
        records: Path to an external Parquet dataset to use as a read-only ``entity_year``.
    """

    def __init__(self, spark: SparkSession, path: str, records: str | None = None):
        self.spark = spark
        self.path = path
        self.entity_year = Table(
            spark,
            records or f"{path}/entity_year",
            schemas.STORED_ENTITY_YEAR,
            RECORD_KEY,
            "year",
            read_only=records is not None,
        )
        self.features_entity_year = Table(
            spark,
            f"{path}/features_entity_year",
            schemas.FEATURES_ENTITY_YEAR,
            RECORD_KEY,
            "year",
        )
        self.operator_year = Table(
            spark, f"{path}/operator_year", schemas.OPERATOR_YEAR, FLEET_KEY, "year"
        )
        self.upload_log = Table(
            spark, f"{path}/upload_log", schemas.UPLOAD_LOG, ["file_hash"]
        )
        self.tables: dict[str, Table] = {
            name: getattr(self, name) for name in TABLE_NAMES
        }

        self.published_scores = self._by_year(
            "published_scores", schemas.PUBLISHED_SCORES
        )
        self.published_anomalies = self._by_year(
            "published_anomalies", schemas.PUBLISHED_ANOMALIES
        )
        self.published_operator_ranks = self._by_year(
            "published_operator_ranks", schemas.ANNUAL_REPORT
        )
        self.published_projections = Table(
            spark, f"{path}/published_projections", schemas.PUBLISHED_PROJECTIONS
        )

    def create(self) -> None:
        """Create any missing tables."""
        for table in self.tables.values():
            table.create()

    def load(
        self,
        table_name: str,
        df: DataFrame,
        mode: LoadMode = "append",
        check_keys: bool = True,
    ) -> int:
        """Load rows into a table, enforcing key uniqueness, and return the inserted row count.

        ``append`` rejects the whole load if a key already exists, ``skip`` ignores rows with existing keys, and
        ``replace`` overwrites the table. Duplicate keys within ``df`` fail in every mode.

        Args:
            check_keys: Set to False to skip validation when the source table has the same unique key.
        """
        if mode not in get_args(LoadMode):
            raise ValueError(f"Unknown load mode {mode!r}")
        table = self.tables[table_name]
        df = conform_to_schema(add_audit_timestamps(df), table.schema)
        existing_keys = table.read().select(*table.key)
        if check_keys:
            _check_keys(
                table_name,
                df.select(*table.key),
                existing_keys if mode == "append" else existing_keys.limit(0),
            )
        if mode == "skip":
            df = df.join(existing_keys, list(table.key), "left_anti")
        inserted_count = (
            table.replace(df).count() if mode == "replace" else table.append(df)
        )
        save_run_metrics(
            self.spark,
            self.path,
            "load",
            {"table": table_name, "inserted": inserted_count},
        )
        return inserted_count

    def sql(
        self, text: str, parameters: Parameters = (), join_keys: JoinKeys | None = None
    ) -> DataFrame:
        """Run a parameterized SELECT against the store's tables, including the published ones.

        ``?`` and ``:name`` markers are bound as values, never interpolated as SQL. Table names are scoped to
        this statement, so existing session views are unaffected.

        Args:
            join_keys: Join columns for each large table in the query. These tables are repartitioned on their
                join keys, with the partition count sized for the largest of them.
        """
        referenced_tables = [
            name
            for name in (*TABLE_NAMES, *PUBLISHED_TABLE_NAMES)
            if name in text.lower()
        ] or TABLE_NAMES[:1]
        views = {name: getattr(self, name).read() for name in referenced_tables}
        if join_keys:
            max_row_count = max(views[name].count() for name in join_keys)
            views |= {
                name: repartition_by_row_count(views[name], max_row_count, *keys)
                for name, keys in join_keys.items()
            }
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in views)
        statement = text.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        sql_args = (
            dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
        )
        return self.spark.sql(f"WITH {ctes} (\n{statement}\n)", sql_args, **views)

    def table_counts(self) -> DataFrame:
        """Return whether each table currently exists and its row count (zero for missing tables)."""
        counts = [
            (name, table.exists(), table.read().count())
            for name, table in self.tables.items()
        ]
        schema = schemas.struct(
            table_name=schemas.STRING,
            table_exists=schemas.BOOLEAN,
            row_count=schemas.BIGINT,
        )
        return create_local_df(self.spark, counts, schema)

    def _by_year(self, table_name: str, schema: StructType) -> Table:
        return Table(
            self.spark, f"{self.path}/{table_name}", schema, partition_by="year"
        )


def add_audit_timestamps(df: DataFrame) -> DataFrame:
    """Add any missing audit timestamp columns, set to the current UTC time."""
    return df.withColumns(
        {column: utc_now() for column in _TIMESTAMP_COLUMNS if column not in df.columns}
    )


def _check_keys(
    table_name: str, incoming_keys: DataFrame, existing_keys: DataFrame
) -> None:
    key_columns = incoming_keys.columns
    has_null_key = array_contains(
        array([col(column).isNull() for column in key_columns]), True
    )
    invalid_keys = (
        incoming_keys.groupBy(key_columns)
        .count()
        .filter((col("count") > 1) | has_null_key)
        .select(key_columns)
    )
    violation = invalid_keys.union(
        existing_keys.join(incoming_keys, key_columns, "left_semi")
    ).first()
    if violation is not None:
        raise KeyViolation(
            f"Key {violation.asDict()} of {table_name} is incomplete or not unique"
        )
