"""File-based Spark tables that any standard Parquet, CSV or JSON reader can open."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerlens.frames import (
    collect_bounded,
    conform_to_schema,
    create_empty_df,
    repartition_by_row_count,
)
from peerlens.operators.key_filter import split_by_keys
from peerlens.storage.files import SharedPath, escape_glob
from peerlens.storage.publishing import ALL_PATHS, PublishedFolder
from peerlens.storage.scratch import materialize

MAX_PARTITIONS = 100_000

_SMALL_FILE_BYTES = 2**20

# Without concurrent writers (one open file per partition), each task sorts all its rows before writing.
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32


@dataclass(frozen=True)
class Table:
    """A file-based table with an explicit schema. An interrupted write leaves the existing data intact.

    Attributes:
        key: The merge key columns. They must determine the partition.
        rebalance: Shuffle before a partitioned write, so that small partitions produce few files and large
            ones are split across tasks. Not worth the cost with only two or three partitions.
        read_only: Reject writes. Use for externally managed data.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: str | None = None
    rebalance: bool = True
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    read_only: bool = False

    def exists(self) -> bool:
        if not self.read_only:
            self._published().recover()
        return SharedPath(self.spark, self.path).exists()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.clear()

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, scanning only ``partitions`` if given. A later overwrite invalidates the DataFrame."""
        entry_names = SharedPath(self.spark, self.path).names() if self.exists() else []
        if partitions is None:
            return self._load(self.path, [self.path] if entry_names else [])
        return self._load(
            self.path,
            [
                f"{self.path}/{name}"
                for name in {*entry_names} & {*self._names(partitions)}
            ],
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in ``df``."""
        partition_values = df.select(self.partition_by).distinct()
        return [
            value
            for (value,) in collect_bounded(
                partition_values, MAX_PARTITIONS, "partitions"
            )
        ]

    def append(self, df: DataFrame) -> int:
        """Append rows and return the number written."""
        with self._published().draft(replacing=()) as staging_path:
            self._write(df, staging_path)
            return self._load(staging_path, [staging_path]).count()

    def replace(
        self, df: DataFrame, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Overwrite the table, or only the given partitions, and return the rows read back from storage."""
        with self._published().draft(
            ALL_PATHS if partitions is None else self._names(partitions)
        ) as staging_path:
            self._write(df, staging_path)
        return self.read(partitions)

    def merge(self, updates: DataFrame) -> None:
        """Upsert rows by rewriting the affected partitions. Keys in ``updates`` must be unique.

        Existing rows that cannot match an incoming key are rewritten without a shuffle, unless the files are
        small enough to benefit from compaction.
        """
        updates = materialize(conform_to_schema(updates, self.schema), "changes")
        merge_key = list(self.key)
        if not (affected_partitions := self.partitions_of(updates)):
            return
        existing_rows = self.read(affected_partitions)
        unaffected_rows = None
        if self._size(affected_partitions) > _SMALL_FILE_BYTES * len(
            existing_rows.inputFiles()
        ):
            candidate_rows, unaffected_rows = split_by_keys(
                existing_rows, updates, merge_key
            )
            existing_rows = repartition_by_row_count(
                candidate_rows, updates.count(), *merge_key
            )
        with self._published().draft(self._names(affected_partitions)) as staging_path:
            self._write(
                existing_rows.join(updates, merge_key, "left_anti").unionByName(
                    updates
                ),
                staging_path,
                unaffected_rows,
            )

    def clear(self) -> None:
        """Truncate the table. It still exists and keeps its schema."""
        with self._published().draft() as staging_path:
            SharedPath(self.spark, staging_path).make_folder()

    def _published(self) -> PublishedFolder:
        if self.read_only:
            raise PermissionError(f"{self.path} is read-only")
        return PublishedFolder(self.spark, self.path)

    def _names(self, partitions: Collection[int]) -> list[str]:
        return [f"{self.partition_by}={value}" for value in partitions]

    def _size(self, partitions: Collection[int]) -> int:
        table_dir = SharedPath(self.spark, self.path)
        return sum(
            (table_dir / name).size()
            for name in {*table_dir.names()} & {*self._names(partitions)}
        )

    def _write(
        self, df: DataFrame, output_path: str, passthrough_rows: DataFrame | None = None
    ) -> None:
        df = conform_to_schema(df, self.schema)
        if self.partition_by and self.rebalance:
            df = df.hint("rebalance", self.partition_by)
        if passthrough_rows is not None:
            df = df.unionByName(passthrough_rows)
        if (
            self.partition_by
            and df.sparkSession.conf.get(_MAX_OPEN_FILES_SETTING, None) is None
        ):
            # Leave this config set: unsetting it could break a write planned concurrently by another thread.
            df.sparkSession.conf.set(_MAX_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
        df.write.options(**self.options).save(
            output_path, self.file_format, partitionBy=self.partition_by
        )

    def _load(self, base_path: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.options(
            **self.options, **({} if base_path in paths else {"basePath": base_path})
        )
        return reader.load(
            sorted(map(escape_glob, paths)), self.file_format, self.schema
        ).select(self.schema.names)
