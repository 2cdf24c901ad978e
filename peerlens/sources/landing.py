"""Batch and streaming readers for uploads in a landing folder.

Spark's file sources skip files that are empty, too old, or named with a leading ``_`` or ``.``, but every upload
needs an outcome. Executor tasks therefore list and read the files directly, and the listing is never collected.
"""

import posixpath
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, batched
from urllib.parse import SplitResult, quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema

from peerlens.frames import create_local_df, get_parallelism
from peerlens.functions.literals import literal
from peerlens.schemas import BIGINT, BINARY, BOOLEAN, STRING, struct
from peerlens.storage.files import SharedPath
from peerlens.storage.scratch import materialize
from peerlens.storage.task_files import ExecutorFileSystem

UNREADABLE_FILE_MESSAGE = "The file does not exist or cannot be read"

_LISTING_SCHEMA = struct(
    address=STRING, filepath=STRING, is_folder=BOOLEAN, modified=BIGINT, size=BIGINT
)
_FILE_REF_SCHEMA = struct(file_id=BIGINT, filepath=STRING, address=STRING)
_UPLOAD_SCHEMA = struct(file_id=BIGINT, filepath=STRING, content=BINARY)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 * 2**20


def read_uploads(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Read a file, a list of files, or all files under a folder as ``file_id``, ``filepath`` and ``content``.

    IDs start at 1 and follow processing order: list order, or path order for a folder. A missing or
    unreadable file gets null content, so it fails without affecting the others.
    """
    if isinstance(source, str) and SharedPath(spark, source).is_folder():
        listing = _assign_file_ids(_list_files(spark.range(1, numPartitions=1), source))
    else:
        base_uri = urlsplit(SharedPath(spark, ".").uri())
        paths = [source] if isinstance(source, str) else source
        listing = create_local_df(
            spark,
            [
                (file_id, path, _resolve_uri(path, base_uri))
                for file_id, path in enumerate(paths, 1)
            ],
            _FILE_REF_SCHEMA,
        )
    return listing.repartition(get_parallelism(spark), "file_id").mapInArrow(
        _read_files, _UPLOAD_SCHEMA
    )


def read_upload_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream new and modified files under a folder, using the modification time as ``file_id``.

    Each micro-batch lists the folder and deduplicates against previously emitted files in Spark's state store.
    A batch replayed after a restart may therefore contain more files than the original attempt.
    """
    ticks = spark.readStream.options(rowsPerBatch=1, numPartitions=1).load(
        format="rate-micro-batch"
    )
    new_files = _list_files(ticks, folder).dropDuplicates(
        ["address", "modified", "size"]
    )
    return new_files.withColumnRenamed("modified", "file_id").mapInArrow(
        _read_files, _UPLOAD_SCHEMA
    )


def _resolve_uri(path: str, base_uri: SplitResult) -> str:
    if ":/" in path.partition("/")[0] + "/":
        return quote(path, safe="/:@")
    return base_uri._replace(path=posixpath.join(base_uri.path, quote(path))).geturl()


def _list_files(ticks: DataFrame, folder: str) -> DataFrame:
    """List all files under the folder once per row of ``ticks``, walking its subfolders in parallel."""
    spark = ticks.sparkSession
    root = ticks.select(
        lit(SharedPath(spark, folder).uri()).alias("address"),
        lit(True).alias("is_folder"),
    )
    top_level_entries = root.mapInArrow(
        partial(_expand_directories, False), _LISTING_SCHEMA
    )
    return top_level_entries.repartition(get_parallelism(spark), "address").mapInArrow(
        partial(_expand_directories, True), _LISTING_SCHEMA
    )


def _expand_directories(
    recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs = ExecutorFileSystem()

    def list_entries(folder: str) -> Iterator[dict]:
        for uri, file_info in fs.entries(folder):
            is_folder = file_info.type == FileType.Directory
            if is_folder and recursive:
                yield from list_entries(uri)
            else:
                mtime_us = (file_info.mtime_ns or 0) // 1000
                yield dict(
                    zip(
                        _LISTING_SCHEMA.names,
                        (uri, unquote(uri), is_folder, mtime_us, file_info.size),
                    )
                )

    input_entries = (entry for batch in batches for entry in batch.to_pylist())
    expanded_entries = (
        file
        for entry in input_entries
        for file in (list_entries(entry["address"]) if entry["is_folder"] else [entry])
    )
    for entries in batched(expanded_entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(entries, to_arrow_schema(_LISTING_SCHEMA))


def _assign_file_ids(listing: DataFrame) -> DataFrame:
    """Add a sequential ``file_id`` in path order: the range partition's offset plus the row's index within it."""
    sorted_listing = listing.repartitionByRange("filepath").sortWithinPartitions(
        "filepath"
    )
    # The lower 33 bits of monotonically_increasing_id() are the row's index within its partition.
    position_columns = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id() % 2**33,
    }
    sorted_listing = materialize(
        sorted_listing.withColumns(position_columns), "listing"
    )
    row_counts = dict(sorted_listing.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (
                row_counts.get(partition_id, 0)
                for partition_id in range(max(row_counts, default=0))
            ),
            initial=1,
        )
    )
    return sorted_listing.withColumn(
        "file_id", literal(offsets, "array<bigint>")[col("range")] + col("place")
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs = ExecutorFileSystem()
    uploads = []
    buffered_bytes = 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        try:
            content = fs.read(entry["address"])
        except (FileNotFoundError, IsADirectoryError, PermissionError):
            content = None
        uploads.append(entry | {"content": content})
        if (
            buffered_bytes := buffered_bytes + len(content or b"")
        ) >= _BYTES_PER_BATCH or len(uploads) == _ENTRIES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(uploads, to_arrow_schema(_UPLOAD_SCHEMA))
            uploads, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(uploads, to_arrow_schema(_UPLOAD_SCHEMA))
