"""Select the uploads to load, deduplicating by content hash regardless of filename or upload time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, octet_length, sha2, substring_index

from peerlens.operators.skew import salted_join
from peerlens.storage.scratch import materialize

SUCCESS = "success"
SKIPPED = "skipped"
VALIDATION_FAILED = "validation_failed"
ERROR = "error"


def content_hash() -> Column:
    """Return the SHA-256 of an upload's raw bytes as ``file_hash``."""
    return sha2("content", 256).alias("file_hash")


def hash_files(uploads: DataFrame, suffix_ok: Column) -> DataFrame:
    """Materialize each upload's metadata and hash so that downstream steps do not reread its content."""
    files = uploads.select(
        "file_id",
        "filepath",
        substring_index("filepath", "/", -1).alias("filename"),
        octet_length("content").cast("bigint").alias("size_bytes"),
        content_hash(),
        suffix_ok.alias("suffix_ok"),
    )
    return materialize(files, "files")


def aggregate_by_hash(files: DataFrame, upload_log: DataFrame) -> DataFrame:
    """Aggregate the files to one row per content hash.

    Each row has the file ``count``, ``size_bytes``, ``first_file_id``, ``load_file_id`` (the first file with a
    valid suffix), ``logged`` (present in the upload log) and ``already_loaded`` (logged as a success).
    """
    log_entries = upload_log.selectExpr(
        "file_hash", f"status <=> '{SUCCESS}' AS succeeded"
    )
    content_metadata = (
        files.filter("file_hash IS NOT NULL")
        .unionByName(log_entries, allowMissingColumns=True)
        .groupBy("file_hash")
        .agg(
            count("file_id").alias("count"),
            F.max("size_bytes").alias("size_bytes"),
            F.min("file_id").alias("first_file_id"),
            expr("min(file_id) FILTER (WHERE suffix_ok) AS load_file_id"),
            expr("count(succeeded) > 0 AS logged"),
            expr("count_if(succeeded) > 0 AS already_loaded"),
        )
        .filter("first_file_id IS NOT NULL")
    )
    return materialize(content_metadata, "contents")


def join_content_metadata(files: DataFrame, content_metadata: DataFrame) -> DataFrame:
    """Join each file to its content metadata. Salting spreads heavily duplicated hashes across tasks."""
    lookup = content_metadata.drop("count", "size_bytes")
    return salted_join(
        files,
        lookup,
        ["file_hash"],
        "left",
        spread_by="file_id",
        sizes=content_metadata,
    )


def admit_files(
    uploads: DataFrame, upload_log: DataFrame, suffix_ok: Column
) -> DataFrame:
    """Return each upload's ``to_load`` flag and the columns that explain it, without parsing the file."""
    files = hash_files(uploads, suffix_ok)
    return join_content_metadata(
        files, aggregate_by_hash(files, upload_log)
    ).selectExpr(
        "file_id",
        "filename",
        "size_bytes",
        "file_hash",
        "suffix_ok",
        "already_loaded",
        "first_file_id",
        "file_id <=> load_file_id AND NOT already_loaded AS to_load",
    )
