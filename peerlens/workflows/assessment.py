"""Determine the outcome of every upload in a batch before anything is written.

Outcomes match those of processing the files sequentially in ``file_id`` order, but all files are
parsed and validated in parallel, once per distinct content hash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from peerlens.frames import union_all
from peerlens.operators.admission import (
    ERROR,
    SKIPPED,
    SUCCESS,
    VALIDATION_FAILED,
    aggregate_by_hash,
    hash_files,
    join_content_metadata,
)
from peerlens.operators.claims import find_conflicting_files
from peerlens.operators.sheets import to_records, parse_rows_outer
from peerlens.operators.submissions import has_critical_values
from peerlens.schemas import RECORD_COLUMNS, RECORD_KEY
from peerlens.sources.landing import UNREADABLE_FILE_MESSAGE
from peerlens.sources.reports import ReportReader
from peerlens.storage.scratch import materialize

# File rejection causes.
UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"
BAD_YEAR = "bad_year"
KEY_CONFLICT = "key_clash"

# Rows of files above this size are parsed across many tasks. Other files are parsed in the task that reads them.
LARGE_FILE_BYTES = 2**18


@dataclass(frozen=True)
class Assessment:
    """The result of validating a batch of uploads.

    Attributes:
        outcomes: One row per file: ``file_id``, ``filepath``, ``filename``, ``file_hash``, ``sheet_name``,
            ``status``, ``rows_parsed``, ``rows_ingested``, ``error_message``, the rejection ``cause``,
            ``columns_found``, and the missing required columns as ``validation_errors``.
        new_records: Rows from successful files that are not yet in the store.
        log_entries: The outcome of the first file for each content hash not yet in the upload log.
        rows: The parsed rows for each content hash.
        stored: The existing records that the uploads were validated against.
    """

    outcomes: DataFrame
    new_records: DataFrame
    log_entries: DataFrame
    rows: DataFrame
    stored: DataFrame


def assess_uploads(
    uploads: DataFrame,
    reader: ReportReader,
    stored: DataFrame,
    upload_log: DataFrame,
    skip_known: bool = True,
) -> Assessment:
    """Validate uploads against each other, the ``stored`` records and the upload log.

    Stored rows carry the hash of their source file. Content that is stored but not logged comes
    from an interrupted run: it counts as a success, and its rows are not written again.

    Args:
        skip_known: Skip previously loaded content instead of reprocessing it.
    """
    files = hash_files(uploads, reader.accepts(col("filepath")))
    contents = aggregate_by_hash(files, upload_log)
    contents_to_parse = (
        contents.filter("NOT already_loaded") if skip_known else contents
    )
    rows = _parse(uploads, contents_to_parse, reader)
    resolved = _resolve_content_conflicts(
        contents, _validate_contents(rows, stored), rows
    )

    outcomes = _build_file_outcomes(
        join_content_metadata(files, resolved), reader, skip_known
    )
    new_records = rows.filter("storable").join(
        resolved.filter("loads AND NOT stored"), "file_hash", "left_semi"
    )
    return Assessment(
        outcomes=outcomes.drop("to_log"),
        new_records=new_records.select(*RECORD_COLUMNS, "file_id", "file_hash"),
        log_entries=outcomes.filter("to_log"),
        rows=rows,
        stored=stored,
    )


def _parse(uploads: DataFrame, contents: DataFrame, reader: ReportReader) -> DataFrame:
    def parse_contents(subset: DataFrame, repartition: bool) -> DataFrame:
        files = uploads.join(
            subset.selectExpr("load_file_id AS file_id", "file_hash"), "file_id"
        )
        return parse_rows_outer(reader.sheets(files), repartition)

    is_large = col("size_bytes") > LARGE_FILE_BYTES
    rows = parse_contents(contents.filter(~is_large), repartition=False)
    if not contents.filter(is_large).isEmpty():
        rows = rows.union(parse_contents(contents.filter(is_large), repartition=True))
    rows = to_records(rows).select(
        "file_id",
        "file_hash",
        "sheet_name",
        "fault",
        "columns_found",
        "missing_required",
        "row_no",
        "bad_year",
        has_critical_values().alias("storable"),
        *RECORD_COLUMNS,
    )
    return materialize(rows, "parsed-rows")


def _validate_contents(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Flag whether each content hash is valid (``sound``), has existing keys (``clashes``) or is already ``stored``."""
    keys = rows.filter("storable").select(*RECORD_KEY, "file_hash")
    duplicates = (
        keys.groupBy(keys.columns)
        .count()
        .filter("count > 1")
        .selectExpr("file_hash", "true AS repeated")
    )
    conflicts = (
        stored.select(*RECORD_KEY, col("file_hash").alias("source_hash"))
        .join(keys, RECORD_KEY)
        .selectExpr("file_hash", "source_hash <=> file_hash AS own_row")
    )
    metadata_columns = (
        "sheet_name",
        "fault",
        "columns_found",
        "missing_required",
        "bad_year",
    )
    counts = rows.groupBy("file_hash", *metadata_columns).agg(
        count("row_no").alias("parsed_rows"),
        count_if("storable").alias("storable_rows"),
    )
    validation_results = (
        union_all([counts, duplicates, conflicts])
        .groupBy("file_hash")
        .agg(
            *[F.max(name).alias(name) for name in metadata_columns],
            *[F.sum(name).alias(name) for name in ("parsed_rows", "storable_rows")],
            expr("count_if(repeated) > 0 AS repeats_key"),
            expr("count(own_row) > 0 AS clashes"),
            expr("count_if(own_row) > 0 AS stored"),
        )
        .withColumn(
            "sound",
            expr(
                "fault IS NULL AND size(missing_required) = 0 AND NOT (bad_year OR repeats_key)"
            ),
        )
    )
    return materialize(validation_results, "findings")


def _resolve_content_conflicts(
    contents: DataFrame, validation_results: DataFrame, rows: DataFrame
) -> DataFrame:
    """Add validation results and a ``loads`` flag per content hash. Earlier uploads take priority in key conflicts."""
    candidate_keys = (
        rows.filter("storable")
        .join(
            validation_results.filter("sound AND NOT clashes"), "file_hash", "left_semi"
        )
        .select("file_id", concat_ws(" ", *RECORD_KEY).alias("claim"))
    )
    rejected = find_conflicting_files(candidate_keys).selectExpr(
        "file_id AS load_file_id", "true AS lost"
    )
    is_resumed = expr("stored AND NOT logged")
    is_accepted = expr("sound AND NOT clashes AND lost IS NULL")
    resolved = contents.join(validation_results, "file_hash", "left").join(
        rejected, "load_file_id", "left"
    )
    return materialize(
        resolved.withColumn("loads", is_resumed | is_accepted), "judged-contents"
    )


def _build_file_outcomes(
    files: DataFrame, reader: ReportReader, skip_known: bool
) -> DataFrame:
    loaded_by_earlier_copy = expr("loads AND file_id > load_file_id")
    is_known = expr("already_loaded OR (stored AND logged)") | loaded_by_earlier_copy
    # Report a conflict with an earlier file as a conflict with the store, since it becomes one after a restart.
    has_key_conflict = ~col("loads") | (
        loaded_by_earlier_copy & expr("storable_rows > 0")
    )
    missing_message = concat(
        lit("No values for "), array_join("missing_required", ", ")
    )
    verdict = (
        when(
            isnull("file_hash"),
            _verdict_struct(ERROR, UNREADABLE_FILE_MESSAGE, UNREADABLE),
        )
        .when(
            is_known & skip_known,
            _verdict_struct(SKIPPED, "This content was loaded before"),
        )
        .when(
            expr("NOT suffix_ok"),
            _verdict_struct(ERROR, reader.wrong_suffix(), UNREADABLE),
        )
        .when(isnotnull("fault"), _verdict_struct(ERROR, col("fault"), UNREADABLE))
        .when(
            size("missing_required") > 0,
            _verdict_struct(VALIDATION_FAILED, missing_message, MISSING_COLUMNS),
        )
        .when(
            col("bad_year"),
            _verdict_struct(
                ERROR, "A year is not a whole number of usable size", BAD_YEAR
            ),
        )
        .when(
            col("repeats_key"),
            _verdict_struct(
                ERROR, "A vehicle has more than one row for a year", KEY_CONFLICT
            ),
        )
        .when(
            has_key_conflict,
            _verdict_struct(ERROR, "A vehicle's year is stored already", KEY_CONFLICT),
        )
        .otherwise(_verdict_struct(SUCCESS, None))
    )
    return files.withColumn("verdict", verdict).selectExpr(
        "file_id",
        "filepath",
        "filename",
        "file_hash",
        "if(verdict.read, sheet_name, NULL) AS sheet_name",
        "verdict.status",
        "if(verdict.read, parsed_rows, 0) AS rows_parsed",
        f"if(verdict.status = '{SUCCESS}', storable_rows, 0) AS rows_ingested",
        "verdict.error_message",
        "verdict.cause",
        "if(verdict.read, columns_found, NULL) AS columns_found",
        "if(verdict.read, missing_required, array()) AS validation_errors",
        "file_id = first_file_id AND NOT logged AS to_log",
    )


def _verdict_struct(
    status: str, message: Column | str | None, cause: str | None = None
) -> Column:
    was_read = status != SKIPPED and cause != UNREADABLE
    fields = {
        "status": status,
        "error_message": message,
        "cause": cause,
        "read": was_read,
    }
    return struct([lit(value).alias(name) for name, value in fields.items()])
