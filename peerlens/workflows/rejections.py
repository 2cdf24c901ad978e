"""Report the errors that submitters need to fix in rejected files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from peerlens.operators.admission import SUCCESS
from peerlens.operators.skew import salted_join
from peerlens.schemas import RECORD_KEY
from peerlens.storage.scratch import materialize
from peerlens.workflows.assessment import BAD_YEAR, KEY_CONFLICT, Assessment

_SENTINEL_FILE_ID = -(2**63)


def list_rejections(assessment: Assessment) -> DataFrame:
    """Return each rejected file with its ``cause``, found and missing columns, and row numbers in ``faulty_rows``.

    A row conflicts if its key is duplicated in the file, is already stored, or belongs to an earlier successful file.
    A later copy of a file can therefore have more invalid rows than the first.
    """
    rejected = materialize(
        assessment.outcomes.filter("cause IS NOT NULL"), "refused-files"
    )
    rows = assessment.rows.join(
        rejected.filter(col("cause").isin(BAD_YEAR, KEY_CONFLICT)),
        "file_hash",
        "left_semi",
    )
    rows = materialize(
        rows.select("file_hash", "row_no", "bad_year", "storable", *RECORD_KEY),
        "refused-rows",
    )

    is_duplicate = (
        count_if("storable").over(Window.partitionBy("file_hash", *RECORD_KEY)) > 1
    )
    owner_file_id = when(
        col("storable"), when(is_duplicate, _SENTINEL_FILE_ID).otherwise(col("holder"))
    )
    candidate_errors = (
        salted_join(
            rows,
            _find_key_owners(assessment, rows),
            RECORD_KEY,
            "left",
            spread_by="file_hash",
        )
        .withColumn("taken_by", owner_file_id)
        .filter("bad_year OR taken_by IS NOT NULL")
        .groupBy("file_hash")
        .agg(
            sort_array(collect_list(struct("row_no", "bad_year", "taken_by"))).alias(
                "suspects"
            )
        )
    )
    invalid_rows = F.filter(
        coalesce("suspects", array()),
        lambda row: when(col("cause") == BAD_YEAR, row["bad_year"]).otherwise(
            row["taken_by"] < col("file_id")
        ),
    )
    row_numbers = when(
        col("cause").isin(BAD_YEAR, KEY_CONFLICT), invalid_rows["row_no"]
    ).otherwise(array())
    return salted_join(
        rejected, candidate_errors, ["file_hash"], "left", spread_by="file_id"
    ).select(
        "file_id",
        "filepath",
        "status",
        "cause",
        "columns_found",
        "validation_errors",
        row_numbers.alias("faulty_rows"),
    )


def _find_key_owners(assessment: Assessment, lookup_keys: DataFrame) -> DataFrame:
    """Return the owning file id as ``holder`` for each lookup key that is already in use."""
    successes = assessment.outcomes.filter(col("status") == SUCCESS)
    loaded = (
        assessment.rows.filter("storable")
        .join(successes, "file_id", "left_semi")
        .select(*RECORD_KEY, "file_id")
    )
    existing = loaded.union(
        assessment.stored.select(*RECORD_KEY, lit(_SENTINEL_FILE_ID))
    )
    return (
        existing.join(lookup_keys, RECORD_KEY, "left_semi")
        .groupBy(RECORD_KEY)
        .agg(F.min("file_id").alias("holder"))
    )
