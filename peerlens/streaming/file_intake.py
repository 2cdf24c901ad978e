"""Deduplicate incoming report files by content hash, parse them, and stage their rows for loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from peerlens.frames import union_all
from peerlens.operators.admission import SUCCESS, content_hash
from peerlens.operators.headers import NUMBER_COLUMNS, REQUIRED_COLUMNS, TEXT_COLUMNS
from peerlens.operators.sheets import parse_rows_outer
from peerlens.schemas import BIGINT, DOUBLE, INT, STRING, struct
from peerlens.sources.reports import ReportReader
from peerlens.storage.scratch import materialize
from peerlens.streaming.batches import for_each_batch
from peerlens.streaming.state import NUM_BUCKETS, BucketedState

FILE_SCHEMA = struct(file_id=BIGINT, filepath=STRING, file_hash=STRING)
CONTENT_SCHEMA = struct(
    file_hash=STRING,
    first_file_id=BIGINT,
    copies=BIGINT,
    status=STRING,
    rows_parsed=BIGINT,
    rows_staged=BIGINT,
)
STAGED_ROW_SCHEMA = struct(
    file_hash=STRING,
    row_no=INT,
    **dict.fromkeys(TEXT_COLUMNS, STRING),
    **dict.fromkeys(NUMBER_COLUMNS, DOUBLE),
)

_FILE_KEY = ["file_id", "filepath"]


class FileIntake:
    """Ingest uploads the reader accepts, skipping hashes that ``upload_log`` marks as successfully loaded at init."""

    def __init__(
        self,
        reader: ReportReader,
        upload_log: DataFrame,
        state_dir: str,
        num_buckets: int = NUM_BUCKETS,
    ):
        self._reader = reader
        self._state = BucketedState(upload_log.sparkSession, state_dir, num_buckets)
        loaded_hashes = upload_log.filter(col("status") == SUCCESS).select("file_hash")
        self._loaded = self._state.index("loaded", loaded_hashes, "file_hash")
        self._files = self._state.table("files", FILE_SCHEMA)
        self._contents = self._state.table("contents", CONTENT_SCHEMA, ["file_hash"])
        self._staged = self._state.table("staged_rows", STAGED_ROW_SCHEMA)

    def start(
        self, uploads: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return for_each_batch(
            uploads,
            lambda batch_df, _: self.take(batch_df),
            self._state.checkpoint,
            trigger_interval,
        )

    def take(self, batch_df: DataFrame) -> None:
        """Process a micro-batch. Writes are idempotent, so files can be redelivered in any later batch."""
        hashed_uploads = batch_df.filter(self._reader.accepts(col("filepath"))).select(
            *_FILE_KEY, "content", content_hash()
        )
        uploads = materialize(
            self._state.with_bucket(hashed_uploads, "file_hash"), "arrivals"
        )
        if not (affected_buckets := self._contents.partitions_of(uploads)):
            return
        files = uploads.drop("content").join(
            self._loaded.read(affected_buckets), "file_hash", "left_anti"
        )
        existing_summaries = self._contents.read(affected_buckets)
        batch_hashes = (
            files.groupBy("file_hash")
            .agg(F.min(F.struct(_FILE_KEY)).alias("first"))
            .dropna()
        )
        files_to_parse = batch_hashes.join(
            existing_summaries, "file_hash", "left_anti"
        ).select("first.*")
        parsed_rows = materialize(
            self._parse(uploads.join(files_to_parse, _FILE_KEY)), "parsed-rows"
        )

        self._staged.append(
            parsed_rows.filter("staged").join(
                self._staged.read(affected_buckets),
                ["file_hash", "row_no"],
                "left_anti",
            )
        )
        self._files.append(
            files.join(self._files.read(affected_buckets), _FILE_KEY, "left_anti")
        )
        summaries = _summarize_contents(
            self._files.read(affected_buckets), existing_summaries, parsed_rows
        )
        self._contents.merge(summaries.join(batch_hashes, "file_hash", "left_semi"))

    def files(self) -> DataFrame:
        """Return each ingested file with its content hash, which is null if the file could not be read."""
        return self._files.read().drop("bucket")

    def contents(self) -> DataFrame:
        """Return each content hash with its file count and status: ``valid``, ``invalid`` or ``unreadable``."""
        return self._contents.read().drop("bucket")

    def staged_rows(self) -> DataFrame:
        """Return the rows from valid files that have no nulls in the required columns."""
        return self._staged.read().drop("bucket")

    def _parse(self, uploads: DataFrame) -> DataFrame:
        return parse_rows_outer(self._reader.sheets(uploads)).selectExpr(
            *STAGED_ROW_SCHEMA.names,
            "bucket",
            "CASE WHEN fault IS NOT NULL THEN 'unreadable' WHEN size(missing_required) > 0 THEN 'invalid' "
            "ELSE 'valid' END AS status",
            f"{' AND '.join(f'{name} IS NOT NULL' for name in REQUIRED_COLUMNS)} AS staged",
        )


def _summarize_contents(
    files: DataFrame, existing_summaries: DataFrame, parsed_rows: DataFrame
) -> DataFrame:
    copies = files.selectExpr(
        "file_hash", "bucket", "file_id AS first_file_id", "1 AS copies"
    )
    row_counts = parsed_rows.groupBy("file_hash", "bucket", "status").agg(
        count("row_no").alias("rows_parsed"), count_if("staged").alias("rows_staged")
    )
    return (
        union_all([existing_summaries.drop("copies"), copies, row_counts])
        .groupBy("file_hash", "bucket")
        .agg(
            F.min("first_file_id").alias("first_file_id"),
            F.max("status").alias("status"),
            *[
                F.sum(column).alias(column)
                for column in ("copies", "rows_parsed", "rows_staged")
            ],
        )
    )
