"""Readers for uploaded CSV and workbook reports. Columns are resolved from each file's own header."""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, size, when

from peerlens.frames import with_columns_no_pushdown
from peerlens.functions.csv_text import decode_utf8, split_records
from peerlens.operators.headers import (
    HEADER_ALIASES,
    HEADER_SEARCH_RECORDS,
    add_header_row,
)
from peerlens.operators.sheets import find_columns
from peerlens.sources.landing import UNREADABLE_FILE_MESSAGE
from peerlens.sources.workbooks import read_report_sheets


@dataclass(frozen=True)
class ReportReader(ABC):
    """Base class for parsing uploads (``file_id``, ``filepath``, ``content``) into report sheets.

    Attributes:
        aliases: Mapping from trimmed, lowercase headers to canonical column names.
        skip_records: Number of leading records to skip, such as title lines.
        detect_header: Search the next records for the header instead of using the first one.
    """

    suffixes: ClassVar[tuple[str, ...]]

    aliases: Mapping[str, str] = field(default_factory=HEADER_ALIASES.copy)
    skip_records: int = 0
    detect_header: bool = False

    def accepts(self, filepath: Column) -> Column:
        """Check whether the path ends in one of this format's suffixes (case-insensitive)."""
        return filepath.rlike(rf"(?i)(?:{'|'.join(map(re.escape, self.suffixes))})\z")

    def wrong_suffix(self) -> str:
        """Return the error message for a file with an unsupported suffix."""
        return f"The file name does not end in {' or '.join(self.suffixes)}"

    def records(self, uploads: DataFrame) -> DataFrame:
        """Return one row per upload, with its ``sheet_name`` and ``records``, or an error in ``fault``."""
        error = when(self.accepts(col("filepath")), col("fault")).otherwise(
            self.wrong_suffix()
        )
        parsed = self._open(uploads).withColumn("fault", error)
        if not self.skip_records:
            return parsed
        return parsed.withColumn(
            "records", F.slice("records", self.skip_records + 1, size("records"))
        )

    def sheets(self, uploads: DataFrame) -> DataFrame:
        """Return one row per upload, with its columns resolved by ``find_columns``."""
        parsed = self.records(uploads)
        if self.detect_header:
            return find_columns(add_header_row(parsed, self.aliases), self.aliases)
        return find_columns(parsed.withColumn("header_row", lit(0)), self.aliases)

    @abstractmethod
    def _open(self, uploads: DataFrame) -> DataFrame:
        """Parse ``content`` and replace it with ``fault``, ``sheet_name`` and ``records``."""


@dataclass(frozen=True)
class CsvReader(ReportReader):
    """Reader for reports exported as UTF-8 CSV."""

    suffixes = (".csv",)

    def _open(self, uploads: DataFrame) -> DataFrame:
        parsed_columns = {
            "fault": when(isnull("content"), UNREADABLE_FILE_MESSAGE).when(
                isnull("text"), "The content is not UTF-8 text"
            ),
            "sheet_name": lit(None).cast("string"),
            "records": split_records(col("text")),
        }
        decoded = uploads.withColumn("text", decode_utf8(col("content")))
        return with_columns_no_pushdown(decoded, parsed_columns).drop("content", "text")


@dataclass(frozen=True)
class WorkbookReader(ReportReader):
    """Reader for reports in Excel workbooks. Error cells are treated as blank.

    Attributes:
        sheet_name: The sheet to read. By default it is inferred from the sheet names.
    """

    suffixes = (".xlsx", ".xls")

    sheet_name: str | None = None

    def _open(self, uploads: DataFrame) -> DataFrame:
        return read_report_sheets(
            uploads, self.sheet_name, self.skip_records + HEADER_SEARCH_RECORDS
        )
