"""Write published sheets as plain Parquet tables, with one typed column per flattened header name.

Every sheet has its own schema, but Spark writes one schema per job. Cells are therefore grouped into blocks of
rows that each task writes directly. All sheets are written in a single job, and a large sheet spans many tasks.
"""

import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    floor,
    format_string,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, MapType

from peerlens.frames import get_parallelism
from peerlens.operators.grid import (
    materialize_layout,
    clean_cells,
    get_data_rows,
    infer_column_types,
)
from peerlens.schemas import BIGINT, DOUBLE, INT, STRING, struct
from peerlens.sources.datasets import read_parquet
from peerlens.storage.files import SharedPath
from peerlens.storage.publishing import PublishedFolder
from peerlens.storage.scratch import scoped_scratch
from peerlens.storage.task_files import ExecutorFileSystem

ROWS_PER_FILE = 20_000

SHEET_ROW_SCHEMA = struct(
    sheet_id=BIGINT,
    row_no=INT,
    column_names=ArrayType(STRING),
    numbers=MapType(STRING, DOUBLE),
    texts=MapType(STRING, STRING),
)


def publish_sheet_tables(
    grid: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Overwrite the ``cleaned/sheet-<id>`` and ``raw/sheet-<id>`` tables under ``folder`` and return their manifest.

    The manifest, saved as ``listing``, has each sheet's ``cleaned_path``, ``raw_path``, ``files`` and ``rows``.
    Each table has ``row_no`` followed by the sheet's columns. Column names that duplicate an earlier one,
    ignoring case, are suffixed with their column number.
    """
    spark = grid.sparkSession
    with scoped_scratch(spark), PublishedFolder(spark, folder).draft() as staging_dir:
        staging_uri = SharedPath(spark, staging_dir).uri()
        cells = clean_cells(
            get_data_rows(grid), materialize_layout(infer_column_types(grid))
        ).select(
            "sheet_id",
            format_string(
                "part-%05d.parquet", floor(col("row_no") / rows_per_file)
            ).alias("file"),
            *(
                "row_no",
                "col_no",
                "column_name",
                "is_numeric",
                "raw_value",
                "text_value",
                "number_value",
            ),
        )
        blocks = cells.repartition(get_parallelism(spark), "sheet_id", "file").groupBy(
            "sheet_id", "file"
        )
        files = blocks.applyInArrow(
            lambda block: _write_block(block, staging_uri),
            "sheet_id long, file string, rows long",
        )
        output_uri = SharedPath(spark, folder).uri()
        paths = {
            f"{kind}_path": concat(lit(f"{output_uri}/{kind}/sheet-"), "sheet_id")
            for kind in ("cleaned", "raw")
        }
        filenames = sort_array(collect_list("file")).alias("files")
        row_count = F.sum("rows").alias("rows")
        files.groupBy("sheet_id").agg(filenames, row_count).withColumns(
            paths
        ).write.parquet(f"{staging_dir}/listing")
    return read_parquet(spark, f"{folder}/listing")


def read_sheet_tables(manifest: DataFrame) -> DataFrame:
    """Read the manifest's cleaned tables into one DataFrame, with values in the ``numbers`` and ``texts`` maps."""
    files = manifest.select("sheet_id", "cleaned_path", explode("files").alias("file"))
    return files.repartition(
        get_parallelism(manifest.sparkSession), "sheet_id", "file"
    ).mapInArrow(_read_files, SHEET_ROW_SCHEMA)


def _write_block(cells: pa.Table, folder: str) -> pa.Table:
    """Write a block as cleaned and raw Parquet. The grid is dense, so sorted cells slice into equal-length columns."""
    cells = cells.sort_by([("col_no", "ascending"), ("row_no", "ascending")])
    row_count = len(cells["row_no"].unique())
    columns = [
        cells.slice(start, row_count) for start in range(0, len(cells), row_count)
    ]
    column_metadata = [column.slice(0, 1).to_pylist()[0] for column in columns]
    tables = {
        "cleaned": [
            column["number_value" if meta["is_numeric"] else "text_value"]
            for column, meta in zip(columns, column_metadata)
        ],
        "raw": [column["raw_value"] for column in columns],
    }
    sheet_id = column_metadata[0]["sheet_id"]
    filename = column_metadata[0]["file"]
    fs = ExecutorFileSystem()
    for kind, values in tables.items():
        pq.write_table(
            pa.table(
                [columns[0]["row_no"], *values],
                _deduplicate_column_names(column_metadata),
            ),
            buffer := io.BytesIO(),
        )
        fs.write(f"{folder}/{kind}/sheet-{sheet_id}/{filename}", buffer.getvalue())
    return pa.table({"sheet_id": [sheet_id], "file": [filename], "rows": [row_count]})


def _deduplicate_column_names(column_metadata: Sequence[dict]) -> list[str]:
    """Make column names unique ignoring case, since most readers are case-insensitive."""
    names = {"row_no": "row_no"}
    for meta in column_metadata:
        name = meta["column_name"]
        while name.lower() in names:
            name = f"{name} (column {meta['col_no']})"
        names[name.lower()] = name
    return list(names.values())


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs = ExecutorFileSystem()
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        parquet_file = pq.ParquetFile(
            io.BytesIO(fs.read(f"{entry['cleaned_path']}/{entry['file']}"))
        )
        _, *fields = parquet_file.schema_arrow
        numeric_columns = [field.name for field in fields if field.type == pa.float64()]
        text_columns = [field.name for field in fields if field.type != pa.float64()]
        sheet_metadata = {
            "sheet_id": entry["sheet_id"],
            "column_names": [field.name for field in fields],
        }
        for batch in parquet_file.iter_batches(2000):
            rows = [
                {
                    **sheet_metadata,
                    "row_no": row["row_no"],
                    "numbers": [(name, row[name]) for name in numeric_columns],
                    "texts": [(name, row[name]) for name in text_columns],
                }
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(SHEET_ROW_SCHEMA))
