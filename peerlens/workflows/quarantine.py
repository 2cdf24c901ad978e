"""Validate report rows and quarantine the incomplete or invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from peerlens.operators.submissions import ROW_KEY, VOLUNTARY_METRICS, validate_rows
from peerlens.schemas import RECORD_COLUMNS
from peerlens.storage.table import Table


def quarantine(feed: DataFrame, folder: str) -> DataFrame:
    """Overwrite the validated rows under ``folder``, then read back and return each row's validation result.

    The ``verdict=accepted`` partition holds typed values, while ``verdict=quarantined`` holds ``raw`` values
    and rejection ``reasons``. A single write produces both, so each row is in exactly one partition.
    """
    validated = validate_rows(feed).selectExpr(
        *ROW_KEY,
        "received_at",
        *[
            f"if(accepted, {name}, NULL) AS {name}"
            for name in (*RECORD_COLUMNS, *VOLUNTARY_METRICS)
        ],
        "if(accepted, NULL, raw) AS raw",
        "reasons",
        "if(accepted, 'accepted', 'quarantined') AS verdict",
    )
    written = Table(
        feed.sparkSession,
        folder,
        validated.schema,
        partition_by="verdict",
        rebalance=False,
    ).replace(validated)
    return written.select(
        *ROW_KEY, (col("verdict") == "accepted").alias("accepted"), "reasons"
    )
