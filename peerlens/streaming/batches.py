"""Start streaming queries that process micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from peerlens.storage.scratch import scoped_scratch


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query. On restart, ``batch_handler`` may receive the last batch again with the same ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scoped_scratch(stream.sparkSession):
            batch_handler(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.trigger(**trigger).outputMode(output_mode)
    return writer.foreachBatch(process_batch).start(checkpointLocation=checkpoint_path)
