"""Upsert the stream of report rows into the stored records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from peerlens.storage.store import Store
from peerlens.streaming.batches import for_each_batch
from peerlens.workflows.merge import upsert


def start_upsert(
    store: Store, feed: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into entity_year.

    The query is stateless: each record tracks its source row, so stale,
    duplicate and replayed rows have no effect.
    """
    return for_each_batch(
        feed,
        lambda batch_df, _: upsert(store, batch_df),
        f"{store.path}/checkpoints/upsert",
        trigger_interval,
    )
