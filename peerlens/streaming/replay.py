"""Replay a stored dataset through a streaming job, e.g. for a backfill or a test run."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from peerlens.storage.files import SharedPath, escape_glob
from peerlens.storage.scratch import scratch_path

NUM_BATCHES = 3
_SEED = 0


def replay(
    df: DataFrame,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = NUM_BATCHES,
) -> None:
    """Randomly split the rows into batches and process them in sequence, restarting the job for each batch."""
    spark = df.sparkSession
    replay_dir = scratch_path(spark, "replay")
    batched_rows = df.withColumn("delivery", floor(rand(_SEED) * num_batches))
    batched_rows.write.parquet(f"{replay_dir}/waiting", partitionBy="delivery")
    for batch_index in range(num_batches):
        batch_path = SharedPath(spark, f"{replay_dir}/waiting/delivery={batch_index}")
        if batch_path.exists():
            batch_path.move_to(SharedPath(spark, f"{replay_dir}/arrived/{batch_index}"))
            stream = spark.readStream.schema(df.schema).parquet(
                f"{escape_glob(replay_dir)}/arrived/*"
            )
            start_job(stream).awaitTermination()
