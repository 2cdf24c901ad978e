"""Hash-partitioned state tables, so that a micro-batch reads only the buckets containing its keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from peerlens.schemas import INT
from peerlens.storage.files import SharedPath, write_json_atomically
from peerlens.storage.table import Table

NUM_BUCKETS = 16


class BucketedState:
    """A streaming job's state directory.

    ``num_buckets`` is fixed on first use. Choose several times the number of keys in a typical micro-batch.
    """

    def __init__(self, spark: SparkSession, state_dir: str, num_buckets: int):
        config_path = SharedPath(spark, f"{state_dir}/buckets.json")
        if not config_path.exists():
            write_json_atomically(spark, str(config_path), num_buckets)
        self._spark = spark
        self._folder = state_dir
        self._buckets = config_path.read_json()
        self.checkpoint = f"{state_dir}/checkpoint"

    def with_bucket(self, df: DataFrame, *key_columns: str) -> DataFrame:
        """Add a ``bucket`` column by hashing the key columns."""
        return df.withColumn(
            "bucket", pmod(xxhash64(*key_columns), lit(self._buckets)).cast("int")
        )

    def table(
        self, name: str, schema: StructType, key_columns: Sequence[str] = ()
    ) -> Table:
        """Return a state table with the given schema plus a ``bucket`` partition column."""
        return Table(
            self._spark,
            f"{self._folder}/{name}",
            StructType([*schema]).add("bucket", INT),
            key_columns,
            "bucket",
        )

    def index(self, name: str, df: DataFrame, *key_columns: str) -> Table:
        """Snapshot ``df`` as a lookup table for micro-batches, overwriting any previous snapshot."""
        table = self.table(name, df.schema)
        table.replace(self.with_bucket(df, *key_columns))
        return table
