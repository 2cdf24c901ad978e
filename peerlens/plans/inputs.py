"""Input loaders shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators.buckets import add_peer_groups
from peerlens.operators.metrics import normalize
from peerlens.sources.datasets import read_dataset


def load_normalized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored records with positive distance and fuel, and add per-km metrics."""
    return normalize(read_dataset(spark, data_dir, "entity_year"))


def load_grouped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the normalized records and add their peer groups."""
    return add_peer_groups(load_normalized_records(spark, data_dir))
