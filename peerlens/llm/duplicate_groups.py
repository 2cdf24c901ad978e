"""Group duplicates by connected component and flag the row to keep in each group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from peerlens.operators.components import connected_components
from peerlens.operators.skew import salted_join


def assign_components(
    df: DataFrame, key: str, edges: DataFrame, spread_by: str
) -> DataFrame:
    """Add ``component_id``, the smallest id reachable from ``key`` through ``edges``, and a ``kept`` flag.

    A row is kept if its key equals the component id or is null. Skewed keys are salted by ``spread_by``.
    """
    roots = connected_components(edges).withColumnRenamed("node", key)
    component_id = coalesce("root", key)
    joined = salted_join(df, roots, [key], "left", spread_by=spread_by)
    return joined.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(col(key))}
    ).drop("root")
