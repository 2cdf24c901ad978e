"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "123 456 !!!",
    "a",
    "Don't  stop,believing ; it's\xa0 fine  now　 .\n\n Next\x0bline\x1c end ",
    "ΣΊΣΥΦΟΣ İi J̌ é ́x 漢字 🙂 Straße. ǅ\0zero",
    "a<|endoftext|>b  <|endoftext|> <|ENDOFTEXT|> word.<|startoftext|>!",
    "x" * 40_000,
    " ".join(f"word{number % 5000}" for number in range(60_000)),
]

# One row per edge-case text, plus a row with a null id and a duplicated row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "this row has no id"),
    *[(99, "this row is repeated")] * 2,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "found",
    "row",
    "path",
    "node",
    "root",
    "count",
    "size",
    "length",
    "ids",
    "kept",
    "turn",
)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *[(name, pa.string()) for name in ("text", *extra_columns)],
        ]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create the edge-case documents with all-null metadata and extra columns with conflicting names."""
    documents = make_documents(spark, EDGE_CASE_ROWS, "lang", "source").withColumn(
        "n_chars", lit(None).cast("long")
    )
    return documents.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def words(
    rng: random.Random, count: int, syllables: Sequence[str] = tuple("abcdefghijklmnop")
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@contextmanager
def disable_partition_coalescing(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small test data stays partitioned like a large corpus."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    try:
        yield
    finally:
        spark.conf.unset(config_key)
