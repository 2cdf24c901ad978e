from collections.abc import Iterator

import duckdb
import pytest

from peerlens.sources.datasets import dataset_path


@pytest.fixture(scope="module")
def corpus(given_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    """Yield an in-process DuckDB connection with the corpus tables registered as views."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.read_parquet(dataset_path(given_dir, name)).create_view(name)
        yield connection
