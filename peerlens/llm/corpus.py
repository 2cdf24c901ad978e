"""Helpers for corpus tables, the held-out fold and tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from peerlens.sources.datasets import dataset_path, read_parquet

FOLDS = 4
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from a corpus directory."""
    return read_parquet(spark, dataset_path(data_dir, name))


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% fold that is excluded from training and reserved for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    Only the submitting machine needs the file; its contents are serialized with the tasks.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
