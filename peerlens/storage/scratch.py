"""Scratch space in the cluster's shared checkpoint directory, where data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from peerlens.storage.files import TemporaryFolder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "short_lived_folder", default=None
)


def output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for output with no explicit destination. It is not cleaned up."""
    return f"{_checkpoint_dir(spark)}/peerlens-output/{prefix}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate data, deleted when the application or ``scoped_scratch`` block exits."""
    folder = _scoped_scratch_folder.get() or _get_app_scratch_folder(
        spark, _checkpoint_dir(spark)
    )
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scoped_scratch(spark: SparkSession) -> Iterator[None]:
    """Write scratch data created in this block to a temporary folder that is deleted on exit."""
    folder = TemporaryFolder(spark, _checkpoint_dir(spark))
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to Parquet in shared scratch space and read it back, so it is computed only once.

    This truncates the lineage and keeps generated IDs and floating-point sums stable. It also gives the optimizer
    a measured size, so the result is broadcast in a join only when it is under Spark's threshold.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


@cache
def _get_app_scratch_folder(
    spark: SparkSession, checkpoint_dir: str
) -> TemporaryFolder:
    return TemporaryFolder(spark, checkpoint_dir)


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="peerlens-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")
