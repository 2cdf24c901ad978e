"""Persistence and logging of job run metrics."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from peerlens.storage.files import write_json_atomically, unique_name

log = logging.getLogger(__name__)


def save_run_metrics(
    spark: SparkSession, folder: str, job_name: str, metrics: Mapping[str, Any]
) -> None:
    """Write a run's metrics to ``<folder>/runs/<job_name>-<timestamp>-<id>.json`` and log them."""
    write_json_atomically(
        spark, f"{folder}/runs/{unique_name(job_name)}.json", dict(metrics)
    )
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name} {value}" for name, value in metrics.items()),
    )
