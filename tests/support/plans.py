"""Helpers for capturing and inspecting the physical plans of jobs that write their results."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, SparkSession


def get_explain_output(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def capture_write_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the context."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def write_spy(df: DataFrame):
        plans.append(get_explain_output(df))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(write_spy))
        yield plans


def shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input column names of each shuffle exchange."""
    return [
        set(re.findall(r"(\w+)#", names))
        for names in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    ]


def vehicle_shuffle_partition_counts(plan: str) -> list[int]:
    """Return the partition count of each shuffle whose first partition key is ``entity_id``."""
    return [
        int(num_partitions)
        for num_partitions in re.findall(
            r"hashpartitioning\(entity_id#[^)]*, (\d+)\)", plan
        )
    ]
