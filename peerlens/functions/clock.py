"""Timestamp expressions for audit columns."""

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, lit, localtimestamp


def utc_now() -> Column:
    """Return the current query's start time in UTC, regardless of the session time zone."""
    return convert_timezone(None, lit("UTC"), localtimestamp())
