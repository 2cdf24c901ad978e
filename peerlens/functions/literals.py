"""Literal columns for lists and lookup tables."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or mapping, whereas ``lit`` would build one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
