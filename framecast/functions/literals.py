"""Literal columns for fitted values."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a list or dict to a single typed literal; ``lit`` would build it element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
