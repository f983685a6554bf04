"""Emptiness test that stops at the first row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_empty(df: DataFrame, name: str = "is_empty") -> DataFrame:
    """One row, true when ``df`` has no rows.

    Each task stops reading after its first row (``limit(1)``), so the answer
    never depends on reading the whole input.
    """
    return df.limit(1).agg((F.count(F.lit(1)) == 0).alias(name))
