"""Small shared helpers for join planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def schema_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side with at most one row per declared (collection, field).

    Its size is bounded by the registered schema (collection definitions are a
    fixed-size table), not by the documents, so no runtime check is needed.
    """
    return F.broadcast(df)
