"""Top-k per group without sorting a whole hot group in one task.

Phase one ranks inside (group, bucket) slices, bucket = hash of the row key,
and keeps k rows per slice; phase two ranks the at most k * buckets survivors
of each group. Both phases are window functions; the rank filter lets Spark
apply its window group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64


def bucket_of(row_key: list[str]) -> Column:
    return F.pmod(F.hash(*row_key), F.lit(BUCKETS))


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column], k: Column | int, row_key: list[str], out: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by `order`; `k` may be a per-row column.

    Rows that already have a `_bucket`, and are partitioned by it, are not moved for phase one.
    """
    kcol = F.lit(k) if isinstance(k, int) else k
    staged = df if "_bucket" in df.columns else df.withColumn("_bucket", bucket_of(row_key))
    w1 = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    staged = staged.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= kcol)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = staged.withColumn(out, F.row_number().over(w2).cast("int")).filter(F.col(out) <= kcol)
    return ranked.drop("_bucket", "_r1")
