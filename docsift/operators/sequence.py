"""Distributed running totals and dense numbering within groups.

A window partitioned by a collection would put a whole collection into one
task. Instead rows are range-partitioned on (group, order), each partition
computes its local running total, and the totals of earlier partitions of the
same group are added as an offset (the zipWithIndex scheme, in DataFrames).
The range-partitioned rows are checkpointed so both passes see the same
partitions, which also cuts the lineage for recovery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsift.session import checkpoint_dir, materialize


def running_total(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value: str | None,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add `out` = running sum of `value` (or row count when None) per group, in order.

    The order columns must make rows unique within a group.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    val = F.col(value) if value else F.lit(1)
    ranged = (
        df.withColumn("_val", val.cast("bigint"))
        .repartitionByRange(n, *keys)
        .withColumn("_part", F.spark_partition_id())
        .transform(materialize)
    )
    totals = ranged.groupBy("_part", *group_cols).agg(F.sum("_val").alias("_tot"))
    spec = Window.partitionBy(*group_cols) if group_cols else Window
    before = spec.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *group_cols, F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_part", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = ranged.withColumn("_run", F.sum("_val").over(local))
    return (
        numbered.join(offsets, ["_part", *group_cols], "left")
        .withColumn(out, (F.col("_run") + F.coalesce("_off", F.lit(0))).cast("bigint"))
        .drop("_val", "_part", "_run", "_off")
    )


def dense_number(df: DataFrame, group_cols: list[str], order_cols: list[str], out: str) -> DataFrame:
    """Add `out` = 1-based position of each row within its group, in order."""
    return running_total(df, group_cols, order_cols, None, out)
