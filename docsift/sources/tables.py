"""Readers for the raw input tables, with delivery de-duplication.

Every reader takes the folder holding the tables and the columns it needs, so
the Parquet scan reads only those columns and filters can be pushed to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """One input table (`<base_dir>/<name>.parquet`), projected to `columns`."""
    df = spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
    return df.select(*columns) if columns else df


def requests(spark: SparkSession, base_dir: str, received_until=None, after: tuple[str, int] | None = None) -> DataFrame:
    """Mutation requests, one row per batch_id (redelivered copies are identical).

    received_until: keep only requests received at or before this time; after: only
    those that come after this (received_at, batch_id). Both filters are applied
    before de-duplication, so they reach the Parquet scan.
    """
    batches = read_table(spark, base_dir, "doc_batches", ["batch_id", "coll_name", "received_at", "delete_json"])
    if received_until is not None:
        batches = batches.filter(F.col("received_at") <= F.lit(str(received_until)).cast("timestamp_ntz"))
    if after is not None:
        at = F.lit(after[0]).cast("timestamp_ntz")
        batches = batches.filter((F.col("received_at") >= at) & ((F.col("received_at") > at) | (F.col("batch_id") > after[1])))
    return batches.dropDuplicates(["batch_id"])


def request_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents to add, one row per (batch_id, seq) (redelivered copies are identical)."""
    rows = read_table(spark, base_dir, "doc_rows", ["batch_id", "seq", "doc"])
    return rows.dropDuplicates(["batch_id", "seq"])


def dedupe_redelivered_batches(batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Delivery report per batch_id: how often the request and its rows arrived.

    Both sides are pre-aggregated per batch_id before the full outer join, so
    the join sees one row per request on each side.
    """
    b = batches.groupBy("batch_id").agg(
        F.first("coll_name").alias("coll_name"),
        F.first("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    r = rows.groupBy("batch_id").agg(
        F.count_distinct("seq").alias("rows"),
        F.count(F.lit(1)).alias("copies_of_rows"),
    )
    return b.join(r, "batch_id", "full").select(
        "batch_id",
        "coll_name",
        "received_at",
        F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("copies_of_rows", F.lit(0)).cast("bigint").alias("copies_of_rows"),
    )
