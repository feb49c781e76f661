"""Written collections read back equal the queries they publish (round trip)."""

import os
import tempfile

from pyspark.sql import functions as F

from docsift.plans import jobs


def test_compaction_keeps_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    out = tempfile.mkdtemp(prefix="docsift-out-")
    version = jobs.compact_collections(spark, base, out)
    docs = spark.read.parquet(f"{version}/docs").select("coll_name", "docno").distinct()
    per = docs.groupBy("coll_name").agg(F.count(F.lit(1)).alias("n"), F.max("docno").alias("m")).collect()
    assert per and all(r["n"] == r["m"] for r in per)


def test_search_answers_round_trip(spark, data_dir):
    from docsift.plans import search

    base = os.path.join(data_dir, "sf0.01")
    out = tempfile.mkdtemp(prefix="docsift-out-")
    version = jobs.answer_search_requests(spark, base, out)
    hits = spark.read.parquet(f"{version}/hits")
    expect = search.run_search_requests(spark, base)
    assert hits.exceptAll(expect).count() == 0 and expect.exceptAll(hits).count() == 0
    statuses = {r["status"] for r in spark.read.parquet(f"{version}/requests").collect()}
    assert statuses <= {"ok", "none", "error"} and "error" in statuses
