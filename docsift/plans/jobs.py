"""Jobs that write collections and answers: ingest, compaction, log retention, search answers.

Each job writes a complete new version of its output folder (documents,
tombstones, postings, lengths, quarantine...) and then publishes it with one
pointer write, so readers see either the old or the new version, never a
half-written one. A version records the signature of the inputs it was built
from; running a job again on unchanged inputs publishes nothing new, so a
stopped job can simply be started again without applying anything twice.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.plans import store
from docsift.plans.corpus import Corpus, _input_signature
from docsift.plans.logs import hits_per_day, log_terms, log_view
from docsift.session import checkpoint_dir
from docsift.sources import tables


def _already_built(spark: SparkSession, out_dir: str, signature: str) -> str | None:
    current = store.current_version(spark, out_dir)
    if current and store.read_text(spark, f"{current}/_SIGNATURE") == signature:
        return current
    return None


def _publish(
    spark: SparkSession, out_dir: str, frames: dict[str, DataFrame], signature: str, partitions: dict | None = None
) -> str:
    version = f"v-{uuid.uuid4().hex[:12]}"
    base = f"{out_dir.rstrip('/')}/{version}"
    for name, df in frames.items():
        writer = df.write.mode("error")
        if partitions and name in partitions:
            writer = writer.partitionBy(*partitions[name])
        writer.parquet(f"{base}/{name}")
    store.write_text(spark, f"{base}/_SIGNATURE", signature)
    store.write_text(spark, f"{out_dir.rstrip('/')}/_CURRENT", version)
    return base


def ingest_collections(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Apply every request and publish the collections: returns the published version folder.

    Tables: docs (typed values of live documents with insertion order),
    tombstones (removed documents and the request that removed them),
    postings and lengths of live text fields, requests (status and effects of
    every request), quarantine (rows of rejected requests).
    """
    signature = json.dumps(["ingest", _input_signature(spark, base_dir)])
    done = _already_built(spark, out_dir, signature)
    if done:
        return done
    c = Corpus.shared(spark, base_dir)
    index = c.text_index()
    rejected = c.statuses.filter(F.col("status") == "rejected").select("batch_id", "reason")
    frames = {
        "docs": c.live_values.select(
            "coll_name", "batch_id", "seq", "ins_order", "field", "type", "vals", "long_values", "double_values", "bytes_values"
        ),
        "tombstones": c.removals,
        "postings": index.postings.repartitionByRange("coll_name", "field", "term").sortWithinPartitions(
            "coll_name", "field", "term"
        ),
        "lengths": index.lengths,
        "requests": c.request_effects.join(c.statuses.select("batch_id", "reason", "bad_rows"), "batch_id"),
        "quarantine": c.rows.join(rejected, "batch_id"),
    }
    return _publish(spark, out_dir, frames, signature)


def compact_collections(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Publish the live documents as one batch with dense docno (= insertion order), with
    postings and lengths rebuilt for live rows only; removed rows are gone."""
    signature = json.dumps(["compact", _input_signature(spark, base_dir)])
    done = _already_built(spark, out_dir, signature)
    if done:
        return done
    c = Corpus.shared(spark, base_dir)
    index = c.text_index()
    docno = c.live.select("batch_id", "seq", F.col("ins_order").alias("docno"))
    frames = {
        "docs": c.live_values.join(docno, ["batch_id", "seq"]).select(
            "coll_name", "docno", "batch_id", "seq", "field", "type", "vals", "long_values", "double_values", "bytes_values"
        ),
        "postings": index.postings.join(docno, ["batch_id", "seq"]).select("coll_name", "field", "term", "docno", "tf"),
        "lengths": index.lengths.join(docno, ["batch_id", "seq"]).select("coll_name", "field", "docno", "dl"),
    }
    return _publish(spark, out_dir, frames, signature)


def write_log_collection(spark: SparkSession, base_dir: str, out_dir: str, cutoff: str | None = None) -> str:
    """Publish the log collection partitioned by day, with its postings.

    With `cutoff`, every day that sorts before it is left out: whole day
    partitions and their postings disappear together in one published step.
    """
    signature = json.dumps(["logs", cutoff, _input_signature(spark, base_dir, ("log_lines",))])
    done = _already_built(spark, out_dir, signature)
    if done:
        return done
    view = log_view(spark, base_dir)
    if cutoff is not None:
        view = view.filter(F.col("day") >= F.lit(cutoff))
    frames = {"lines": view, "postings": log_terms(view)}
    return _publish(spark, out_dir, frames, signature, {"lines": ["day"], "postings": ["day"]})


def drop_old_days(spark: SparkSession, out_dir: str, cutoff: str) -> None:
    """Retention on the published log collection: from now on, no reader finds a day that sorts before `cutoff`.

    Lines and postings of a day disappear together, in one rename, and nothing is
    copied. An earlier cutoff than the last one changes nothing.
    """
    store.write_text(spark, f"{out_dir.rstrip('/')}/_FIRST_DAY", max(cutoff, _first_day(spark, out_dir)))


def _first_day(spark: SparkSession, out_dir: str) -> str:
    return store.read_text(spark, f"{out_dir.rstrip('/')}/_FIRST_DAY") or ""


def read_log_collection(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Lines and terms of the published log collection, for `days_with_matches` and `page_hits`.

    Both lie in a folder for each day, so a search reads only the days it asks
    for, and a day that was left out is not found any more.
    """
    current = store.current_version(spark, out_dir)
    if current is None:
        raise FileNotFoundError(f"no log collection has been published in {out_dir}")
    line = "host string, log_file string, number int, day string"
    kept = F.col("day") >= _first_day(spark, out_dir)
    lines = spark.read.schema(f"{line}, line string, first_shipped_at timestamp_ntz, copies bigint").parquet(f"{current}/lines")
    return lines.where(kept), spark.read.schema(f"{line}, term string").parquet(f"{current}/postings").where(kept)


def answer_search_requests(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Publish the answers of every logged index search: hits per request, and the
    status (ok, none, error) with paging of every request, failed ones included."""
    from docsift.plans import search

    names = ("collections", "doc_batches", "doc_rows", "search_requests")
    signature = json.dumps(["search", _input_signature(spark, base_dir, names)])
    done = _already_built(spark, out_dir, signature)
    if done:
        return done
    c = Corpus.shared(spark, base_dir)
    frames = {
        "hits": search.run_search_requests(spark, base_dir),
        "requests": search.parsed_requests(c, base_dir).select("req_id", "coll_name", "status", "offset", "lim", "n_clauses"),
    }
    return _publish(spark, out_dir, frames, signature)


def retained_log_hits(spark: SparkSession, base_dir: str, cutoff: str = "2026-11-01") -> DataFrame:
    """Publish the log collection, drop its days before `cutoff`, and count per remaining day the lines that match each text users searched for."""
    out = f"{checkpoint_dir(spark)}/logs-{uuid.uuid4().hex[:12]}"
    write_log_collection(spark, base_dir, out)
    drop_old_days(spark, out, cutoff)
    asked = tables.read_table(spark, base_dir, "search_requests", ["endpoint", "params"]).where(F.col("endpoint").isin("logserver/list", "logserver/pages"))
    lines, terms = read_log_collection(spark, out)
    return hits_per_day(lines, asked.select("params.search"), terms)
