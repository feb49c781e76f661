"""The document pipeline: from raw requests to live collections.

Requests are applied per collection in order of (received_at, batch_id). Their
effects are computed as set operations rather than one request at a time:

* status: static checks per request (unknown collection, nothing to do, bad
  delete, bad value) plus the value-count check of point fields, whose widths
  are fixed by the first committed document with a value. Widths are settled
  in a short loop whose length is bounded by the number of declared point
  fields (each round fixes at least one field), not by the data;
* deletes: every distinct committed delete object is matched against the documents
  of committed requests of its collection that came before its last use (joins); a
  document's first matching delete after it was added removes it;
* insertion order: a distributed running count over the live documents.

Each stage is a lazily built DataFrame, memoised per Corpus; the wide
intermediate tables are checkpointed to the session's shared checkpoint
folder, which pins them for reuse and cuts the lineage for recovery.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.functions.text import tokenize_values
from docsift.functions.values import POINT_TYPES
from docsift.operators import clauses as C
from docsift.operators.documents import coerce_field_values, parse_documents
from docsift.operators.schema import register_collections
from docsift.operators.sequence import dense_number, running_total
from docsift.operators.util import schema_broadcast
from docsift.session import checkpoint_dir, materialize
from docsift.sources import tables



def _before(a_ts: str, a_id: str, b_ts: str, b_id: str):
    """(a_ts, a_id) sorts strictly before (b_ts, b_id)."""
    return (F.col(a_ts) < F.col(b_ts)) | ((F.col(a_ts) == F.col(b_ts)) & (F.col(a_id) < F.col(b_id)))


_SHARED: dict = {}


def _input_signature(
    spark: SparkSession, base_dir: str, names: tuple = ("collections", "doc_batches", "doc_rows")
) -> tuple:
    """Sizes and modification times of input tables (driver-side file listing)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{base_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            sig.append((name, int(summary.getLength()), int(summary.getFileCount()), int(fs.getFileStatus(path).getModificationTime())))
    return tuple(sig)


class Corpus:
    """All document collections built from one folder of request tables.

    as_of: only requests received at or before this local time are applied
    (the filter is pushed to the request scan).

    Corpus.shared(spark, folder) returns one instance per session, folder and
    unchanged input files, so several jobs of one application reuse the
    materialized stages instead of rebuilding them.

    before: a corpus that holds the effects of all requests up to `before.applied`.
    Only later ones are then read and applied to it; `live` has all live documents,
    while the stages before it (`coerced`, `statuses`, `committed_terms`) and
    `removals` tell of the new requests alone.
    """

    @classmethod
    def shared(cls, spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> "Corpus":
        key = (id(spark), base_dir, as_of, _input_signature(spark, base_dir))
        found = _SHARED.get(key)
        if found is None or found.spark is not spark:
            found = cls(spark, base_dir, as_of)
            _SHARED[key] = found
        return found

    def __init__(self, spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None, before: "Corpus | None" = None):
        self.spark = spark
        self.base_dir = base_dir
        self.as_of = as_of
        self.before = before
        checkpoint_dir(spark)

    # ---- inputs -------------------------------------------------------------

    @cached_property
    def collections(self) -> DataFrame:
        return tables.read_table(self.spark, self.base_dir, "collections")

    @cached_property
    def fields(self) -> DataFrame:
        """Registered fields (one row per declared field of each registered collection)."""
        return register_collections(self.collections).transform(materialize)

    @cached_property
    def requests(self) -> DataFrame:
        """All distinct requests (batch_id, coll_name, received_at, delete_json)."""
        return tables.requests(self.spark, self.base_dir, self.as_of, self.before.applied if self.before else None)

    @cached_property
    def rows(self) -> DataFrame:
        rows = tables.request_rows(self.spark, self.base_dir)
        if self.before:
            # ids rise with send time, so this leaves out most rows of earlier requests in the scan
            rows = rows.filter(F.col("batch_id") >= (self.requests.agg(F.min("batch_id")).first()[0] or 0))
        return rows

    @cached_property
    def field_rows(self) -> list:
        """Registered fields on the driver (schema-sized: one row per declared field)."""
        return self.fields.orderBy("coll_name", "position").collect()

    @cached_property
    def collection_names(self) -> DataFrame:
        """Registered collection names (schema-sized, broadcast after a size check)."""
        return schema_broadcast(self.fields.select("coll_name").distinct())

    @cached_property
    def registered_requests(self) -> DataFrame:
        return self.requests.join(self.collection_names, "coll_name")

    # ---- documents ------------------------------------------------------------

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_documents(self.registered_requests, self.rows, self.fields)

    @cached_property
    def coerced(self) -> DataFrame:
        """Typed values per (document, field) of registered requests, with text tokens."""
        df = coerce_field_values(self.parsed)
        df = df.withColumn(
            "tokens", F.when(F.col("type") == "text", tokenize_values(F.col("vals")))
        )
        return df.transform(materialize)

    # ---- delete queries -------------------------------------------------------

    @cached_property
    def delete_entries(self) -> DataFrame:
        """Per request with a delete: its objects' declared entries, plus well-formedness."""
        dels = self.registered_requests.filter(F.col("delete_json").isNotNull())
        objs, ok = C.json_objects(F.col("delete_json"), allow_array=True)
        dels = dels.withColumn("_objs", objs).withColumn("_ok", ok).withColumnRenamed("batch_id", "qid")
        return dels

    @cached_property
    def delete_clauses_all(self) -> DataFrame:
        dels = self.delete_entries
        entries = C.explode_entries(dels.filter("_ok"), F.col("_objs"), self.fields, ["qid", "coll_name", "received_at"])
        typed = C.typed_clauses(entries, "raw")
        return C.finish_clauses(typed, ["received_at", "malformed"]).transform(materialize)

    @cached_property
    def bad_delete(self) -> DataFrame:
        """batch_id of requests whose delete is not a JSON object/array of objects or has a malformed value."""
        shape = self.delete_entries.filter(~F.col("_ok")).select(F.col("qid").alias("batch_id"))
        values = self.delete_clauses_all.filter("malformed").select(F.col("qid").alias("batch_id"))
        return shape.unionByName(values).distinct()

    # ---- status ---------------------------------------------------------------

    @cached_property
    def _doc_checks(self) -> DataFrame:
        """Per document: any bad value."""
        return self.coerced.groupBy("batch_id", "seq").agg(F.min(F.col("ok").cast("int")).alias("doc_ok"))

    @cached_property
    def _point_values(self) -> DataFrame:
        """(document, point field) rows that carry values, with their count and byte width."""
        return self.coerced.filter(F.col("type").isin(*POINT_TYPES) & (F.col("n_values") > 0)).select(
            "batch_id",
            "seq",
            "coll_name",
            "received_at",
            "field",
            "n_values",
            F.coalesce("byte_width", F.lit(0)).alias("bw"),
        )

    @cached_property
    def _request_fields(self) -> DataFrame:
        """Per (request, point field): first document's width, the spread, and an internal break."""
        pv = self._point_values
        agg = pv.groupBy("batch_id", "coll_name", "received_at", "field").agg(
            F.min_by(F.struct("n_values", "bw"), "seq").alias("_first"),
            F.min("n_values").alias("min_n"),
            F.max("n_values").alias("max_n"),
            F.min("bw").alias("min_bw"),
            F.max("bw").alias("max_bw"),
        )
        return agg.select(
            "batch_id",
            "coll_name",
            "received_at",
            "field",
            F.col("_first.n_values").alias("first_n"),
            F.col("_first.bw").alias("first_bw"),
            "min_n",
            "max_n",
            "min_bw",
            "max_bw",
            ((F.col("min_n") != F.col("max_n")) | (F.col("min_bw") != F.col("max_bw")) | (F.col("min_bw") < 0)).alias(
                "internal_break"
            ),
        ).transform(materialize)

    @cached_property
    def _static(self) -> DataFrame:
        """Per distinct request: the first static reason to reject it, if any."""
        reqs = self.requests.select("batch_id", "coll_name", "received_at", "delete_json")
        names = self.collection_names.withColumn("_reg", F.lit(True))
        docs = self._doc_checks.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum(1 - F.col("doc_ok")).alias("n_bad_docs")
        )
        bad_del = self.bad_delete.withColumn("_bad_delete", F.lit(True))
        df = reqs.join(names, "coll_name", "left").join(docs, "batch_id", "left").join(bad_del, "batch_id", "left")
        reason = (
            F.when(F.col("_reg").isNull(), F.lit("unknown_collection"))
            .when(F.col("delete_json").isNull() & F.coalesce(F.col("n_rows") == 0, F.lit(True)), F.lit("nothing_to_do"))
            .when(F.col("_bad_delete").isNotNull(), F.lit("bad_delete"))
            .when(F.coalesce(F.col("n_bad_docs"), F.lit(0)) > 0, F.lit("bad_value"))
        )
        return df.select(
            "batch_id",
            "coll_name",
            "received_at",
            reason.alias("static_reason"),
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        ).transform(materialize)

    def _statuses_given(self, fixed: DataFrame) -> DataFrame:
        """Per request: committed flag and dimension break, given widths fixed so far."""
        rf = self._request_fields.join(F.broadcast(fixed), ["coll_name", "field"], "left")
        later = _before("fix_received_at", "fix_batch_id", "received_at", "batch_id")
        consistent = (
            (F.col("min_n") == F.col("fix_n"))
            & (F.col("max_n") == F.col("fix_n"))
            & (F.col("min_bw") == F.col("fix_bw"))
            & (F.col("max_bw") == F.col("fix_bw"))
        )
        ext = F.col("fix_n").isNotNull() & later & ~consistent
        per_req = rf.groupBy("batch_id").agg(F.max((F.col("internal_break") | ext).cast("int")).alias("_dim"))
        st = self._static.join(per_req, "batch_id", "left")
        committed = F.col("static_reason").isNull() & (F.coalesce("_dim", F.lit(0)) == 0)
        return st.withColumn("committed", committed).withColumn("dim_break", F.coalesce("_dim", F.lit(0)) == 1)

    _FIXED_SCHEMA = T.StructType(
        [
            T.StructField("coll_name", T.StringType()),
            T.StructField("field", T.StringType()),
            T.StructField("fix_n", T.IntegerType()),
            T.StructField("fix_bw", T.IntegerType()),
            T.StructField("fix_received_at", T.TimestampNTZType()),
            T.StructField("fix_batch_id", T.LongType()),
        ]
    )

    @cached_property
    def widths(self) -> DataFrame:
        """Fixed (value count, byte width) per (collection, point field), with the fixing request.

        Each round finds, per collection, the earliest committed request that
        carries a value for a field without a width yet; its widths are final
        because every earlier request only depends on widths fixed before it.
        The loop runs at most once per declared point field.
        """
        fixed_rows: list = [tuple(r) for r in self.before.widths.collect()] if self.before else []
        max_rounds = sum(1 for r in self.field_rows if r["type"] in POINT_TYPES) + 1
        for _ in range(max_rounds):
            fixed = self.spark.createDataFrame(fixed_rows, self._FIXED_SCHEMA)
            st = self._statuses_given(fixed).filter("committed").select("batch_id")
            cand = self._request_fields.join(st, "batch_id").join(fixed.select("coll_name", "field"), ["coll_name", "field"], "left_anti")
            first = cand.groupBy("coll_name", "field").agg(
                F.min_by(F.struct("first_n", "first_bw", "received_at", "batch_id"), F.struct("received_at", "batch_id")).alias("c")
            )
            earliest = first.groupBy("coll_name").agg(F.min(F.struct("c.received_at", "c.batch_id")).alias("m"))
            new = (
                first.join(earliest, "coll_name")
                .filter((F.col("c.received_at") == F.col("m.received_at")) & (F.col("c.batch_id") == F.col("m.batch_id")))
                .select(
                    "coll_name",
                    "field",
                    F.col("c.first_n").cast("int").alias("fix_n"),
                    F.col("c.first_bw").cast("int").alias("fix_bw"),
                    F.col("c.received_at").alias("fix_received_at"),
                    F.col("c.batch_id").alias("fix_batch_id"),
                )
                .collect()
            )
            if not new:
                break
            fixed_rows.extend(tuple(r) for r in new)
        return self.spark.createDataFrame(fixed_rows, self._FIXED_SCHEMA)

    @cached_property
    def statuses(self) -> DataFrame:
        """Per distinct request: status, reason, bad_rows (documents with a bad value or width break)."""
        widths = self.widths
        st = self._statuses_given(widths)
        # document-level width breaks, against the fixed width or the request's own first document
        pv = self._point_values.join(F.broadcast(widths), ["coll_name", "field"], "left")
        first = self._request_fields.select("batch_id", "field", "first_n", "first_bw")
        pv = pv.join(first, ["batch_id", "field"])
        use_fixed = F.col("fix_n").isNotNull() & _before("fix_received_at", "fix_batch_id", "received_at", "batch_id")
        ref_n = F.when(use_fixed, F.col("fix_n")).otherwise(F.col("first_n"))
        ref_bw = F.when(use_fixed, F.col("fix_bw")).otherwise(F.col("first_bw"))
        brk = (F.col("n_values") != ref_n) | (F.col("bw") != ref_bw) | (F.col("bw") < 0)
        doc_break = pv.filter(brk).select("batch_id", "seq").distinct().withColumn("_brk", F.lit(1))
        docs = self._doc_checks.join(doc_break, ["batch_id", "seq"], "left")
        bad = docs.filter((F.col("doc_ok") == 0) | F.col("_brk").isNotNull()).groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("bad_rows")
        )
        reason = F.coalesce(F.col("static_reason"), F.when(F.col("dim_break"), F.lit("dimension")))
        status = (
            F.when(F.col("static_reason").isin("unknown_collection", "nothing_to_do"), F.lit("ignored"))
            .when(reason.isNotNull(), F.lit("rejected"))
            .otherwise(F.lit("committed"))
        )
        out = st.join(bad, "batch_id", "left").select(
            "batch_id",
            "coll_name",
            "received_at",
            status.alias("status"),
            reason.alias("reason"),
            F.when(reason.isNull(), F.lit(0)).otherwise(F.coalesce("bad_rows", F.lit(0))).cast("int").alias("bad_rows"),
            "n_rows",
        )
        return out.transform(materialize)

    # ---- committed effects ------------------------------------------------------

    @cached_property
    def committed(self) -> DataFrame:
        return self.statuses.filter(F.col("status") == "committed").select("batch_id", "coll_name", "received_at")

    @cached_property
    def committed_values(self) -> DataFrame:
        """Typed field values of documents of committed requests."""
        return self.coerced.join(self.committed.select("batch_id"), "batch_id", "left_semi")

    @cached_property
    def committed_docs(self) -> DataFrame:
        """(batch_id, seq, coll_name, received_at) of every added document."""
        # every document has a row for the first declared field
        return self.committed_values.where("position = 1").select("batch_id", "seq", "coll_name", "received_at").distinct()

    @cached_property
    def committed_terms(self) -> DataFrame:
        """Postings of committed documents: (coll_name, field, term, batch_id, seq, tf).

        Built once; delete matching uses it for text clauses and the search
        postings are its live rows.
        """
        from docsift.operators.analysis import postings, token_table

        return postings(token_table(self.committed_values)).transform(materialize)

    def _points(self, values: DataFrame, terms: DataFrame) -> DataFrame:
        """Searchable points: typed values of non-text fields plus term rows of text fields."""
        others = C.document_points(values.filter(F.col("type") != "text"))
        text = terms.select(
            "coll_name",
            "field",
            F.lit("text").alias("type"),
            "batch_id",
            "seq",
            F.col("term").alias("eq_key"),
            F.col("term").alias("v_s"),
            F.lit(None).cast("bigint").alias("v_l"),
            F.lit(None).cast("double").alias("v_d"),
        )
        return others.unionByName(text)

    @cached_property
    def _committed_delete_clauses(self) -> DataFrame:
        return self.delete_clauses_all.join(self.committed.select(F.col("batch_id").alias("qid")), "qid", "left_semi")

    @cached_property
    def _distinct_deletes(self) -> tuple[DataFrame, DataFrame]:
        """Clauses of one of each set of equal delete objects, and when documents were deleted by it.

        The clauses also hold the last delete by the object (last_at, last_id); the
        second table has (qid, obj_idx, at, id), one row per object and request.
        """
        cl = self._committed_delete_clauses
        what = ["field", "kind", "eq_key", "lo_s", "hi_s", "lo_incl", "hi_incl", "lo_l", "hi_l", "lo_d", "hi_d"]
        asked = F.to_json(F.struct("coll_name", F.sort_array(F.collect_set(F.struct(*what))).alias("clauses")))
        objects = cl.groupBy("qid", "obj_idx", "coll_name", "received_at").agg(asked.alias("what")).transform(materialize)
        one = objects.groupBy("what").agg(
            F.min(F.struct("qid", "obj_idx")).alias("one"), F.max(F.struct("received_at", "qid")).alias("last")
        )
        deletes = objects.select("what", F.col("received_at").alias("at"), F.col("qid").alias("id")).join(one, "what")
        kept = one.select("one.*", F.col("last.received_at").alias("last_at"), F.col("last.qid").alias("last_id"))
        return cl.join(kept, ["qid", "obj_idx"]), deletes.select("one.*", "at", "id").distinct()

    @cached_property
    def removals(self) -> DataFrame:
        """Per removed document: the first committed delete request that matched it.

        Equal delete objects are matched with documents once. Their requests and the
        documents are then put in order of time, which gives the next delete after each
        document without pairing it with all of them.

        Columns: del_batch_id, del_received_at, batch_id, seq, coll_name.
        """
        clauses, deletes = self._distinct_deletes
        points = self._points(self.committed_values, self.committed_terms)
        docs = self.committed_docs
        if self.before:
            points = points.unionByName(self.before.live_points)
            docs = docs.unionByName(self.before.live.select(docs.columns))
        doc_order = docs.select("batch_id", "seq", F.col("received_at").alias("doc_received_at"))

        def added_before(hits: DataFrame) -> DataFrame:
            h = hits.join(doc_order, ["batch_id", "seq"])
            return h.filter(_before("doc_received_at", "batch_id", "last_at", "last_id"))

        matched = C.match_objects(clauses, points, ["coll_name", "last_at", "last_id"], doc_filter=added_before)
        query = ["qid", "obj_idx"]
        added = matched.join(doc_order, ["batch_id", "seq"]).select(
            *query, F.col("doc_received_at").alias("at"), F.col("batch_id").alias("id"), "seq", "coll_name", F.lit(0).alias("deletes")
        )
        both = added.unionByName(deletes.withColumn("deletes", F.lit(1)), allowMissingColumns=True).withColumn("added", F.col("deletes") == 0)
        # a request's own delete comes before the documents that it adds
        placed = running_total(both, query, ["at", "id", "added", "seq"], "deletes", "number").transform(materialize)
        following = placed.where("not added").select(*query, "number", F.struct(F.col("at").alias("received_at"), F.col("id").alias("qid")).alias("d"))
        met = placed.where("added").withColumn("number", F.col("number") + 1).join(following, [*query, "number"])
        per_doc = met.groupBy(F.col("id").alias("batch_id"), "seq", "coll_name").agg(F.min("d").alias("d"))
        return per_doc.select(
            F.col("d.qid").alias("del_batch_id"),
            F.col("d.received_at").alias("del_received_at"),
            "batch_id",
            "seq",
            "coll_name",
        ).transform(materialize)

    @cached_property
    def live_points(self) -> DataFrame:
        """Searchable points of all live documents."""
        alive = self.live.select("batch_id", "seq")
        return self._points(self.coerced, self.committed_terms).join(alive, ["batch_id", "seq"], "left_semi")

    @cached_property
    def code_of(self) -> DataFrame:
        """code text per document ('' when absent or null, first value of a list)."""
        return self.coerced.filter(F.col("field") == "code").select(
            "batch_id", "seq", F.coalesce(F.get("vals", 0), F.lit("")).alias("code")
        )

    @cached_property
    def live(self) -> DataFrame:
        """Live documents: batch_id, seq, coll_name, code, ins_order, received_at."""
        docs = self.committed_docs.join(self.code_of, ["batch_id", "seq"], "left").withColumn("code", F.coalesce("code", F.lit("")))
        if self.before:
            docs = docs.unionByName(self.before.live.select(docs.columns))
        alive = docs.join(self.removals.select("batch_id", "seq"), ["batch_id", "seq"], "left_anti")
        numbered = dense_number(alive, ["coll_name"], ["received_at", "batch_id", "seq"], "ins_order")
        return numbered.select("batch_id", "seq", "coll_name", "code", "ins_order", "received_at").transform(materialize)

    @cached_property
    def live_values(self) -> DataFrame:
        """Typed field values of live documents, with ins_order."""
        return self.coerced.join(
            self.live.select("batch_id", "seq", "ins_order"), ["batch_id", "seq"]
        )

    @cached_property
    def request_effects(self) -> DataFrame:
        """Per distinct request: status, n_deleted, n_added, live_after."""
        st = self.statuses
        dels = self.removals.groupBy(F.col("del_batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("n_deleted"))
        eff = st.join(dels, "batch_id", "left").select(
            "batch_id",
            "coll_name",
            "received_at",
            "status",
            F.coalesce("n_deleted", F.lit(0)).cast("bigint").alias("n_deleted"),
            F.when(F.col("status") == "committed", F.col("n_rows")).otherwise(F.lit(0)).cast("bigint").alias("n_added"),
        )
        eff = eff.withColumn("_delta", F.col("n_added") - F.col("n_deleted"))
        with_total = running_total(eff, ["coll_name"], ["received_at", "batch_id"], "_delta", "live_after")
        return with_total.drop("_delta")

    @cached_property
    def self_matches(self) -> DataFrame:
        """(qid, batch_id, seq): rows a committed request adds that its own delete would match.

        They stay live: a delete only applies to documents added before it.
        """
        # a request's rows are a collection of their own here, so no other rows are met
        cl = self._committed_delete_clauses.withColumn("coll_name", F.col("qid").cast("string"))
        points = self._points(self.committed_values, self.committed_terms).withColumn("coll_name", F.col("batch_id").cast("string"))
        matched = C.match_objects(cl, points, [])
        return matched.select("qid", "batch_id", "seq").distinct()

    def collection_values(self, coll_name: str) -> DataFrame:
        """Live typed values of one collection, one row per (document, field)."""
        return self.live_values.filter(F.col("coll_name") == coll_name)

    def declared_fields(self, coll_name: str) -> list:
        """Declared fields of a registered collection, in order (schema-sized, read on the driver)."""
        return [(r["field"], r["type"], r["sort"], r["stored"]) for r in self.field_rows if r["coll_name"] == coll_name]

    def text_index(self, collections: list[str] | None = None):
        """The text index over live documents of `collections` (None = all), built once."""
        from docsift.plans.index import TextIndex

        key = tuple(collections) if collections is not None else None
        cache = self.__dict__.setdefault("_indexes", {})
        if key not in cache:
            cache[key] = TextIndex(self, collections)
        return cache[key]
