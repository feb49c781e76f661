"""Document collection jobs: registration, parsing, validation and the live view.

Every function takes the Spark session and the folder holding the request
tables, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.operators.documents import normalize_dates as _normalize_dates
from docsift.operators.schema import registered_settings
from docsift.plans.corpus import Corpus
from docsift.sources import tables

DOCUMENT_COLLECTIONS = ["notices", "goods", "test"]


def register_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered fields: the first valid definition per collection name."""
    return Corpus.shared(spark, base_dir).fields


def rejected_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collection definitions that were not registered: empty, invalid (with the
    offending field and its problem) or a later re-open of a registered name."""
    from docsift.operators.schema import rejected_definitions as rejected

    return rejected(tables.read_table(spark, base_dir, "collections"))


def parse_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw texts of every declared field of every document of a registered collection."""
    return Corpus.shared(spark, base_dir).parsed.select(
        "batch_id", "seq", "coll_name", "field", "type", "is_list", "values"
    )


def coerce_field_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed values per (document, field) and whether they are all valid."""
    return Corpus.shared(spark, base_dir).coerced.select(
        "batch_id", "seq", "field", "type", "ok", "n_values", "long_values", "double_values", "bytes_values"
    )


def normalize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-blank date value parsed to UTC+8 wall time and epoch millis."""
    return _normalize_dates(Corpus.shared(spark, base_dir).parsed)


def validate_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commit or reject-whole decision per request, with the first reason."""
    return Corpus.shared(spark, base_dir).statuses.select("batch_id", "coll_name", "status", "reason", "bad_rows")


def check_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed value count (and binary byte width) per point field, and documents breaking it."""
    c = Corpus.shared(spark, base_dir)
    widths = c.widths
    st = c.statuses.select("batch_id", "status", "reason")
    pv = c._point_values.join(st, "batch_id").filter(
        (F.col("status") == "committed") | (F.col("reason") == "dimension")
    )
    pv = pv.join(F.broadcast(widths), ["coll_name", "field"])
    breaks = (F.col("n_values") != F.col("fix_n")) | (F.col("bw") != F.col("fix_bw")) | (F.col("bw") < 0)
    agg = pv.groupBy("coll_name", "field").agg(
        F.sum(((F.col("status") == "committed")).cast("int")).alias("docs_with_value"),
        F.sum(breaks.cast("int")).alias("breaking_docs"),
    )
    types = c.fields.select("coll_name", "field", "type")
    return (
        widths.join(types, ["coll_name", "field"])
        .join(agg, ["coll_name", "field"], "left")
        .select(
            "coll_name",
            "field",
            F.col("fix_n").cast("int").alias("dims"),
            F.when(F.col("type") == "binary", F.col("fix_bw")).cast("int").alias("byte_width"),
            F.coalesce("docs_with_value", F.lit(0)).cast("bigint").alias("docs_with_value"),
            F.coalesce("breaking_docs", F.lit(0)).cast("bigint").alias("breaking_docs"),
        )
    )


def derive_sort_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared sort keys of live documents; sorted/numeric kinds flag several values."""
    c = Corpus.shared(spark, base_dir)
    v = c.live_values.filter(F.col("sort").isNotNull() & (F.col("type") != "binary"))
    t = F.col("type")
    texts = F.filter(F.col("vals"), lambda x: ~x.rlike(r"^\s*$"))
    text_keys = F.when(t == "date", F.transform(F.col("long_values"), lambda x: x.cast("string"))).otherwise(texts)
    num_keys = (
        F.when(t.isin("int", "long", "date"), F.transform(F.col("long_values"), lambda x: x.cast("double")))
        .when(t.isin("float", "double"), F.col("double_values"))
        .otherwise(F.transform(texts, lambda x: F.when(x.rlike(r"^[+-]?[0-9]+$"), x.try_cast("bigint")).cast("double")))
    )
    sorted_kind = F.col("sort").isin("sorted", "sortedset")
    keyed = v.select(
        "batch_id",
        "seq",
        "field",
        "coll_name",
        F.col("sort").alias("kind"),
        F.when(sorted_kind, text_keys).alias("text_keys"),
        F.when(~sorted_kind, num_keys).alias("num_keys"),
    )
    n_keys = F.coalesce(F.size("text_keys"), F.size("num_keys"))
    return keyed.filter(n_keys > 0).withColumn(
        "multi_flag", F.col("kind").isin("sorted", "numeric") & (n_keys > 1)
    )


def stored_projection(c: Corpus, coll_name: str, docs: DataFrame | None = None) -> DataFrame:
    """Live documents of one collection shaped for output, one column per declared field.

    Unstored fields are null. A string, text or store field that is missing or null
    holds ''; an empty list, and any other field without a value, gives null. Each
    column has the first value, numbers typed, dates and base64 as they were sent;
    `<field>__all` has all values as texts. A text or date that is a field's only
    value is trimmed of all characters up to U+0020.

    docs: only these (batch_id, seq).
    """
    fields = c.declared_fields(coll_name)
    v = c.collection_values(coll_name)
    if docs is not None:
        v = v.join(docs, ["batch_id", "seq"], "left_semi")
    texts = F.when(F.col("type").isin("string", "text", "store"), F.coalesce("values", F.array(F.lit("")))).otherwise(F.col("vals"))
    trimmed = F.transform(texts, lambda x: F.regexp_replace(x, r"^[\x00-\x20]+|[\x00-\x20]+$", ""))
    v = v.withColumn("texts", F.when((F.size(texts) == 1) & (F.col("type") != "binary"), trimmed).when(F.size(texts) > 0, texts))
    numbers = {"int": ("long_values", "int"), "long": ("long_values", "long"), "float": ("double_values", "float"), "double": ("double_values", "double")}
    aggs = []
    for name, ftype, _sort, stored in fields:
        pick = (F.col("field") == name) & F.lit(bool(stored))
        values, kind = numbers.get(ftype, ("texts", "string"))
        aggs.append(F.max(F.when(pick, F.get(values, 0))).cast(kind).alias(name))
        aggs.append(F.max(F.when(pick, F.col("texts"))).alias(f"{name}__all"))
    return v.groupBy("batch_id", "seq", "ins_order").agg(*aggs)


def project_stored_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every live notice as its stored fields (tags as the list of its values)."""
    shaped = stored_projection(Corpus.shared(spark, base_dir), "notices")
    return shaped.select(
        "batch_id",
        "seq",
        F.col("code").cast("string"),
        F.col("title").cast("string"),
        F.col("tags__all").alias("tags"),
        F.col("level").cast("int"),
        F.col("views").cast("bigint"),
        F.col("score").cast("float"),
        F.col("price").cast("double"),
        F.col("published").cast("string"),
        F.col("icon").cast("string"),
        F.col("memo").cast("string"),
    )


def dedupe_redelivered_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each request and its rows were delivered."""
    batches = tables.read_table(spark, base_dir, "doc_batches", ["batch_id", "coll_name", "received_at"])
    rows = tables.read_table(spark, base_dir, "doc_rows", ["batch_id", "seq"])
    return tables.dedupe_redelivered_batches(batches, rows)


def live_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents live after all requests, with their insertion order."""
    return Corpus.shared(spark, base_dir).live


def apply_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents removed by each committed delete query (the first one that matched)."""
    c = Corpus.shared(spark, base_dir)
    return c.removals.join(c.code_of, ["batch_id", "seq"], "left").select(
        F.col("del_batch_id").cast("bigint"), "batch_id", "seq", F.coalesce("code", F.lit("")).alias("code")
    )


def apply_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that both delete and add: what was removed, and proof own rows survive."""
    c = Corpus.shared(spark, base_dir)
    reqs = c.committed.join(c.requests.filter(F.col("delete_json").isNotNull()).select("batch_id"), "batch_id")
    eff = c.request_effects.select("batch_id", "n_deleted", "n_added")
    reqs = reqs.join(eff, "batch_id").filter(F.col("n_added") > 0)
    selfm = c.self_matches.groupBy(F.col("qid").alias("batch_id")).agg(F.count(F.lit(1)).alias("self_matches"))
    removed_codes = (
        c.removals.join(c.code_of, ["batch_id", "seq"])
        .filter(F.trim("code") != "")
        .select(F.col("del_batch_id").alias("batch_id"), "code")
        .distinct()
    )
    added_codes = c.code_of.filter(F.trim("code") != "").select("batch_id", "code").distinct()
    replaced = removed_codes.join(added_codes, ["batch_id", "code"]).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("replaced_codes")
    )
    return reqs.join(selfm, "batch_id", "left").join(replaced, "batch_id", "left").select(
        "batch_id",
        "coll_name",
        "n_deleted",
        "n_added",
        F.coalesce("self_matches", F.lit(0)).cast("bigint").alias("self_matches"),
        F.coalesce("replaced_codes", F.lit(0)).cast("bigint").alias("replaced_codes"),
    )


SNAPSHOT_TIME = dt.datetime(2026, 11, 15, 0, 0, 0)


def snapshot_as_of(spark: SparkSession, base_dir: str, as_of: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """Collections as they stood at `as_of`: only requests received by then are read."""
    return Corpus.shared(spark, base_dir, as_of=as_of).live.select("batch_id", "seq", "coll_name", "code", "ins_order")


def ingest_doc_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request: status and its effect on the live collection."""
    return Corpus.shared(spark, base_dir).request_effects.select(
        "batch_id", "coll_name", "status", "n_deleted", "n_added", "live_after"
    )


def compact_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live documents renumbered densely (docno = insertion order) per collection."""
    return Corpus.shared(spark, base_dir).live.select(
        "coll_name", F.col("ins_order").alias("docno"), "batch_id", "seq", "code"
    )


def collection_field_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document collection and declared field: live documents carrying a value."""
    c = Corpus.shared(spark, base_dir)
    fields = c.fields.filter(F.col("coll_name").isin(*DOCUMENT_COLLECTIONS))
    counts = (
        c.live_values.filter(F.col("n_values") > 0)
        .groupBy("coll_name", "field")
        .agg(F.count(F.lit(1)).alias("docs_with_value"))
    )
    return fields.join(counts, ["coll_name", "field"], "left").select(
        "coll_name",
        "field",
        "type",
        "stored",
        F.coalesce("docs_with_value", F.lit(0)).cast("bigint").alias("docs_with_value"),
    )


def match_all_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live document count per document collection (a match-all query)."""
    c = Corpus.shared(spark, base_dir)
    names = spark.createDataFrame([(n,) for n in DOCUMENT_COLLECTIONS], "coll_name string")
    counts = c.live.groupBy("coll_name").agg(F.count(F.lit(1)).alias("n"))
    return names.join(counts, "coll_name", "left").select(
        "coll_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def collection_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registered collection: live documents, declared field count, realtime flag."""
    from docsift.plans import district, logs

    c = Corpus.shared(spark, base_dir)
    settings = registered_settings(c.collections).select("coll_name", "n_fields", "realtime")
    docs = c.live.groupBy("coll_name").agg(F.count(F.lit(1)).alias("n"))
    log_n = logs.log_view(spark, base_dir).agg(F.count(F.lit(1)).alias("n")).withColumn("coll_name", F.lit("logserver"))
    dist_n = (
        district.district_source(spark, base_dir).agg(F.count(F.lit(1)).alias("n")).withColumn("coll_name", F.lit("district"))
    )
    counts = docs.unionByName(log_n).unionByName(dist_n).groupBy("coll_name").agg(F.sum("n").alias("live_docs"))
    return settings.join(counts, "coll_name", "left").select(
        "coll_name",
        F.coalesce("live_docs", F.lit(0)).cast("bigint").alias("live_docs"),
        F.col("n_fields").cast("int"),
        "realtime",
    )



def render_size(n_bytes: Column) -> Column:
    """Whole megabytes as 'xM' from 1 MB on, else whole kilobytes as 'xK' (integer division)."""
    mb = F.floor(n_bytes / (1024 * 1024))
    return F.when(mb > 0, F.concat(mb.cast("string"), F.lit("M"))).otherwise(
        F.concat(F.floor(n_bytes / 1024).cast("string"), F.lit("K"))
    )


def index_size_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each live document collection (values and postings) and report its size on disk."""
    import os
    import uuid

    from docsift.session import checkpoint_dir

    c = Corpus.shared(spark, base_dir)
    out = out_dir or os.path.join(checkpoint_dir(spark), f"collections-{uuid.uuid4().hex[:12]}")
    values = c.live_values.select("coll_name", "batch_id", "seq", "field", "vals", "long_values", "double_values")
    values.write.partitionBy("coll_name").parquet(f"{out}/docs")
    c.text_index().postings.write.partitionBy("coll_name").parquet(f"{out}/postings")
    files = (
        spark.read.parquet(f"{out}/docs")
        .select("coll_name", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
        .unionByName(
            spark.read.parquet(f"{out}/postings").select(
                "coll_name", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")
            )
        )
        .distinct()
    )
    sizes = files.groupBy("coll_name").agg(F.sum("size").cast("bigint").alias("bytes"))
    return sizes.select("coll_name", "bytes", render_size(F.col("bytes")).alias("size"))


# Reference SQL (DuckDB) over the raw tables, used by the tests to check the jobs above.
DEDUPE_REDELIVERED_BATCHES_SQL = """
WITH b AS (
  SELECT batch_id, any_value(coll_name) AS coll_name, any_value(received_at) AS received_at, count(*) AS deliveries
  FROM doc_batches GROUP BY batch_id
),
r AS (SELECT batch_id, count(DISTINCT seq) AS rows, count(*) AS copies_of_rows FROM doc_rows GROUP BY batch_id)
SELECT batch_id, b.coll_name, b.received_at, coalesce(b.deliveries, 0) AS deliveries,
       coalesce(r.rows, 0) AS rows, coalesce(r.copies_of_rows, 0) AS copies_of_rows
FROM b FULL JOIN r USING (batch_id)
"""

REGISTER_COLLECTIONS_SQL = """
WITH valid AS (
  SELECT * FROM collections
  WHERE len(fields) > 0 AND list_bool_and(list_transform(fields, lambda f:
        coalesce(trim(f.field) <> '', false)
    AND coalesce(lower(f.type) IN ('string', 'text', 'store', 'int', 'long', 'float', 'double', 'date', 'binary'), false)
    AND (f.sort IS NULL OR trim(f.sort) = '' OR lower(f.sort) IN ('sorted', 'sortedset', 'numeric', 'sortednumeric'))))
),
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY coll_name ORDER BY opened_at, def_id) AS rn FROM valid)
  WHERE rn = 1
),
flat AS (SELECT coll_name, def_id, realtime, fields, generate_subscripts(fields, 1) AS i FROM chosen)
SELECT coll_name, CAST(i AS INTEGER) AS position, lower(fields[i].field) AS field, lower(fields[i].type) AS type,
       CASE WHEN fields[i].sort IS NULL OR trim(fields[i].sort) = '' THEN NULL ELSE lower(fields[i].sort) END AS sort,
       CASE WHEN fields[i].store IS NOT NULL AND trim(fields[i].store) <> '' THEN lower(fields[i].store) = 'yes'
            ELSE lower(fields[i].type) IN ('string', 'store') END AS stored,
       coalesce(lower(realtime) IN ('true', 'yes', 'on', 't', 'y', '1'), false) AS realtime,
       def_id
FROM flat
"""
