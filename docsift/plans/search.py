"""Search jobs: one query against a collection, or a whole table of logged queries.

A query is {field: value}. Text values are tokenized and every token must
occur in the field; string values match exactly or by a bracketed range;
numeric and date values match exactly or by a closed range. Hits are ranked by
BM25 over the text clauses (score rounded to 6 decimals, then insertion order)
or, without text clauses, by insertion order.

The single-query path turns the query into clause rows with the same
expressions the batch path uses, then filters a per-document table with
column predicates. The batch path (logged requests) de-duplicates identical
queries and matches them with blocks of documents, which give back only what may
stand on a page.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.functions.text import only_chars_of, tokenize
from docsift.functions.values import DOUBLE_TYPES, LONG_TYPES, NUMERIC_TYPES
from docsift.operators import clauses as C
from docsift.operators.pages import Matches
from docsift.operators.sequence import dense_number
from docsift.plans.corpus import Corpus
from docsift.plans.index import TextIndex
from docsift.session import materialize
from docsift.sources import tables

# ---------------------------------------------------------------- single query


def query_tokens(spark: SparkSession, text: str) -> list[str]:
    """Tokens of one query text, computed by the same Spark expression as documents."""
    return list(spark.range(1).select(tokenize(F.lit(text)).alias("t")).first()["t"])


def query_clause_rows(corpus: Corpus, coll_name: str, query: dict) -> list:
    """Clause rows of one query (driver-side; query-sized). Raises on invalid clauses."""
    spark = corpus.spark
    body = json.dumps(query, ensure_ascii=False)
    df = spark.createDataFrame([(0, coll_name, body)], "qid long, coll_name string, body string")
    objs, ok = C.json_objects(F.col("body"), allow_array=False)
    entries = C.explode_entries(df.filter(ok), objs, corpus.fields, ["qid", "coll_name"])
    rows = C.typed_clauses(entries, "tokens").collect()
    bad = [r for r in rows if r["malformed"]]
    if bad:
        kind = "unsupported field type" if bad[0]["unsearchable"] else "malformed value"
        raise ValueError(f"{kind} for field {bad[0]['field']!r}")
    dims = {
        r["field"]: r["fix_n"]
        for r in corpus.widths.filter(F.col("coll_name") == coll_name).collect()
    }
    for r in rows:
        if r["type"] in (*NUMERIC_TYPES, "date") and (dims.get(r["field"]) or 1) > 1:
            raise ValueError(f"field {r['field']!r} holds {dims[r['field']]} values per document")
    return rows


def document_table(corpus: Corpus, coll_name: str, fields: list[str] | None = None, docs: DataFrame | None = None) -> DataFrame:
    """One row per live document of a collection: `f__<field>` holds its searchable
    values as text (tokens for text fields), `n__<field>` the numbers of point fields.

    fields: only these fields (None = all declared); docs: only these (batch_id, seq).
    """
    declared = [f for f in corpus.declared_fields(coll_name) if fields is None or f[0] in fields]
    v = corpus.collection_values(coll_name)
    if fields is not None:
        v = v.filter(F.col("field").isin(*fields))
    if docs is not None:
        v = v.join(docs, ["batch_id", "seq"], "left_semi")
    t = F.col("type")
    arr = (
        F.when(t == "text", F.col("tokens"))
        .when(t.isin(*LONG_TYPES), F.transform("long_values", lambda x: x.cast("string")))
        .when(t.isin(*DOUBLE_TYPES), F.transform("double_values", lambda x: x.cast("string")))
        .otherwise(F.col("vals"))
    )
    aggs = [F.first(F.when(F.col("field") == name, arr), ignorenulls=True).alias(f"f__{name}") for name, *_ in declared]
    nums = [
        F.first(F.when(F.col("field") == name, F.col("long_values" if ftype in LONG_TYPES else "double_values")), ignorenulls=True).alias(f"n__{name}")
        for name, ftype, *_ in declared
        if ftype in (*LONG_TYPES, *DOUBLE_TYPES)
    ]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_n")]
    out = v.groupBy("batch_id", "seq").agg(*aggs, *nums)
    live = corpus.live.filter(F.col("coll_name") == coll_name).select("batch_id", "seq", "code", "ins_order")
    if docs is not None:
        live = live.join(docs, ["batch_id", "seq"], "left_semi")
    return live.join(out, ["batch_id", "seq"], "left")


def _text_candidates(index: TextIndex, coll_name: str, text_rows: list) -> DataFrame:
    """(batch_id, seq) of documents holding every queried token of every text clause."""
    need: dict[str, set] = {}
    for r in text_rows:
        need.setdefault(r["field"], set()).add(r["eq_key"])
    cand = None
    for field, terms in sorted(need.items()):
        post = index.postings.filter(
            (F.col("coll_name") == coll_name) & (F.col("field") == field) & F.col("term").isin(*sorted(terms))
        )
        docs = post.groupBy("batch_id", "seq").agg(F.count_distinct("term").alias("_n")).filter(F.col("_n") == len(terms))
        docs = docs.select("batch_id", "seq")
        cand = docs if cand is None else cand.join(docs, ["batch_id", "seq"])
    return cand


def _predicate(r) -> Column:
    f, t = r["field"], r["type"]
    arr = F.coalesce(F.col(f"`f__{f}`"), F.array().cast("array<string>"))
    if r["kind"] == "eq":
        return F.array_contains(arr, F.lit(r["eq_key"]))
    if t == "string":
        lo = (lambda x: x >= F.lit(r["lo_s"])) if r["lo_incl"] else (lambda x: x > F.lit(r["lo_s"]))
        hi = (lambda x: x <= F.lit(r["hi_s"])) if r["hi_incl"] else (lambda x: x < F.lit(r["hi_s"]))
        return F.exists(arr, lambda x: lo(x) & hi(x))
    num = F.coalesce(F.col(f"`n__{f}`"), F.array())
    if t in LONG_TYPES:
        return F.exists(num, lambda x: x.between(F.lit(r["lo_l"]), F.lit(r["hi_l"])))
    return F.exists(num, lambda x: x.between(F.lit(r["lo_d"]), F.lit(r["hi_d"])))


def matching_documents(corpus: Corpus, coll_name: str, query: dict) -> DataFrame:
    """All hits of one query, unordered: batch_id, seq, code. A query without any clause matches nothing."""
    rows = query_clause_rows(corpus, coll_name, query)
    if not rows:
        return corpus.live.filter(F.lit(False)).select("batch_id", "seq", "code")
    return _hits(corpus, coll_name, rows).select("batch_id", "seq", "code")


def _hits(corpus: Corpus, coll_name: str, rows: list, index: TextIndex | None = None) -> DataFrame:
    """(batch_id, seq, code, ins_order) of documents that satisfy every clause row."""
    text_rows = [r for r in rows if r["type"] == "text"]
    other_rows = [r for r in rows if r["type"] != "text"]
    cand = _text_candidates(index or corpus.text_index([coll_name]), coll_name, text_rows) if text_rows else None
    docs = document_table(corpus, coll_name, sorted({r["field"] for r in other_rows}), cand)
    cond = F.lit(True)
    for r in other_rows:
        cond = cond & _predicate(r)
    return docs.filter(cond).select("batch_id", "seq", "code", "ins_order")


def search(
    corpus: Corpus, coll_name: str, query: dict, offset: int = 0, limit: int | None = 10, index: TextIndex | None = None
) -> DataFrame:
    """Hits of one query: rank (position in the full order), batch_id, seq, code, score.

    limit None returns every hit. A query without any clause matches nothing.
    """
    if offset < 0:
        raise ValueError("offset must not be negative")
    rows = query_clause_rows(corpus, coll_name, query)
    if not rows:
        return corpus.live.filter(F.lit(False)).select(
            F.lit(0).alias("rank"), "batch_id", "seq", "code", F.lit(None).cast("double").alias("score")
        )
    text_rows = [r for r in rows if r["type"] == "text"]
    if text_rows:
        index = index or corpus.text_index([coll_name])
    hits = _hits(corpus, coll_name, rows, index)
    if text_rows:
        mult: dict[tuple[str, str], int] = {}
        for r in text_rows:
            mult[(r["field"], r["eq_key"])] = mult.get((r["field"], r["eq_key"]), 0) + 1
        parts = []
        for field in sorted({f for f, _ in mult}):
            terms = [t for f, t in mult if f == field]
            m = corpus.spark.createDataFrame([(t, mult[(field, t)]) for t in terms], "term string, m int")
            w = index.weights(coll_name, field, terms).join(F.broadcast(m), "term")
            parts.append(w.select("batch_id", "seq", (F.col("w") * F.col("m")).alias("s")))
        scores = parts[0]
        for p in parts[1:]:
            scores = scores.unionByName(p)
        scores = scores.groupBy("batch_id", "seq").agg(F.sum("s").alias("score"))
        hits = hits.join(scores, ["batch_id", "seq"], "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
        order = [F.round("score", 6).desc(), F.col("ins_order").asc()]
    else:
        hits = hits.withColumn("score", F.lit(None).cast("double"))
        order = [F.col("ins_order").asc()]
    if limit is None:
        # every hit: number them with the distributed running count, not a global window
        keyed = hits.withColumn("_neg", -F.coalesce(F.round("score", 6), F.lit(0.0)))
        ranked = dense_number(keyed, [], ["_neg", "ins_order"], "rank").withColumn("rank", F.col("rank").cast("int"))
        return ranked.filter(F.col("rank") > offset).select("rank", "batch_id", "seq", "code", "score")
    # one page: Spark keeps only offset + limit rows per task (TakeOrderedAndProject)
    page = hits.orderBy(*order).limit(offset + limit)
    ranked = page.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.filter(F.col("rank") > offset).select("rank", "batch_id", "seq", "code", "score")


# ---------------------------------------------------------------- logged requests


def _parse_int_param(col: Column, default: int) -> Column:
    parsed = F.when(col.rlike(r"^[+-]?[0-9]+$"), col.try_cast("int"))
    return F.coalesce(parsed, F.lit(default))


def parsed_requests(corpus: Corpus, base_dir: str) -> DataFrame:
    """Per index/search request: status (ok, none, error), offset, lim and n_clauses.

    none: unknown collection, or no declared key with a value (token-less text
    does not count); error: body not a JSON object, a store/binary field, a
    value or range bound that does not parse, a range without brackets, a list
    for a non-text field, or a negative offset.
    """
    spark = corpus.spark
    reqs = tables.read_table(spark, base_dir, "search_requests", ["req_id", "endpoint", "coll_name", "body", "params", "requested_at"])
    reqs = reqs.filter(F.col("endpoint") == "index/search")
    names = F.broadcast(corpus.fields.select("coll_name").distinct().withColumn("_reg", F.lit(True)))
    reqs = reqs.join(names, "coll_name", "left")
    objs, ok = C.json_objects(F.col("body"), allow_array=False)
    reqs = reqs.withColumn("_objs", objs).withColumn("_ok", ok)
    reqs = reqs.withColumn("offset", _parse_int_param(F.col("params.offset"), 0)).withColumn(
        "lim", _parse_int_param(F.col("params.limit"), 10)
    )
    entries = C.explode_entries(
        reqs.filter("_ok AND _reg").withColumnRenamed("req_id", "qid"), F.col("_objs"), corpus.fields, ["qid", "coll_name"]
    )
    typed = C.typed_clauses(entries, "tokens")
    per_req = typed.groupBy("qid").agg(
        F.max(F.col("malformed").cast("int")).alias("_bad"),
        F.count_distinct("field").alias("_n"),
    )
    out = reqs.join(per_req.withColumnRenamed("qid", "req_id"), "req_id", "left")
    status = (
        F.when(F.col("_reg").isNull(), F.lit("none"))
        .when(~F.col("_ok"), F.lit("error"))
        .when(F.coalesce(F.col("_bad"), F.lit(0)) == 1, F.lit("error"))
        .when(F.coalesce(F.col("_n"), F.lit(0)) == 0, F.lit("none"))
        .when(F.col("offset") < 0, F.lit("error"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "req_id",
        "coll_name",
        "body",
        status.alias("status"),
        F.col("offset").cast("int"),
        F.col("lim").cast("int"),
        F.coalesce("_n", F.lit(0)).cast("int").alias("n_clauses"),
        "requested_at",
    )


def query_clauses(corpus: Corpus, queries: DataFrame) -> DataFrame:
    """The clauses of a table of queries (qid, coll_name, body)."""
    objs, _ok = C.json_objects(F.col("body"), allow_array=False)
    entries = C.explode_entries(queries.select("qid", "coll_name", "body").distinct(), objs, corpus.fields, ["qid", "coll_name"])
    return C.finish_clauses(C.typed_clauses(entries, "tokens"), []).transform(materialize)


def searchable_points(clauses: DataFrame, values: DataFrame, postings: DataFrame, lengths: DataFrame) -> DataFrame:
    """Values that `clauses` may match: typed ones, and the postings of the terms sought with their document's length."""
    terms = clauses.where("type = 'text'").select("coll_name", "field", F.col("eq_key").alias("term")).distinct()
    text = postings.join(terms, ["coll_name", "field", "term"], "left_semi").join(lengths.select("coll_name", "field", "batch_id", "seq", "dl"), ["coll_name", "field", "batch_id", "seq"])
    others = C.document_points(values.join(F.broadcast(clauses.select("coll_name", "field").distinct()), ["coll_name", "field"], "left_semi").where("type <> 'text'"))
    return others.unionByName(text.withColumnRenamed("term", "eq_key").withColumn("type", F.lit("text")), allowMissingColumns=True)


def live_matches(corpus: Corpus, index: TextIndex, queries: DataFrame) -> Matches:
    """Queries (qid, coll_name, body, offset, lim) matched with live documents; terms are weighted by the statistics of `index`."""
    clauses = query_clauses(corpus, queries)
    fields = F.broadcast(index.field_stats.select("coll_name", "field", "n_docs", "avgdl"))
    stats = index.term_stats.select("coll_name", "field", F.col("term").alias("eq_key"), "df").join(fields, ["coll_name", "field"])
    documents = corpus.live.select("batch_id", "seq", F.col("received_at").alias("added"), F.lit(None).cast("timestamp_ntz").alias("removed"))
    points = searchable_points(clauses, corpus.live_values, index.postings, index.lengths)
    return Matches(clauses.join(stats, ["coll_name", "field", "eq_key"], "left"), points, documents, queries.select("qid", "offset", "lim").distinct())


def run_queries(corpus: Corpus, index: TextIndex, queries: DataFrame) -> DataFrame:
    """Ranked hits of a table of queries (qid, coll_name, body, offset, lim), equal pages once.

    Returns (qid, offset, lim, rank, batch_id, seq, code, score) for ranks offset + 1 to offset + lim.
    """
    hits = live_matches(corpus, index, queries).pages()
    return hits.join(corpus.live.select("batch_id", "seq", "code"), ["batch_id", "seq"]).select("qid", "offset", "lim", "rank", "batch_id", "seq", "code", "score")


# ---------------------------------------------------------------- query functions


def _notices(spark: SparkSession, base_dir: str) -> Corpus:
    return Corpus.shared(spark, base_dir)


def _filter(spark: SparkSession, base_dir: str, query: dict) -> DataFrame:
    c = _notices(spark, base_dir)
    return matching_documents(c, "notices", query)


def filter_string_eq(spark: SparkSession, base_dir: str, value: str = "red") -> DataFrame:
    """Live notices having a tags value exactly equal to `value`."""
    return _filter(spark, base_dir, {"tags": value})


def filter_string_range(spark: SparkSession, base_dir: str, value: str = "[N000000100,N010000000}") -> DataFrame:
    """Live notices whose code lies in a bracketed string range (byte order)."""
    return _filter(spark, base_dir, {"code": value})


def filter_int(spark: SparkSession, base_dir: str, value: str = "(2,4)") -> DataFrame:
    """Live notices with a level in a closed range (brackets do not matter for numbers)."""
    return _filter(spark, base_dir, {"level": value})


def filter_long(spark: SparkSession, base_dir: str, value: str = "[100,1000]") -> DataFrame:
    """Live notices with views equal to a value or in a closed range."""
    return _filter(spark, base_dir, {"views": value})


def filter_float(spark: SparkSession, base_dir: str, value: str = "[1.5,2.5]") -> DataFrame:
    """Live notices with a score in a closed range, at 32-bit precision."""
    return _filter(spark, base_dir, {"score": value})


def _first_value(c: Corpus, field: str, col: str) -> DataFrame:
    return c.coerced.filter(F.col("field") == field).select("batch_id", "seq", F.get(col, 0).alias("_v"))


def filter_double(spark: SparkSession, base_dir: str, value: str = "[10.0,50.0]") -> DataFrame:
    """Live notices with a price in a closed range, with their first price."""
    c = _notices(spark, base_dir)
    hits = matching_documents(c, "notices", {"price": value})
    return hits.join(_first_value(c, "price", "double_values"), ["batch_id", "seq"]).select(
        "batch_id", "seq", "code", F.col("_v").alias("price")
    )


def filter_date(spark: SparkSession, base_dir: str, value: str = "[20261101,2026-11-30 23:59:59]") -> DataFrame:
    """Live notices published within a closed range given in any date shape."""
    from docsift.functions.dates import epoch_ms_to_local

    c = _notices(spark, base_dir)
    hits = matching_documents(c, "notices", {"published": value})
    first = _first_value(c, "published", "long_values")
    return hits.join(first, ["batch_id", "seq"]).select(
        "batch_id", "seq", "code", epoch_ms_to_local(F.col("_v")).alias("published_ts")
    )


def text_match_all(spark: SparkSession, base_dir: str, text: str = "会议 通知 ka") -> DataFrame:
    """Live notices whose body holds every token of `text`."""
    return _filter(spark, base_dir, {"body": text})


CONJUNCTION_QUERY = {"title": "通知", "level": "[1,3]", "tags": "news", "nosuch": "x"}


def filter_conjunction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live notices meeting a text, an int range and an exact string clause at once."""
    return _filter(spark, base_dir, CONJUNCTION_QUERY)


NONE_QUERIES = [{}, {"nosuch": "1"}, {"title": None}, {"title": ":=-"}]


def match_none(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union of the hits of queries that can match nothing: no rows."""
    c = _notices(spark, base_dir)
    out = None
    for q in NONE_QUERIES:
        h = matching_documents(c, "notices", q)
        out = h if out is None else out.unionByName(h)
    return out


def bm25_topk(spark: SparkSession, base_dir: str, text: str = "会议 通知", k: int = 10) -> DataFrame:
    """Top live notices by BM25 over body for a query whose tokens must all occur."""
    c = _notices(spark, base_dir)
    return search(c, "notices", {"body": text}, 0, k).select("rank", "batch_id", "seq", "code", "score")


def search_page(spark: SparkSession, base_dir: str, text: str = "会议", offset: int = 5, limit: int = 5) -> DataFrame:
    """One page (offset, limit) of a ranked body search; rank is the position in the full order."""
    c = _notices(spark, base_dir)
    return search(c, "notices", {"body": text}, offset, limit)


def search_filter_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """A search without text clauses: hits in insertion order, first page of 10."""
    c = _notices(spark, base_dir)
    return search(c, "notices", {"level": "5", "tags": "news"}, 0, 10).select("rank", "batch_id", "seq", "code")


def search_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored fields of the top BM25 hits, in rank order."""
    from docsift.plans.documents import stored_projection

    c = _notices(spark, base_dir)
    top = search(c, "notices", {"body": "会议 通知"}, 0, 10).select("rank", "batch_id", "seq").transform(materialize)
    shaped = stored_projection(c, "notices", top.select("batch_id", "seq"))
    return top.join(shaped, ["batch_id", "seq"]).select(
        "rank",
        F.col("code").cast("string"),
        F.col("title").cast("string"),
        F.col("level").cast("int"),
        F.col("price").cast("double"),
        F.col("published").cast("string"),
        F.col("memo").cast("string"),
    )


def bm25_should(spark: SparkSession, base_dir: str, chars: str = "会议通知会", k: int = 10) -> DataFrame:
    """Live notices with a title token made only of `chars`, ranked by summed BM25 of each char."""
    c = _notices(spark, base_dir)
    index = c.text_index(["notices"])
    title = index.tokens.filter((F.col("coll_name") == "notices") & (F.col("field") == "title"))
    required = title.filter(F.exists("tokens", lambda t: only_chars_of(t, F.lit(chars)))).select("batch_id", "seq")
    counts: dict[str, int] = {}
    for ch in chars:
        counts[ch] = counts.get(ch, 0) + 1
    m = spark.createDataFrame(list(counts.items()), "term string, m int")
    w = index.weights("notices", "title", list(counts)).join(F.broadcast(m), "term")
    scores = w.groupBy("batch_id", "seq").agg(F.sum(F.col("w") * F.col("m")).alias("score"))
    hits = (
        required.join(scores, ["batch_id", "seq"], "left")
        .join(c.live.select("batch_id", "seq", "code", "ins_order"), ["batch_id", "seq"])
        .withColumn("score", F.coalesce("score", F.lit(0.0)))
    )
    order = [F.round("score", 6).desc(), F.col("ins_order").asc()]
    top = hits.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "batch_id", "seq", "code", "score"
    )


def parse_search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged index search checked: ok, none (matches nothing) or error, with paging."""
    c = Corpus.shared(spark, base_dir)
    return parsed_requests(c, base_dir).select("req_id", "status", "offset", "lim", "n_clauses")


def run_search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid logged index search answered with its page of hits against the final collections."""
    c = Corpus.shared(spark, base_dir)
    index = c.text_index()
    reqs = parsed_requests(c, base_dir).filter(F.col("status") == "ok")
    reqs = reqs.withColumn("qid", F.sha2(F.concat_ws("\u0001", "coll_name", "body"), 256)).transform(materialize)
    out = reqs.select("req_id", "qid", "offset", "lim").join(run_queries(c, index, reqs), ["qid", "offset", "lim"])
    return out.select("req_id", "rank", "batch_id", "seq", "code", "score")


def batch_search(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Logged title-only queries against notices, top `k` per query by BM25 over title."""
    c = Corpus.shared(spark, base_dir)
    index = c.text_index(["notices"])
    reqs = tables.read_table(spark, base_dir, "search_requests", ["req_id", "endpoint", "coll_name", "body"])
    reqs = reqs.filter((F.col("endpoint") == "index/search") & (F.col("coll_name") == "notices"))
    v = F.try_parse_json("body")
    only_title = F.coalesce(
        F.schema_of_variant(v).rlike(r"^OBJECT<title: STRING>$"), F.lit(False)
    )
    text = F.try_variant_get(v, "$.title", "string")
    reqs = reqs.filter(only_title).withColumn("text", text)
    reqs = reqs.withColumn("qid", F.sha2(F.col("text"), 256))
    queries = reqs.select(
        "qid", F.lit("notices").alias("coll_name"), F.to_json(F.struct(F.col("text").alias("title"))).alias("body")
    ).distinct().withColumns({"offset": F.lit(0), "lim": F.lit(k)})
    ranked = run_queries(c, index, queries)
    return reqs.select("req_id", "qid").join(ranked, "qid").select("req_id", "rank", "batch_id", "seq", "score")


def unsearchable_field_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged searches that name a store/binary field, or a point field holding several values."""
    c = Corpus.shared(spark, base_dir)
    reqs = tables.read_table(spark, base_dir, "search_requests", ["req_id", "endpoint", "coll_name", "body"])
    reqs = reqs.filter(F.col("endpoint") == "index/search")
    objs, ok = C.json_objects(F.col("body"), allow_array=False)
    reqs = reqs.filter(ok).withColumn("_objs", objs).withColumnRenamed("req_id", "qid")
    entries = C.explode_entries(reqs, F.col("_objs"), c.fields, ["qid", "coll_name"])
    dims = c.widths.select("coll_name", "field", "fix_n")
    e = entries.join(F.broadcast(dims), ["coll_name", "field"], "left")
    reason = F.when(F.col("type").isin("store", "binary"), F.lit("unsearchable")).when(
        F.col("type").isin(*NUMERIC_TYPES, "date") & (F.coalesce("fix_n", F.lit(1)) > 1), F.lit("dimension")
    )
    flagged = e.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    pick = flagged.groupBy("qid", "coll_name").agg(
        F.min_by(F.struct("field", "reason"), F.struct((F.col("reason") != "unsearchable").cast("int"), "position")).alias("p")
    )
    return pick.select(F.col("qid").alias("req_id"), "coll_name", F.col("p.field").alias("field"), F.col("p.reason").alias("reason"))
