"""Field queries as clause tables, matched against documents with joins.

A query is a JSON object {field: value}: the AND of one clause per declared
field (unknown keys ignored). A delete query may also be a JSON array of such
objects (their OR). Whole tables of queries (delete requests, logged searches)
are turned into clause rows and matched against a table of document values:

* equality clauses join on (collection, field, key);
* range clauses and document values are sorted together, which turns a range
  into an interval of value positions; clauses meet values in blocks of equally
  many positions, so no query is paired with every document of its field, and
  values that lie close together or are equal spread over as many blocks;
* an object starts from its rarest exact value, and its other clauses are
  looked up for the documents that hold this value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.functions import dates, values
from docsift.functions.text import tokenize
from docsift.operators.documents import quote_numbers
from docsift.operators.sequence import running_total
from docsift.operators.util import schema_broadcast
from docsift.session import materialize

CLAUSE_COLUMNS = [
    "qid",
    "obj_idx",
    "clause_idx",
    "n_clauses",
    "coll_name",
    "field",
    "type",
    "kind",
    "eq_key",
    "lo_s",
    "hi_s",
    "lo_incl",
    "hi_incl",
    "lo_l",
    "hi_l",
    "lo_d",
    "hi_d",
]

# Positions of a field's sorted values in one block of the range join.
BLOCK = 512


def json_objects(text: Column, allow_array: bool) -> tuple[Column, Column]:
    """(objects, well_formed) of a JSON text: an object, or (if allowed) an array of objects.

    Numbers in the objects are texts, just as they were written.
    """
    v = F.try_parse_json(text)
    quoted = F.try_parse_json(quote_numbers(text))
    kind = F.schema_of_variant(v)
    is_obj = F.coalesce(kind.startswith("OBJECT"), F.lit(False))
    is_arr = F.coalesce(kind.startswith("ARRAY"), F.lit(False))
    items = F.try_variant_get(quoted, "$", "array<variant>")
    objs = F.when(is_obj, F.array(quoted))
    ok = is_obj
    if allow_array:
        objs = objs.when(is_arr, items)
        all_objects = F.forall(items, lambda o: F.coalesce(F.schema_of_variant(o).startswith("OBJECT"), F.lit(False)))
        ok = is_obj | (is_arr & all_objects)
    return objs, ok


def explode_entries(df: DataFrame, objs: Column, fields: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (query, object, declared key) with the value as a variant.

    Keys that are not declared fields of the query's collection are dropped.
    """
    per_obj = df.select(*keep, F.posexplode(objs).alias("obj_idx", "_obj"))
    per_obj = per_obj.withColumn("_map", F.try_variant_get("_obj", "$", "map<string,variant>"))
    entries = per_obj.select(*keep, "obj_idx", F.explode_outer("_map").alias("key", "value"))
    decl = schema_broadcast(fields.select("coll_name", F.col("field").alias("key"), "type", "position"))
    return entries.join(decl, ["coll_name", "key"]).withColumnRenamed("key", "field")


def typed_clauses(entries: DataFrame, text_mode: str) -> DataFrame:
    """Typed clause rows from (query, object, field, value) rows.

    text_mode 'raw': a text value is one raw term (a JSON list gives one term per
    item); 'tokens': it is tokenized and every token is a clause (repeats kept).
    Null values give no clause. Adds `malformed` (a value that cannot be a
    clause of its field: unsearchable type, bad number or date, a non-text list,
    a range without brackets) and `unsearchable`.
    """
    v = F.col("value")
    kind = F.schema_of_variant(v)
    is_null = v.isNull() | (kind == "VOID")
    is_list = F.coalesce(kind.startswith("ARRAY"), F.lit(False))
    items = F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda e: F.coalesce(e.cast("string"), F.lit("")))
    text = F.when(is_list, F.array_join(items, ", ")).otherwise(v.cast("string"))
    t = F.col("type")
    if text_mode == "raw":
        terms = F.when(is_list, items).otherwise(F.array(text))
    else:
        terms = tokenize(text)
    base = entries.filter(~is_null).select(
        "*",
        is_list.alias("_is_list"),
        text.alias("_text"),
        F.when(t == "text", terms).otherwise(F.array(text)).alias("_terms"),
    )
    exploded = base.select("*", F.posexplode("_terms").alias("_term_idx", "_term"))
    # stage 1: split the value once into range pieces
    rp = values.range_parts(F.col("_term"))
    pieces = exploded.select(
        "*",
        ((t != "text") & rp["is_range"]).alias("_isr"),
        rp["lo"].alias("_lo"),
        rp["hi"].alias("_hi"),
        rp["lo_inclusive"].alias("_li"),
        rp["hi_inclusive"].alias("_hinc"),
        rp["bracketed"].alias("_br"),
    )
    # stage 2: parse each piece by the field type
    s, lo, hi = F.col("_term"), F.col("_lo"), F.col("_hi")

    def as_long(x: Column) -> Column:
        return (
            F.when(t == "date", dates.parse_epoch_ms(x))
            .when(t == "long", values.parse_integer(x, "long"))
            .when(t == "int", values.parse_integer(x, "int"))
        )

    def as_double(x: Column) -> Column:
        return F.when(t == "float", values.parse_floating(x, "float")).when(
            t == "double", values.parse_floating(x, "double")
        )

    is_long = t.isin(*values.LONG_TYPES)
    is_double = t.isin(*values.DOUBLE_TYPES)
    parsed = pieces.select(
        "*",
        F.when(is_long & ~F.col("_isr"), as_long(s)).alias("_eq_l"),
        F.when(is_long & F.col("_isr"), as_long(lo)).alias("_lo_l"),
        F.when(is_long & F.col("_isr"), as_long(hi)).alias("_hi_l"),
        F.when(is_double & ~F.col("_isr"), as_double(s)).alias("_eq_d"),
        F.when(is_double & F.col("_isr"), as_double(lo)).alias("_lo_d"),
        F.when(is_double & F.col("_isr"), as_double(hi)).alias("_hi_d"),
    )
    # stage 3: clause columns and validity
    isr = F.col("_isr")
    eq_key = (
        F.when(t.isin("string", "text"), s)
        .when(is_long, F.col("_eq_l").cast("string"))
        .when(is_double, F.col("_eq_d").cast("string"))
    )
    unsearchable = t.isin("store", "binary")
    malformed = (
        unsearchable
        | (F.col("_is_list") & (t != "text"))
        | (isr & ~F.col("_br"))
        | (is_long & ~isr & F.col("_eq_l").isNull())
        | (is_long & isr & (F.col("_lo_l").isNull() | F.col("_hi_l").isNull()))
        | (is_double & ~isr & F.col("_eq_d").isNull())
        | (is_double & isr & (F.col("_lo_d").isNull() | F.col("_hi_d").isNull()))
    )
    string_range = isr & (t == "string")
    return parsed.select(
        *[c for c in parsed.columns if not c.startswith("_") or c in ("_term_idx", "_term", "_is_list", "_text")],
        F.when(isr, F.lit("range")).otherwise(F.lit("eq")).alias("kind"),
        F.when(~isr, eq_key).alias("eq_key"),
        F.when(string_range, lo).alias("lo_s"),
        F.when(string_range, hi).alias("hi_s"),
        F.when(string_range, F.col("_li")).otherwise(F.lit(True)).alias("lo_incl"),
        F.when(string_range, F.col("_hinc")).otherwise(F.lit(True)).alias("hi_incl"),
        F.col("_lo_l").alias("lo_l"),
        F.col("_hi_l").alias("hi_l"),
        F.col("_lo_d").alias("lo_d"),
        F.col("_hi_d").alias("hi_d"),
        malformed.alias("malformed"),
        unsearchable.alias("unsearchable"),
    )


def finish_clauses(typed: DataFrame, extra: list[str]) -> DataFrame:
    """Number the clauses of each (query, object) and attach the clause count."""
    from pyspark.sql import Window

    w = Window.partitionBy("qid", "obj_idx").orderBy("position", "_term_idx")
    numbered = typed.withColumn("clause_idx", F.row_number().over(w).cast("int"))
    counts = numbered.groupBy("qid", "obj_idx").agg(F.count(F.lit(1)).cast("int").alias("n_clauses"))
    return numbered.join(counts, ["qid", "obj_idx"]).select(*CLAUSE_COLUMNS, *extra)


def document_points(coerced: DataFrame, token_col: str | None = None) -> DataFrame:
    """Searchable values of documents, one row per (document, field, value).

    Columns: coll_name, field, type, batch_id, seq, eq_key, v_s, v_l, v_d.
    String fields give their texts, text fields their tokens (`token_col`, or
    the raw texts when None), int/long/date their longs, float/double their doubles.
    """
    t = F.col("type")
    text_items = F.col(token_col) if token_col else F.col("vals")
    items = (
        F.when(t == "string", F.transform("vals", lambda x: F.struct(x.alias("s"), F.lit(None).cast("bigint").alias("l"), F.lit(None).cast("double").alias("d"))))
        .when(t == "text", F.transform(text_items, lambda x: F.struct(x.alias("s"), F.lit(None).cast("bigint").alias("l"), F.lit(None).cast("double").alias("d"))))
        .when(t.isin(*values.LONG_TYPES), F.transform("long_values", lambda x: F.struct(F.lit(None).cast("string").alias("s"), x.alias("l"), F.lit(None).cast("double").alias("d"))))
        .when(t.isin(*values.DOUBLE_TYPES), F.transform("double_values", lambda x: F.struct(F.lit(None).cast("string").alias("s"), F.lit(None).cast("bigint").alias("l"), x.alias("d"))))
    )
    keep = ["coll_name", "field", "type", "batch_id", "seq"]
    exploded = coerced.filter(t.isin("string", "text", *values.LONG_TYPES, *values.DOUBLE_TYPES)).select(
        *keep, F.explode(items).alias("_v")
    )
    v_s, v_l, v_d = F.col("_v.s"), F.col("_v.l"), F.col("_v.d")
    eq_key = F.when(t.isin("string", "text"), v_s).when(t.isin(*values.LONG_TYPES), v_l.cast("string")).otherwise(
        v_d.cast("string")
    )
    return exploded.select(*keep, eq_key.alias("eq_key"), v_s.alias("v_s"), v_l.alias("v_l"), v_d.alias("v_d"))


def range_positions(ranges: DataFrame, points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges as intervals of value positions: (qid, obj_idx, clause_idx, first, last) and (coll_name, field, batch_id, seq, position).

    Both ends of every range are sorted among the values of their field. An end's
    position is the number of values before it, so a range holds exactly the values
    numbered from its low end + 1 to its high end. Only a string range can leave
    out its bounds; NaN sorts above every number. Fields follow each other, so a
    position stands for one value of one field.
    """
    fields = schema_broadcast(ranges.select("coll_name", "field").distinct())
    key = ["coll_name", "field"]
    value = ["v_s", "v_l", "v_d"]
    clause = ["qid", "obj_idx", "clause_idx"]
    ids = ["batch_id", "seq", *clause]
    before, at, after = F.lit(0), F.lit(1), F.lit(2)

    def ends(side: str, place: Column) -> DataFrame:
        return ranges.select(*key, *(F.col(f"{side}_{v[-1]}").alias(v) for v in value), place.alias("place"), *clause, F.lit(side).alias("side"))

    low = ends("lo", F.when(F.col("lo_incl"), before).otherwise(after))
    high = ends("hi", F.when(F.col("hi_incl"), after).otherwise(before))
    own = points.join(fields, key, "left_semi").select(*key, *value, at.alias("place"), "batch_id", "seq")
    both = own.unionByName(low.unionByName(high), allowMissingColumns=True)
    both = both.withColumn("v_d", F.col("v_d") + F.lit(0.0)).withColumn("counts", F.col("side").isNull().cast("int"))
    placed = running_total(both, [], [*key, *value, "place", *ids, "side"], "counts", "position").transform(materialize)

    found = placed.where("side IS NOT NULL").groupBy(*clause).agg(
        F.max(F.when(F.col("side") == "lo", F.col("position"))).alias("first"),
        F.max(F.when(F.col("side") == "hi", F.col("position"))).alias("last"),
    )
    return found, placed.where("side IS NULL").select(*key, "batch_id", "seq", "position")


def range_matches(ranges: DataFrame, points: DataFrame, carry: list[str]) -> DataFrame:
    """(clause, document) pairs where a document value lies in a range clause.

    `carry` names the clause columns to keep; they hold qid, obj_idx and clause_idx.
    """
    key, clause = ["coll_name", "field"], ["qid", "obj_idx", "clause_idx"]
    found, placed = range_positions(ranges, points)
    # positions from first + 1 to last, counted from 0
    blocks = F.sequence(F.floor(F.col("first") / BLOCK), F.floor((F.col("last") - 1) / BLOCK))
    wanted = ranges.select(*dict.fromkeys([*clause, *key, *carry])).join(found.where("first < last"), clause).withColumn("block", F.explode(blocks))
    numbered = placed.withColumn("block", F.floor((F.col("position") - 1) / BLOCK))
    pairs = wanted.join(numbered, [*key, "block"]).where("position > first AND position <= last")
    return pairs.select(*carry, "batch_id", "seq")


def _in_range() -> Column:
    """Whether a document's value lies in the range of a clause; only a string range can leave out its bounds."""
    text, low, high = F.col("v_s"), F.col("lo_s"), F.col("hi_s")
    return (
        F.when(low.isNotNull(), ((text > low) | (F.col("lo_incl") & (text == low))) & ((text < high) | (F.col("hi_incl") & (text == high))))
        .when(F.col("lo_l").isNotNull(), F.col("v_l").between(F.col("lo_l"), F.col("hi_l")))
        .otherwise(F.col("v_d").between(F.col("lo_d"), F.col("hi_d")))
    )


def _match_ranges(clauses: DataFrame, points: DataFrame, carry: list[str]) -> DataFrame:
    """Documents that satisfy every clause of objects that have ranges alone."""
    hits = range_matches(clauses, points, ["qid", "obj_idx", "clause_idx", "n_clauses", *carry])
    grouped = hits.groupBy("qid", "obj_idx", *carry, "batch_id", "seq").agg(F.count_distinct("clause_idx").alias("hit"), F.max("n_clauses").alias("n"))
    return grouped.where("hit = n").drop("hit", "n")


def match_objects(clauses: DataFrame, points: DataFrame, carry: list[str], doc_filter=None) -> DataFrame:
    """(query, object, document) triples where the document satisfies every clause.

    Each object starts from the value that the fewest documents hold, and its other
    clauses are looked up for these documents alone. So a common word next to a
    rare one costs no more than the rare one. Objects without an exact value are
    matched by their ranges.

    `carry` lists clause columns kept in the output (qid and obj_idx always);
    `doc_filter(df)` may drop (query, document) pairs before the other clauses are
    checked, e.g. to keep only documents added before a delete request.
    """
    query, value, document = ["qid", "obj_idx"], ["coll_name", "field", "eq_key"], ["batch_id", "seq"]
    out = [*query, *carry, *document]
    clauses = clauses.transform(materialize)
    exact = clauses.where("kind = 'eq'")
    # written first, so that Spark knows how small it is and need not move all points
    sought = exact.select(*value).distinct().transform(materialize)
    holders = points.select(*value, *document).join(sought, value, "left_semi").transform(materialize)
    held = holders.groupBy(*value).agg(F.count("*").alias("held"))
    rarity = F.struct(F.coalesce("held", F.lit(0)).alias("held"), "clause_idx")
    lead = exact.join(held, value, "left").groupBy(*query).agg(F.min(rarity)["clause_idx"].alias("clause_idx")).transform(materialize)

    first = exact.join(lead, [*query, "clause_idx"]).select(*dict.fromkeys([*query, "clause_idx", "n_clauses", *value, *carry])).transform(materialize)
    hits = holders.join(first, value).select("clause_idx", "n_clauses", *out).distinct()
    if doc_filter is not None:
        hits = doc_filter(hits).select("clause_idx", "n_clauses", *out)
    hits = hits.transform(materialize)

    several = hits.where("n_clauses > 1").select(*query, *document, F.col("clause_idx").alias("lead"))
    bounds = ["lo_s", "hi_s", "lo_incl", "hi_incl", "lo_l", "hi_l", "lo_d", "hi_d"]
    others = several.join(clauses.select(*query, "clause_idx", "kind", *value, *bounds), query).where("clause_idx <> lead").transform(materialize)
    equal = others.where("kind = 'eq'").join(holders, [*value, *document], "left_semi")
    ranged_fields = schema_broadcast(clauses.where("kind = 'range'").select("coll_name", "field").distinct())
    own = points.where("type <> 'text'").select("coll_name", "field", *document, "v_s", "v_l", "v_d").join(ranged_fields, ["coll_name", "field"], "left_semi")
    within = others.where("kind = 'range'").join(own, ["coll_name", "field", *document]).where(_in_range())
    met = equal.select(*query, *document, "clause_idx").union(within.select(*query, *document, "clause_idx"))
    met = met.groupBy(*query, *document).agg(F.count_distinct("clause_idx").alias("met"))
    found = hits.join(met, [*query, *document], "left").where("coalesce(met, 0) = n_clauses - 1").select(*out)

    alone = clauses.join(lead, query, "left_anti")
    if alone.isEmpty():
        return found
    ranged = _match_ranges(alone, points, carry)
    return found.union((doc_filter(ranged) if doc_filter is not None else ranged).select(*out))
