"""Document parsing and typed coercion, all as JVM-side column expressions.

Each document (one JSON object) is parsed once into map<string, variant>; the
variant keeps the JSON kind, so a list is told apart from a string that merely
looks like one. Every declared field of the document's collection then becomes
one row (batch_id, seq, field) with its raw texts, and coercion turns them into
typed arrays with a validity flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.functions import dates, values
from docsift.operators.util import schema_broadcast

# A number of a JSON text, after whatever precedes it: whole strings and characters that begin no number.
JSON_NUMBER = r'''\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'''


def quote_numbers(text: Column) -> Column:
    """A JSON text with its numbers in quotes, as a parsed number no longer tells how it was written."""
    return F.regexp_replace(text, JSON_NUMBER, '$1"$2"')


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _raw_values(v: Column, text: Column) -> tuple[Column, Column]:
    """(is_list, values) of one JSON value, given as a variant and as its text.

    The variant tells the kind. The text comes from a copy of the document with its numbers in quotes.
    """
    kind = F.schema_of_variant(v)
    is_list = F.coalesce(kind.startswith("ARRAY"), F.lit(False))
    as_list = F.transform(F.from_json(F.when(is_list, text), "array<string>"), lambda e: F.coalesce(e, F.lit("")))
    vals = F.when(v.isNull() | (kind == "VOID"), F.lit(None).cast("array<string>")).when(is_list, as_list).otherwise(
        F.array(text)
    )
    return is_list, vals


def parse_documents(reqs: DataFrame, rows: DataFrame, fields: DataFrame) -> DataFrame:
    """One row per (document, declared field) with the field's raw texts.

    reqs: registered requests (batch_id, coll_name, received_at); rows: deduplicated
    document rows; fields: registered fields. Keys must equal field names exactly.
    """
    docs = rows.join(reqs.select("batch_id", "coll_name", "received_at"), "batch_id")
    parsed = docs.select(
        "batch_id",
        "seq",
        "coll_name",
        "received_at",
        F.from_json("doc", "map<string,variant>").alias("_m"),
        F.from_json(quote_numbers(F.col("doc")), "map<string,string>").alias("_t"),
    )
    decl = schema_broadcast(fields.select("coll_name", "position", "field", "type", "sort", "stored"))
    joined = parsed.join(decl, "coll_name")
    v = F.try_element_at(F.col("_m"), F.col("field"))
    is_list, vals = _raw_values(v, F.try_element_at(F.col("_t"), F.col("field")))
    return joined.select(
        "batch_id",
        "seq",
        "coll_name",
        "received_at",
        "position",
        "field",
        "type",
        "sort",
        "stored",
        is_list.alias("is_list"),
        vals.alias("values"),
    )


def parse_undeclared(reqs: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per (document, JSON key) with the key's raw texts, for documents whose collection declares nothing.

    Arguments are those of `parse_documents`. Keys that no definition can declare
    are left out: blank ones, and those that change when lower-cased.
    """
    docs = rows.join(reqs.select("batch_id", "coll_name"), "batch_id")
    texts = F.from_json(quote_numbers(F.col("doc")), "map<string,string>")
    keys = docs.select("batch_id", "seq", "coll_name", texts.alias("_t"), F.explode(F.from_json("doc", "map<string,variant>")).alias("field", "_v"))
    keys = keys.where(~values.is_blank(F.col("field")) & (F.lower("field") == F.col("field")))
    is_list, vals = _raw_values(F.col("_v"), F.try_element_at(F.col("_t"), F.col("field")))
    return keys.select("batch_id", "seq", "coll_name", "field", is_list.alias("is_list"), vals.alias("values"))


def _effective(values_col: Column, is_list: Column, type_col: Column) -> Column:
    """Values that count, before typing: string/store default to [''], text to [],
    point types drop a blank or absent scalar."""
    scalar_blank = ~is_list & (values_col.isNull() | values.is_blank(F.get(values_col, F.lit(0))))
    return (
        F.when(type_col.isin("string", "store"), F.coalesce(values_col, F.array(F.lit(""))))
        .when(type_col == "text", F.coalesce(values_col, _empty_strings()))
        .when(scalar_blank, _empty_strings())
        .otherwise(values_col)
    )


def coerce_field_values(parsed: DataFrame) -> DataFrame:
    """Typed values per (document, field) with `ok` = every value valid.

    Adds: vals (texts that count), ok, n_values, long_values (int, long, date as
    epoch millis), double_values (float rounded to 32 bits, double), bytes_values
    (binary), byte_width (binary: common decoded length, -1 when mixed).
    """
    t = F.col("type")
    vals = _effective(F.col("values"), F.col("is_list"), t)
    df = parsed.withColumn("vals", vals)
    v = F.col("vals")
    long_vals = (
        F.when(t == "int", F.transform(v, lambda x: values.parse_integer(x, "int")))
        .when(t == "long", F.transform(v, lambda x: values.parse_integer(x, "long")))
        .when(t == "date", F.transform(v, lambda x: dates.parse_epoch_ms(x)))
    )
    double_vals = F.when(t == "float", F.transform(v, lambda x: values.parse_floating(x, "float"))).when(
        t == "double", F.transform(v, lambda x: values.parse_floating(x, "double"))
    )
    bytes_vals = F.when(t == "binary", F.transform(v, values.decode_base64))
    ok = (
        F.when(t.isin("int", "long", "date"), F.forall(F.col("long_values"), lambda x: x.isNotNull()))
        .when(t.isin("float", "double"), F.forall(F.col("double_values"), lambda x: x.isNotNull()))
        .otherwise(F.lit(True))
    )
    widths = F.array_distinct(F.transform(F.col("bytes_values"), lambda b: F.length(b)))
    byte_width = F.when(
        (t == "binary") & (F.size("bytes_values") > 0),
        F.when(F.size(widths) == 1, F.get(widths, F.lit(0))).otherwise(F.lit(-1)),
    )
    return (
        df.withColumn("long_values", long_vals)
        .withColumn("double_values", double_vals)
        .withColumn("bytes_values", bytes_vals)
        .withColumn("ok", ok)
        .withColumn("n_values", F.size("vals").cast("int"))
        .withColumn("byte_width", byte_width.cast("int"))
    )


def normalize_dates(parsed: DataFrame) -> DataFrame:
    """One row per non-blank value of a date field: its local time, epoch millis, validity."""
    d = parsed.filter(F.col("type") == "date").select(
        "batch_id", "seq", "field", F.posexplode("values").alias("idx", "raw")
    )
    d = d.filter(~values.is_blank(F.col("raw")))
    local = dates.parse_local_ts(F.col("raw"))
    epoch = dates.parse_epoch_ms(F.col("raw"))
    return d.select(
        "batch_id",
        "seq",
        "field",
        F.col("idx").cast("int").alias("idx"),
        "raw",
        local.alias("local_ts"),
        epoch.alias("epoch_ms"),
        epoch.isNotNull().alias("valid"),
    )
