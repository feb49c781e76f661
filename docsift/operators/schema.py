"""Collection definitions: validation and registration of declared fields.

A definition is a name, settings and an ordered list of fields (name, type,
sort, store). Per collection name (case matters) the first valid definition by
(opened_at, def_id) is registered; later ones are re-opens and are ignored. One
bad field rejects the whole definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.functions.values import FIELD_TYPES, SORT_KINDS

# Setting values read as "true" for the realtime flag (compared lower-cased).
TRUE_WORDS = ["true", "yes", "on", "t", "y", "1"]


def _field_problem(f: Column) -> Column:
    """Why one declared field is invalid, or null when it is valid."""
    name, ftype, sort = f["field"], F.lower(f["type"]), F.lower(f["sort"])
    blank_sort = sort.isNull() | (F.trim(sort) == "")
    return (
        F.when(name.isNull() | (F.trim(name) == ""), F.lit("blank field name"))
        .when(ftype.isNull() | (F.trim(ftype) == ""), F.lit("blank type"))
        .when(~ftype.isin(*FIELD_TYPES), F.lit("unknown type"))
        .when(~blank_sort & ~sort.isin(*SORT_KINDS), F.lit("unknown sort"))
    )


def _with_validity(collections: DataFrame) -> DataFrame:
    problems = F.filter(
        F.transform(
            F.coalesce("fields", F.array().cast("array<struct<field:string,type:string,sort:string,store:string>>")),
            lambda f, i: F.struct((i + 1).alias("position"), f["field"].alias("field"), _field_problem(f).alias("problem")),
        ),
        lambda p: p["problem"].isNotNull(),
    )
    return collections.withColumn("_problems", problems).withColumn(
        "_valid", (F.size(F.coalesce("fields", F.array())) > 0) & (F.size("_problems") == 0)
    )


def _chosen_definitions(collections: DataFrame) -> DataFrame:
    checked = _with_validity(collections).filter("_valid")
    first = checked.groupBy("coll_name").agg(F.min_by("def_id", F.struct("opened_at", "def_id")).alias("def_id"))
    return checked.join(first, ["coll_name", "def_id"])


def register_collections(collections: DataFrame) -> DataFrame:
    """One row per field of each registered definition, with resolved type, sort and store flag."""
    chosen = _chosen_definitions(collections)
    realtime = F.coalesce(F.lower("realtime").isin(*TRUE_WORDS), F.lit(False))
    exploded = chosen.select(
        "coll_name", "def_id", realtime.alias("realtime"), F.posexplode("fields").alias("pos", "f")
    )
    ftype = F.lower(F.col("f.type"))
    sort = F.lower(F.col("f.sort"))
    store = F.col("f.store")
    stored = (
        F.when(store.isNotNull() & (F.trim(store) != ""), F.lower(store) == "yes")
        .otherwise(ftype.isin("string", "store"))
    )
    return exploded.select(
        "coll_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.lower(F.col("f.field")).alias("field"),
        ftype.alias("type"),
        F.when(sort.isNull() | (F.trim(sort) == ""), F.lit(None).cast("string")).otherwise(sort).alias("sort"),
        stored.alias("stored"),
        F.col("realtime"),
        F.col("def_id"),
    )


def registered_settings(collections: DataFrame) -> DataFrame:
    """One row per registered collection with its settings and field count."""
    chosen = _chosen_definitions(collections)
    return chosen.select(
        "coll_name",
        "def_id",
        F.coalesce(F.lower("realtime").isin(*TRUE_WORDS), F.lit(False)).alias("realtime"),
        "analyzer",
        "directory",
        "lock_factory",
        F.size("fields").cast("int").alias("n_fields"),
    )


def rejected_definitions(collections: DataFrame) -> DataFrame:
    """Definitions that were not registered, with the reason and the offending field.

    reason is 'empty' (no fields), 'invalid' (a bad field, named with its
    position and problem) or 'reopen' (a valid definition after the registered one).
    """
    checked = _with_validity(collections)
    chosen = _chosen_definitions(collections).select("def_id", F.lit(True).alias("_chosen"))
    joined = checked.join(chosen, "def_id", "left")
    first_problem = F.get("_problems", 0)
    return joined.filter(F.col("_chosen").isNull()).select(
        "def_id",
        "coll_name",
        "opened_at",
        F.when(F.size(F.coalesce("fields", F.array())) == 0, F.lit("empty"))
        .when(~F.col("_valid"), F.lit("invalid"))
        .otherwise(F.lit("reopen"))
        .alias("reason"),
        first_problem["position"].alias("position"),
        first_problem["field"].alias("field"),
        first_problem["problem"].alias("problem"),
    )
