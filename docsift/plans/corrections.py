"""Suggest corrections for searched words that no live document contains.

A word and a term at most k edits apart share one of the word's k + 1 pieces,
at most k characters from its place. So words meet only terms that hold one of
their pieces near its place, and edit distances are computed for these alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.operators import clauses as C
from docsift.plans.corpus import Corpus
from docsift.plans.search import parsed_requests
from docsift.session import materialize

FIELD = ["coll_name", "field"]


def edits_allowed(length: Column) -> Column:
    """How many edits a correction may make in a word of that length: none under 3 characters, 2 from 6 on."""
    return F.when(length < 3, 0).when(length < 6, 1).otherwise(2)


def _pieces(length: Column, edits: Column) -> Column:
    """Begin (from 0) and size of each piece of a word of that length."""

    def cut(k: Column) -> Column:
        return F.floor(k * length / (edits + 1)).cast("int")

    return F.transform(F.sequence(F.lit(0), edits), lambda k: F.struct(k.alias("piece"), cut(k).alias("begin"), (cut(k + 1) - cut(k)).alias("size")))


def closest_terms(words: DataFrame, terms: DataFrame) -> DataFrame:
    """(coll_name, field, word, suggestion, distance, df) for each of `words` that is near enough to one of `terms`.

    words: distinct (coll_name, field, word), none of them among `terms`
    (coll_name, field, term, df). The least distance wins, then the highest df, then
    the first term by code points.
    """
    length = F.length("word")
    known = words.select(*FIELD, "word", length.alias("length"), edits_allowed(length).alias("edits")).where("edits > 0")
    asked = known.select("*", F.inline(_pieces(F.col("length"), F.col("edits"))))
    asked = asked.select(*FIELD, "word", "edits", "length", "piece", F.expr("substring(word, begin + 1, size)").alias("part"))

    # for each length that a word near the term can have, the parts of the term where the word's pieces can lie
    near = terms.join(F.broadcast(words.select(*FIELD).distinct()), FIELD, "left_semi").withColumn("term_length", F.length("term"))
    near = near.withColumn("length", F.explode(F.sequence(F.greatest(F.lit(3), F.col("term_length") - 2), F.greatest(F.lit(3), F.col("term_length") + 2))))
    near = near.withColumn("edits", edits_allowed(F.col("length"))).where("abs(term_length - length) <= edits")
    near = near.select("*", F.inline(_pieces(F.col("length"), F.col("edits"))))
    near = near.withColumn("at", F.explode(F.sequence(F.col("begin") - F.col("edits"), F.col("begin") + F.col("edits")))).where("at >= 0 and at + size <= term_length")
    near = near.select(*FIELD, "term", "df", "length", "piece", F.expr("substring(term, at + 1, size)").alias("part")).distinct()

    pairs = asked.join(near, [*FIELD, "length", "piece", "part"]).withColumn("distance", F.levenshtein("word", "term")).where("distance <= edits")
    best = pairs.groupBy(*FIELD, "word").agg(F.min(F.struct("distance", (-F.col("df")).alias("rarity"), "term")).alias("best"))
    return best.select(*FIELD, "word", F.col("best.term").alias("suggestion"), F.col("best.distance").alias("distance"), (-F.col("best.rarity")).alias("df"))


def search_term_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word that searches sought in a text field in vain, how many did, and the closest word that a live document has there."""
    corpus = Corpus.shared(spark, base_dir)
    requests = parsed_requests(corpus, base_dir).where("status = 'ok'").select(F.col("req_id").alias("qid"), "coll_name", "body")
    objects, _ = C.json_objects(F.col("body"), allow_array=False)
    entries = C.explode_entries(requests, objects, corpus.fields.where("type = 'text'"), ["qid", "coll_name"])
    sought = C.typed_clauses(entries, "tokens").groupBy(*FIELD, F.col("eq_key").alias("word")).agg(F.count_distinct("qid").alias("searches"))
    terms = corpus.text_index().term_stats.select(*FIELD, "term", "df").transform(materialize)
    missing = sought.join(terms.withColumnRenamed("term", "word"), [*FIELD, "word"], "left_anti").transform(materialize)
    found = missing.join(closest_terms(missing, terms), [*FIELD, "word"], "left")
    return found.select(*FIELD, "word", "searches", "suggestion", "distance", "df")
