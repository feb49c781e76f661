"""Text analysis tables and BM25 weights over a documents table.

Inputs are typed field values with a `tokens` column for text fields (see
Corpus.coerced). All tables are plain DataFrames keyed by (coll_name, field,
batch_id, seq); the postings table is the inverted index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# BM25 parameters of the ranking function.
K1 = 1.2
B = 0.75


def token_table(values: DataFrame) -> DataFrame:
    """Tokens per (document, text field) having at least one value."""
    return values.filter((F.col("type") == "text") & (F.col("n_values") > 0)).select(
        "batch_id", "seq", "field", "coll_name", "tokens"
    )


def postings(tokens: DataFrame) -> DataFrame:
    """(coll_name, field, term, batch_id, seq, tf): term frequency per document and field."""
    exploded = tokens.select("coll_name", "field", "batch_id", "seq", F.explode("tokens").alias("term"))
    return exploded.groupBy("coll_name", "field", "term", "batch_id", "seq").agg(
        F.count(F.lit(1)).cast("int").alias("tf")
    )


def doc_lengths(tokens: DataFrame) -> DataFrame:
    """(coll_name, field, batch_id, seq, dl) for documents with at least one token."""
    return tokens.select("coll_name", "field", "batch_id", "seq", F.size("tokens").cast("bigint").alias("dl")).filter(
        F.col("dl") > 0
    )


def term_stats(post: DataFrame) -> DataFrame:
    """(coll_name, field, term, df, cf): document frequency and total occurrences."""
    return post.groupBy("coll_name", "field", "term").agg(
        F.count(F.lit(1)).cast("bigint").alias("df"), F.sum("tf").cast("bigint").alias("cf")
    )


def field_stats(lengths: DataFrame, terms: DataFrame) -> DataFrame:
    """(coll_name, field, n_docs, avgdl, tokens, terms) per text field."""
    d = lengths.groupBy("coll_name", "field").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_docs"),
        F.avg("dl").alias("avgdl"),
        F.sum("dl").cast("bigint").alias("tokens"),
    )
    t = terms.groupBy("coll_name", "field").agg(F.count(F.lit(1)).cast("bigint").alias("terms"))
    return d.join(t, ["coll_name", "field"], "left").select(
        "coll_name", "field", "n_docs", "avgdl", "tokens", F.coalesce("terms", F.lit(0)).cast("bigint").alias("terms")
    )


def idf(df: Column, n_docs: Column) -> Column:
    """ln(1 + (N - df + 0.5) / (df + 0.5)); N is the number of documents having a token in the field."""
    return F.log(1 + (n_docs - df + 0.5) / (df + 0.5))


def weight(idf, tf, dl, avgdl):
    """idf * tf / (tf + k1 * (1 - b + b * dl / avgdl)), of columns or of arrays; dl is the exact token count."""
    return idf * tf / (tf + K1 * (1 - B + B * dl / avgdl))


def bm25(tf: Column, dl: Column, df: Column, n_docs: Column, avgdl: Column) -> Column:
    """The weight of a term in a document."""
    return weight(idf(df, n_docs), tf, dl, avgdl)


def bm25_weights(post: DataFrame, lengths: DataFrame, terms: DataFrame, fstats: DataFrame) -> DataFrame:
    """The `bm25` weight w of every posting."""
    fs = F.broadcast(fstats.select("coll_name", "field", "n_docs", "avgdl"))
    p = post.join(terms.select("coll_name", "field", "term", "df"), ["coll_name", "field", "term"])
    p = p.join(lengths, ["coll_name", "field", "batch_id", "seq"]).join(fs, ["coll_name", "field"])
    w = bm25(*map(F.col, ("tf", "dl", "df", "n_docs", "avgdl")))
    return p.select("coll_name", "field", "term", "batch_id", "seq", "tf", w.alias("w"))
