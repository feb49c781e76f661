"""The text index of live documents: tokens, postings, lengths and statistics."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.operators import analysis as A
from docsift.plans.corpus import Corpus
from docsift.session import materialize


class TextIndex:
    """Postings and ranking statistics over the live documents of a Corpus.

    collections: restrict to these collection names (None = all).
    """

    def __init__(self, corpus: Corpus, collections: list[str] | None = None):
        self.corpus = corpus
        self.collections = collections

    @cached_property
    def tokens(self) -> DataFrame:
        v = self.corpus.live_values
        if self.collections is not None:
            v = v.filter(F.col("coll_name").isin(*self.collections))
        return A.token_table(v)

    @cached_property
    def postings(self) -> DataFrame:
        """Postings of live documents: the committed postings minus removed documents."""
        post = self.corpus.committed_terms
        if self.collections is not None:
            post = post.filter(F.col("coll_name").isin(*self.collections))
        live = self.corpus.live.select("batch_id", "seq")
        return post.join(live, ["batch_id", "seq"], "left_semi").transform(materialize)

    @cached_property
    def lengths(self) -> DataFrame:
        return A.doc_lengths(self.tokens)

    @cached_property
    def term_stats(self) -> DataFrame:
        return A.term_stats(self.postings)

    @cached_property
    def field_stats(self) -> DataFrame:
        return A.field_stats(self.lengths, self.term_stats)

    def weights(self, coll_name: str, field: str, terms: list[str] | None = None) -> DataFrame:
        """BM25 weight per (term, document) of one field, optionally only for `terms`."""
        post = self.postings.filter((F.col("coll_name") == coll_name) & (F.col("field") == field))
        ts = self.term_stats.filter((F.col("coll_name") == coll_name) & (F.col("field") == field))
        if terms is not None:
            post = post.filter(F.col("term").isin(*terms))
            ts = ts.filter(F.col("term").isin(*terms))
        lengths = self.lengths.filter((F.col("coll_name") == coll_name) & (F.col("field") == field))
        fs = self.field_stats.filter((F.col("coll_name") == coll_name) & (F.col("field") == field))
        return A.bm25_weights(post, lengths, ts, fs)

    def weights_for(self, terms: DataFrame) -> DataFrame:
        """BM25 weights of the postings of some (coll_name, field, term) rows only.

        `terms` is the distinct query-term table of a batch of queries; its size
        depends on the queries, so the join is left to AQE, which broadcasts it
        when the measured size is small and shuffles otherwise.
        """
        keys = terms.select("coll_name", "field", "term").distinct()
        post = self.postings.join(keys, ["coll_name", "field", "term"], "left_semi")
        ts = self.term_stats.join(keys, ["coll_name", "field", "term"], "left_semi")
        return A.bm25_weights(post, self.lengths, ts, self.field_stats)

    def term_points(self) -> DataFrame:
        """Postings as searchable points of text fields (one row per term and document)."""
        return self.postings.select(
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
