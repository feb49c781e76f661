"""Index build jobs for document collections: tokens, postings, lengths, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.plans.corpus import Corpus
from docsift.plans.index import TextIndex

# Collections whose text fields are indexed by these jobs.
TEXT_COLLECTIONS = ["notices", "goods"]


def _index(spark: SparkSession, base_dir: str) -> TextIndex:
    return Corpus.shared(spark, base_dir).text_index(TEXT_COLLECTIONS)


def tokenize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased word tokens of every text field value of live documents, in order."""
    return _index(spark, base_dir).tokens.select("batch_id", "seq", "field", "coll_name", "tokens")


def build_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term frequency per (collection, text field, term, live document)."""
    return _index(spark, base_dir).postings.select("coll_name", "field", "term", "batch_id", "seq", "tf")


def doc_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count per live document and text field (documents with tokens only)."""
    return _index(spark, base_dir).lengths


def term_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document frequency and total occurrences per term and text field."""
    return _index(spark, base_dir).term_stats


def text_field_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranking inputs per text field: documents with tokens, average length, tokens, vocabulary."""
    return _index(spark, base_dir).field_stats


def write_postings(index: TextIndex, out_dir: str) -> None:
    """Write postings range-partitioned and sorted by term, so row-group statistics
    on `term` let a term lookup read only the files and row groups that hold it."""
    n = int(index.corpus.spark.conf.get("spark.sql.shuffle.partitions"))
    (
        index.postings.repartitionByRange(n, "coll_name", "field", "term")
        .sortWithinPartitions("coll_name", "field", "term")
        .write.mode("overwrite")
        .parquet(out_dir)
    )


def read_postings_for_terms(spark: SparkSession, postings_dir: str, coll_name: str, field: str, terms: list[str]) -> DataFrame:
    """Look up postings of some terms; the filter is pushed to the Parquet scan."""
    return spark.read.parquet(postings_dir).filter(
        (F.col("coll_name") == coll_name) & (F.col("field") == field) & F.col("term").isin(*terms)
    )
