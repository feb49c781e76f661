"""The corpus operators applied to whole tables: functions of (spark, folder of tables)."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm import source_divergence as divergence
from docsift.llm.decontamination import find_contamination
from docsift.llm.document_digests import digest_documents, learn_ranks
from docsift.llm.filter_audit import audit_filters
from docsift.llm.language_profiles import identify_language, learn_profiles
from docsift.llm.mixing import flattened_weights, schedule_sources
from docsift.llm.near_duplicates import near_duplicate_classes
from docsift.llm.quality_classifier import learn_quality, score_quality
from docsift.llm.quality_ratio import judge_quality, learn_ratios
from docsift.llm.secret_spans import find_secrets, learn_field
from docsift.llm.site_style import extract_main_text
from docsift.llm.token_store import read_token_digests, write_token_files
from docsift.llm.toxicity import Restorer, learn_characters, learn_toxic_words, score_toxicity
from docsift.operators.sequence import dense_number
from docsift.session import checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed, even split of documents by a checksum of their id; rows without an id go to fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those whose language is known."""
    docs = table(spark, folder, "documents").withColumn("held_out", fold(F.col("doc_id"), 3) == 1)
    return identify_language(docs, learn_profiles(docs.where("not held_out")), ["doc_id", "held_out"])


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and its number of links."""
    return near_duplicate_classes(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains an item of the benchmark, with the item."""
    return find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mixture that weighs sources by the square root of their size."""
    docs = table(spark, folder, "documents").select("doc_id", "source")
    placed = schedule_sources(docs, flattened_weights(docs))
    mixture = dense_number(placed.select("row.doc_id", "source", "number", "slot"), [], ["slot", "number"], "position")
    return mixture.select("doc_id", "source", "slot", (F.col("position") - 1).alias("position"))


def tokenizer_json(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's definition from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token files in the shared folder; report from the files where each document lies."""
    path = f"{checkpoint_dir(spark)}/tokens-{uuid4().hex}"
    write_token_files(table(spark, folder, "documents"), tokenizer_json(), path, known_pieces=900_000)
    return read_token_digests(spark, path)


def labelled(docs: DataFrame, labels: DataFrame, label: str, sample: int = 6000) -> DataFrame:
    """Documents whose label is known: doc_id, text and label, for `sample` labelled ids at most, picked by a hash.

    The ids are picked before any text is read. As there are so few, they go to
    the documents, and no text is shuffled.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), F.col(label).cast("int").alias("label")).dropna().dropDuplicates(["labelled"])
    chosen = known.orderBy(F.xxhash64("labelled"), "labelled").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).drop("labelled")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labelled ones in two of three folds."""
    docs, held_out = table(spark, folder, "documents"), fold(F.col("doc_id"), 3) == 1
    model = learn_quality(labelled(docs, table(spark, folder, "labels").where(~held_out), "quality"))
    return score_quality(docs.withColumn("held_out", held_out), model, ["doc_id", "held_out"])


def document_rules(spark: SparkSession, folder: str, trusted: int = 100_000) -> DataFrame:
    """Counts and a verdict for every document. `trusted` of the documents labelled as good, at most, are the trusted texts."""
    docs = table(spark, folder, "documents")
    good = table(spark, folder, "labels").where("quality = 1").select(F.col("doc_id").alias("good")).distinct()
    good = good.orderBy(F.xxhash64("good"), "good").limit(trusted)
    known = docs.select("doc_id", "text").join(F.broadcast(good), F.col("doc_id") == F.col("good"), "left")
    return judge_quality(docs, learn_ratios(known.select("text", F.col("good").isNotNull().alias("trusted"))))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled ones in four of five folds."""
    docs, held_out = table(spark, folder, "documents"), fold(F.col("doc_id"), 5) == 0
    restorer = Restorer(learn_characters(docs))
    model = learn_toxic_words(labelled(docs, table(spark, folder, "labels").where(~held_out), "toxic"), restorer)
    return score_toxicity(docs.withColumn("held_out", held_out), restorer, model, ["doc_id", "held_out"])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, folder, "pages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    docs = table(spark, folder, "documents")
    return find_secrets(docs, learn_field(docs))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other, and each source's telling terms."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """A digest of every document, compared with those of an edited copy and of the next document."""
    docs = table(spark, folder, "documents")
    return digest_documents(docs, learn_ranks(docs))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes in each source, for every order of them."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
