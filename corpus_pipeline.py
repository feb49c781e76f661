"""Turn a table of documents into files of token ids for training.

Each stage reads what the one before it wrote. The first four return documents
with the columns they came with; the last one reports where each document lies
in the token files.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm.decontamination import drop_contaminated
from docsift.llm.language_profiles import drop_unidentified, learn_limits, learn_profiles
from docsift.llm.mixing import flattened_weights, mix_sources
from docsift.llm.near_duplicates import drop_near_duplicates
from docsift.llm.queries import table, tokenizer_json
from docsift.llm.token_store import read_token_digests, write_token_files
from docsift.session import checkpoint_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language."""
    profiles = learn_profiles(docs)
    return drop_unidentified(docs, profiles, learn_limits(docs, profiles))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in an order that interleaves their sources by weight."""
    return mix_sources(docs, flattened_weights(docs), [F.col("_metadata.file_name"), F.col("_metadata.row_index")])


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the ids of all documents, in the order in which their files hold them, and report each one's place."""
    path = f"{checkpoint_dir(spark)}/tokens-{uuid4().hex}"
    stored = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    write_token_files(stored, tokenizer_json(), path, [F.col("file"), F.col("row")])
    return read_token_digests(spark, path)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_texts),
    ("benchmark", clean_of_benchmark),
    ("mixture", mixed_sources),
    ("tokens", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables, each written to the shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{checkpoint_dir(spark)}/{name.replace(' ', '-')}-{uuid4().hex}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
