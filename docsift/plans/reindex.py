"""Index a collection again under another definition.

An opened definition never changes, so new fields or types need a new collection.
Its documents come from the stored ones as they were sent. Those that do not fit
are set apart with the field at fault, and the others are numbered without gaps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.functions.text import tokenize_values
from docsift.operators import analysis
from docsift.operators.documents import coerce_field_values, parse_documents
from docsift.operators.sequence import dense_number
from docsift.plans import store
from docsift.plans.corpus import Corpus
from docsift.session import checkpoint_dir, materialize

DOCUMENT = ["batch_id", "seq"]
NOTICES_V2 = [("code", "string"), ("title", "text"), ("memo", "text"), ("views", "int"), ("published", "string")]


def reindex(corpus: Corpus, coll_name: str, new_name: str, fields: list[tuple[str, str]], folder: str) -> DataFrame:
    """Write live documents of `coll_name` as `new_name` with other `fields` (name, type), all stored, to `folder`.

    Returns a row (batch_id, seq, bad_field, docno, field, tokens) for each field
    of all of them. The new collection has tables docs, postings and lengths, and
    rejected for what does not fit; it becomes visible when all are written.
    """
    spark = corpus.spark
    rows = [(new_name, k, name, kind, None, True) for k, (name, kind) in enumerate(fields, 1)]
    declared = spark.createDataFrame(rows, "coll_name string, position int, field string, type string, sort string, stored boolean")
    live = corpus.live.where(F.col("coll_name") == coll_name)
    requests = live.select("batch_id", F.lit(new_name).alias("coll_name"), "received_at").distinct()
    sent = corpus.rows.join(live.select(DOCUMENT), DOCUMENT, "left_semi")
    values = coerce_field_values(parse_documents(requests, sent, declared))
    values = values.withColumn("tokens", F.when(F.col("type") == "text", tokenize_values(F.col("vals")))).transform(materialize)

    bad = values.where("not ok").groupBy(DOCUMENT).agg(F.min_by("field", "position").alias("bad_field"))
    judged = live.select(*DOCUMENT, "ins_order").join(bad, DOCUMENT, "left")
    fit = dense_number(judged.where("bad_field is null"), [], ["ins_order"], "docno").select(*DOCUMENT, "docno").transform(materialize)
    own = values.join(fit, DOCUMENT)
    tokens = analysis.token_table(own)
    frames = {"docs": own, "postings": analysis.postings(tokens), "lengths": analysis.doc_lengths(tokens), "rejected": judged.where("bad_field is not null").join(sent, DOCUMENT)}
    store.publish_version(folder, frames)
    return judged.select(*DOCUMENT, "bad_field").join(fit, DOCUMENT, "left").join(values.select(*DOCUMENT, "field", "tokens"), DOCUMENT)


def reindex_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index live notices again with a searchable memo and smaller views, and report what fits."""
    folder = f"{checkpoint_dir(spark)}/notices-{uuid.uuid4().hex[:12]}"
    found = reindex(Corpus.shared(spark, base_dir), "notices", "notices_v2", NOTICES_V2, folder)
    empty = F.array().cast("array<string>")
    return found.where("field = 'memo'").select(*DOCUMENT, "bad_field", "docno", F.coalesce("tokens", empty).alias("memo_tokens"))
