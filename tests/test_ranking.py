"""Ranking checks on real tables: BM25 recomputed in Python, batch path = single path."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from docsift.plans import search as S
from docsift.plans.corpus import Corpus


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return Corpus(spark, os.path.join(data_dir, "sf0.01"))


def test_bm25_topk_matches_python(spark, corpus):
    live = {(r["batch_id"], r["seq"]): r["ins_order"] for r in corpus.live.filter("coll_name = 'notices'").collect()}
    body = {}
    for r in corpus.coerced.filter("coll_name = 'notices' AND field = 'body'").collect():
        if (r["batch_id"], r["seq"]) in live and r["tokens"]:
            body[(r["batch_id"], r["seq"])] = r["tokens"]
    n = len(body)
    avgdl = sum(len(t) for t in body.values()) / n
    query = ["会", "议", "通", "知"]
    df = {q: sum(1 for t in body.values() if q in t) for q in query}
    scores = {}
    for key, toks in body.items():
        if all(q in toks for q in query):
            s = 0.0
            for q in query:
                tf = toks.count(q)
                idf = math.log(1 + (n - df[q] + 0.5) / (df[q] + 0.5))
                s += idf * tf / (tf + 1.2 * (0.25 + 0.75 * len(toks) / avgdl))
            scores[key] = s
    expect = sorted(scores, key=lambda k: (-round(scores[k], 6), live[k]))[:10]
    got = S.search(corpus, "notices", {"body": "会议 通知"}, 0, 10).orderBy("rank").collect()
    assert [(r["batch_id"], r["seq"]) for r in got] == expect
    for r in got:
        assert r["score"] == pytest.approx(scores[(r["batch_id"], r["seq"])], rel=1e-9)


def test_batch_requests_equal_single_queries(spark, corpus, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    batch = S.run_search_requests(spark, base).collect()
    by_req = {}
    for r in batch:
        by_req.setdefault(r["req_id"], []).append((r["rank"], r["batch_id"], r["seq"]))
    reqs = S.parsed_requests(corpus, base).filter("status = 'ok'").orderBy("req_id").collect()
    seen = set()
    checked = 0
    for q in reqs:
        if (q["coll_name"], q["body"]) in seen:
            continue
        seen.add((q["coll_name"], q["body"]))
        single = S.search(corpus, q["coll_name"], json.loads(q["body"]), q["offset"], q["lim"]).collect()
        assert sorted((r["rank"], r["batch_id"], r["seq"]) for r in single) == sorted(by_req.get(q["req_id"], [])), q
        checked += 1
        if checked == 12:
            break
    assert checked > 0


def test_postings_sum_to_lengths(spark, corpus):
    idx = corpus.text_index()
    tf = idx.postings.groupBy("coll_name", "field", "batch_id", "seq").agg(F.sum("tf").alias("t"))
    joined = tf.join(idx.lengths, ["coll_name", "field", "batch_id", "seq"], "full")
    assert joined.filter(F.col("t").isNull() | F.col("dl").isNull() | (F.col("t") != F.col("dl"))).count() == 0
