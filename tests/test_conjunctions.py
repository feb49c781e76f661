"""Objects of several clauses, on random values made up here, against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from docsift.operators import clauses as C

TYPES = {"tag": "string", "body": "text", "n": "int", "x": "double"}
COLUMNS = "qid long, obj_idx int, clause_idx int, n_clauses int, coll_name string, field string, type string, kind string, eq_key string, lo_s string, hi_s string, lo_incl boolean, hi_incl boolean, lo_l long, hi_l long, lo_d double, hi_d double"


def draw_value(rng, field):
    return rng.choice("aaabcd") if field in ("tag", "body") else rng.randint(-3, 3) if field == "n" else rng.choice([-1.5, 0.0, 2.0, float("nan")])


def test_objects_match_documents_that_satisfy_all_clauses(spark):
    rng = random.Random(5)
    docs = {k: {f: [draw_value(rng, f) for _ in range(rng.randint(0, 3))] for f in TYPES} for k in range(60)}
    points = []
    for k, doc in docs.items():
        for f, values in doc.items():
            for v in set(values) if f == "body" else values:
                points.append(("c", f, TYPES[f], k, 0, str(v), v if f in ("tag", "body") else None, v if f == "n" else None, v if f == "x" else None))
    rows, wanted = [], set()
    for q in range(50):
        picked = [rng.choice(list(TYPES)) for _ in range(rng.randint(1, 4))]
        tests = []
        for i, f in enumerate(picked, 1):
            a, b = draw_value(rng, f), draw_value(rng, f)
            bounds, incl = [None] * 6, (True, True)
            if f == "body" or rng.random() < 0.5:
                kind, key, test = "eq", str(a), lambda v, a=a: str(v) == str(a)
            else:
                kind, key, at = "range", None, {"tag": 0, "n": 2, "x": 4}[f]
                bounds[at : at + 2] = a, b
                incl = (rng.random() < 0.5, rng.random() < 0.5) if f == "tag" else incl
                order = lambda v: (v != v, 0 if v != v else v)  # NaN comes last
                test = lambda v, a=order(a), b=order(b), incl=incl, order=order: (a < order(v) or incl[0] and a == order(v)) and (order(v) < b or incl[1] and order(v) == b)
            rows.append((q, 0, i, len(picked), "c", f, TYPES[f], kind, key, *bounds[:2], *incl, *bounds[2:]))
            tests.append((f, test))
        wanted |= {(q, k) for k, doc in docs.items() if all(any(map(t, doc[f])) for f, t in tests)}
    clauses = spark.createDataFrame(rows, COLUMNS)
    own = spark.createDataFrame(points, "coll_name string, field string, type string, batch_id long, seq int, eq_key string, v_s string, v_l long, v_d double")
    found = [(r.qid, r.batch_id) for r in C.match_objects(clauses, own, ["coll_name"]).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted
    later = C.match_objects(clauses, own, ["coll_name"], doc_filter=lambda hits: hits.where("batch_id > qid")).collect()
    assert {(r.qid, r.batch_id) for r in later} == {(q, k) for q, k in wanted if k > q}


def test_values_of_documents_are_read_once(spark):
    # made up: 40 documents of two words, and objects that ask for both words
    read = spark.sparkContext.accumulator(0)

    def noted(seq):
        read.add(1)
        return seq

    words = [("c", "body", "text", k, 0, w, w, None, None) for k in range(40) for w in (f"w{k % 4}", "all")]
    asked = [(q, 0, i, 2, "c", "body", "text", "eq", w, None, None, True, True, None, None, None, None) for q in range(3) for i, w in enumerate((f"w{q}", "all"), 1)]
    own = spark.createDataFrame(words, "coll_name string, field string, type string, batch_id long, seq int, eq_key string, v_s string, v_l long, v_d double")
    found = C.match_objects(spark.createDataFrame(asked, COLUMNS), own.withColumn("seq", F.udf(noted, "int")("seq")), [])
    assert sorted((r.qid, r.batch_id) for r in found.collect()) == [(q, k) for q in range(3) for k in range(q, 40, 4)]
    assert 0 < read.value <= len(words)
