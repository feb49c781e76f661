"""Range clauses matched against document values, compared with a plain comparison of all pairs."""

from docsift.operators import clauses
from docsift.operators.clauses import range_matches

CLAUSE = "qid long, obj_idx int, clause_idx int, n_clauses int, coll_name string, field string, type string, lo_s string, hi_s string, lo_incl boolean, hi_incl boolean, lo_l long, hi_l long, lo_d double, hi_d double"
POINT = "coll_name string, field string, type string, batch_id long, seq int, eq_key string, v_s string, v_l long, v_d double"
NAN = float("nan")


def order(x):
    """Numbers as Spark orders them: NaN last and equal to itself."""
    return (x != x, 0 if x != x else x) if isinstance(x, float) else x


def test_ranges_equal_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(clauses, "BLOCK", 7)
    strings = ["shared-prefix-" + c for c in "abcdefghij"] * 9 + ["", "zz", "é", "日本"] + ["hot"] * 60
    longs = [10**17 + i for i in range(50)] + [0, -5, 2**63 - 1, -(2**63)] + [7] * 60
    doubles = [1.0 + i * 1e-12 for i in range(50)] + [-0.0, 0.0, NAN, float("inf"), float("-inf"), 1e300]
    points = [("c", "s", "string", i, 0, None, v, None, None) for i, v in enumerate(strings)]
    points += [("c", "l", "long", i, 1, None, None, v, None) for i, v in enumerate(longs)]
    points += [("c", "d", "double", i, 2, None, None, None, v) for i, v in enumerate(doubles)]
    bounds = {
        "s": [("shared-prefix-b", "shared-prefix-f"), ("", "zzz"), ("hot", "hot"), ("z", "a"), ("é", "日本")],
        "l": [(10**17 + 3, 10**17 + 20), (7, 7), (8, 6), (-(2**63), 2**63 - 1)],
        "d": [(1.0 + 3e-12, 1.0 + 9e-12), (0.0, 0.0), (-0.0, 0.0), (float("-inf"), float("inf")), (1.0, NAN), (NAN, NAN)],
    }
    ranges = []
    for field, pairs in bounds.items():
        for lo, hi in pairs:
            for lo_incl, hi_incl in [(True, True), (True, False), (False, True), (False, False)] if field == "s" else [(True, True)]:
                value = {"s": (lo, hi, lo_incl, hi_incl, None, None, None, None), "l": (None, None, True, True, lo, hi, None, None), "d": (None, None, True, True, None, None, lo, hi)}
                ranges.append((len(ranges), 0, 1, 1, "c", field, {"s": "string", "l": "long", "d": "double"}[field], *value[field]))
    want = set()
    for r in ranges:
        lo, hi = next((a, b) for a, b in [(r[7], r[8]), (r[11], r[12]), (r[13], r[14])] if a is not None)
        for p in points:
            v = next((x for x in p[6:] if x is not None), None)
            if p[1] != r[5]:
                continue
            above = order(v) >= order(lo) if r[9] else order(v) > order(lo)
            below = order(v) <= order(hi) if r[10] else order(v) < order(hi)
            if above and below:
                want.add((r[0], p[3], p[4]))
    found = range_matches(spark.createDataFrame(ranges, CLAUSE), spark.createDataFrame(points, POINT), ["qid", "obj_idx", "clause_idx", "n_clauses"])
    got = [(r["qid"], r["batch_id"], r["seq"]) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
