"""Corrections of searched words and proposed definitions, on small tables made up here."""

import random
from docsift.plans.corrections import closest_terms


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_corrections_equal_a_comparison_with_all_terms(spark):
    rng = random.Random(3)
    draw = lambda: "".join(rng.choices("abü𝔘", k=rng.randint(1, 9)))
    terms = {draw(): rng.randint(1, 4) for _ in range(400)} | {"x" * 255: 1}
    words = sorted({draw() for _ in range(150)} - terms.keys()) + ["x" * 254, "x" * 252]
    found = closest_terms(
        spark.createDataFrame([("c", "f", w) for w in words] + [("d", "f", "xxxx")], "coll_name string, field string, word string"),
        spark.createDataFrame([("c", "f", t, n) for t, n in terms.items()], "coll_name string, field string, term string, df long"),
    )
    wanted = {}
    for w in words:
        most = 0 if len(w) < 3 else 1 if len(w) < 6 else 2
        near = [(d, -n, t) for t, n in terms.items() if abs(len(t) - len(w)) <= most and (d := distance(w, t)) <= most]
        if near:
            wanted[w] = min(near)
    assert {r.word: (r.distance, -r.df, r.suggestion) for r in found.collect()} == wanted
    assert len(wanted) > 50 and "x" * 254 in wanted and "x" * 252 not in wanted
