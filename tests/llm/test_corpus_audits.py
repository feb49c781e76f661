"""Source divergence, digests and filter interactions against plain versions, on small made-up tables with odd rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from docsift.llm import document_digests, filter_audit, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, part int, key string, n int, term string, first int"


def made_up_text(rng):
    words = [rng.choice(["Ab", "été", "zu_ka", "x9y", "mora", "LIN", "o"]) + rng.choice(["", "", "ÉT", "da", "7"]) for _ in range(rng.randint(0, 260))]
    return rng.choice([" ", "\n", "\t "]).join(words) + rng.choice(["", "", " $1", " end"])


@pytest.fixture(scope="module")
def rows():
    """Two languages and null, a source without terms, repeated texts, empty and null texts, one very long text and a name for each column that the code uses itself."""
    rng = random.Random(5)
    out = [(k, made_up_text(rng), rng.choice(["a", "a", "b", None]), rng.choice(["s", "s", "t", "ü", None])) for k in range(120)]
    out += [(200 + k, out[k % 7][1], "a", "t") for k in range(30)]
    out += [(300, None, "a", "s"), (301, "", "a", "none"), (302, "", "a", "s"), (303, "word " * 300_000, "c", "only"), (304, "12 34", None, "digits")]
    return [(*r, 1, "k", 2, "t", 3) for r in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_divergence_matches_plain_arithmetic(docs, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "SLICE", 4)
    uses, documents = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang or ""][source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    expected = []
    for lang, sources in uses.items():
        kept = [t for t, n in documents[lang].items() if n >= 10]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        p, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [((p[s][t] - whole[t]) ** 2 // (p[s][t] + whole[t]), t) for t in kept if sources[s][t] and p[s][t] > whole[t]]
            for part, items, top in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:top]
                expected += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(ranked, 1)]
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == sorted(expected)


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 7, 10**14, 4 * 10**15]), 8 * 10**15 + 3
    assert source_divergence.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 2) // total for c in counts]


def test_galloping_search_finds_every_place():
    rng = np.random.default_rng(1)
    for n, m in ((0, 5), (5, 0), (700, 90_000), (3000, 3000)):
        short, long = (np.unique(rng.integers(0, 200_000, k)) for k in (n, m))
        assert (source_divergence.gallop(short, long) == np.searchsorted(long, short)).all()


def test_feature_selection_matches_plain_version(monkeypatch):
    monkeypatch.setattr(document_digests, "SLICE", 500)
    rng = np.random.default_rng(2)
    data = bytes(rng.integers(97, 109, 2500).astype(np.uint8)) + b"=" * 200
    texts, ranks = [b"", b"ab", data[:63], data[:64], data, b"", data[900:1500]], rng.permutation(document_digests.LEVELS + 1)
    laid, starts, features = document_digests.lay_out(texts)
    expected = []
    for start, n in zip(starts, features, strict=True):
        level = [document_digests.REPEATS[np.bincount(laid[start + i : start + i + 64])].sum() * document_digests.LEVELS // document_digests.REPEATS[64] for i in range(n)]
        votes = Counter(min(range(max(r, 0), min(r + 64, n)), key=lambda i: (ranks[level[i]], i)) for r in range(-63, n) if n)
        expected += [start + i for i, v in sorted(votes.items()) if v >= document_digests.LEAST_VOTES]
    assert document_digests.select_features(laid, starts, features, ranks).tolist() == expected


def test_digests(docs, rows):
    found = {r.doc_id: r for r in document_digests.digest_documents(docs, document_digests.learn_ranks(docs)).collect()}
    ordered = sorted((r[0], r[1] or "") for r in rows)
    assert len(found) == len(ordered)
    prints = defaultdict(set)
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        n, r = len(text) // 4, found[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256((text[: len(text) - n] + after[:n]).encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        prints[text].add(r.fingerprint)
    assert all(len(p) == 1 for p in prints.values())
    assert found[301].near_next == 1 and found[301].fingerprint == ""


def test_digests_tell_edited_copies_from_other_texts(spark):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnoprstuv", k=rng.randint(2, 9))) for _ in range(400)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = document_digests.digest_documents(docs, document_digests.learn_ranks(docs)).collect()
    assert min(r.near_edited for r in found) > 0.5 > 0.2 > max(r.near_next for r in found)


def test_digests_of_rows_without_ids_and_of_no_rows(spark):
    docs = spark.createDataFrame([(None, "b"), (None, "a"), (4, "c"), (4, "c"), (5, "d" * 90)], "doc_id long, text string")
    ranks = document_digests.learn_ranks(docs)
    assert document_digests.digest_documents(docs, ranks).count() == 5
    assert document_digests.digest_documents(docs.limit(0), document_digests.learn_ranks(docs.limit(0))).count() == 0


def test_filter_interactions_match_a_run_of_every_order(spark, docs, rows):
    labels = spark.createDataFrame([(k, k % 2, int(k % 3 == 0)) for k in range(0, 150, 2)] + [(1, None, 1), (3, 1, None), (3, 1, 0)], "doc_id long, quality int, toxic int")
    good, toxic = ({r.doc_id for r in labels.collect() if r[c] == 1} for c in ("quality", "toxic"))
    first, documents = {}, []
    for doc_id, text, _, source, *_ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)}
        fails |= {"D": bool(re.search(r"[#$%&*|]", text)), "E": first.setdefault(text, doc_id) < doc_id}
        documents.append((source or "", {f for f in fails if fails[f]}, doc_id in good, doc_id in toxic))
    counts, shapley = defaultdict(Counter), Counter()
    for order in permutations("ABCDE"):
        for part, fails, is_good, is_toxic in documents:
            left = True
            for step, f in enumerate(order, 1):
                removed = left and f in fails
                left = left and f not in fails
                counts[part, "".join(order), step].update(kept=left, removed=removed, redundant=f in fails and not left and not removed, unique_fails=fails == {f}, good_lost=removed and is_good, toxic_lost=removed and is_toxic)
                shapley[part, f] += removed
    found = filter_audit.audit_filters(docs, labels).collect()
    assert len(found) == len(counts) == 600 * len({d[0] for d in documents})
    for r in found:
        expected = counts[r.part, r.filter_order, r.step] | {"shapley": shapley[r.part, r.filter_order[r.step - 1]]}
        assert all(r[c] == expected[c] for c in filter_audit.COUNTS), r


def test_a_full_sketch_still_finds_repeats(docs, monkeypatch):
    expected = sorted(map(tuple, filter_audit.document_masks(docs).collect()))
    monkeypatch.setattr(filter_audit, "CELLS", filter_audit.BITMAP_BYTES * 8)
    monkeypatch.setattr(filter_audit, "CELLS_PER_TEXT", 1)
    assert sorted(map(tuple, filter_audit.document_masks(docs.withColumn("n", F.lit(0))).collect())) == expected


def test_audits_of_empty_tables(docs):
    none = docs.limit(0)
    assert source_divergence.source_divergence(none).count() == 0
    assert filter_audit.audit_filters(none, none.select("doc_id", F.col("n").alias("quality"), F.col("n").alias("toxic"))).count() == 0
