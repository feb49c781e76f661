"""The rules of requests and searches, one case each, on a made-up library's books."""

import pytest

from conftest import write_tables
from docsift.plans.corpus import Corpus
from docsift.plans.search import search

BOOKS = [("isbn", "string"), ("title", "text"), ("shelf", "store"), ("pages", "int"), ("copies", "long"), ("rating", "float"), ("price", "double"), ("loans", "date"), ("cover", "binary")]
FIRST = {"isbn": "b1", "title": "Tides of salt", "pages": 310, "price": 8.25, "loans": ["2026-03-01", "2026-04-01"], "cover": "AAEC"}
#: (what it shows, collection, delete, documents, status, reason)
REQUESTS = [
    ("first values fix how many a field has", "books", None, [FIRST, {"isbn": ["b2", "b3"], "copies": [], "rating": " "}], "committed", None),
    ("letters in an int", "books", None, [{"pages": "12x"}], "rejected", "bad_value"),
    ("a fraction in an int", "books", None, [{"pages": 12.0}], "rejected", "bad_value"),
    ("a long beyond 64 bits", "books", None, [{"copies": 9223372036854775808}], "rejected", "bad_value"),
    ("a gap in a list of numbers", "books", None, [{"pages": [7, None]}], "rejected", "bad_value"),
    ("a day that does not exist", "books", None, [{"loans": ["2026-02-30", "2026-03-01"]}], "rejected", "bad_value"),
    ("one bad document rejects all", "books", None, [{"isbn": "b4"}, {"rating": "good"}], "rejected", "bad_value"),
    ("one loan where two are fixed", "books", None, [{"loans": "2026-05-01"}], "rejected", "dimension"),
    ("a cover of another length", "books", None, [{"cover": "AA=="}], "rejected", "dimension"),
    ("two loans in other shapes", "books", None, [{"isbn": "b5", "pages": 90, "loans": ["20260601", "2026/06/09"]}], "committed", None),
    ("a delete that is no object", "books", "b1", [{"isbn": "b6"}], "rejected", "bad_delete"),
    ("an int written with a fraction in a delete", "books", {"pages": 90.0}, [], "rejected", "bad_delete"),
    ("no such collection", "Books", None, [{"isbn": "b7"}], "ignored", "unknown_collection"),
    ("neither delete nor documents", "books", None, [], "ignored", "nothing_to_do"),
]


def tables_of(spark, fields, requests):
    """Tables with one request a minute, numbered from 1."""
    batches = [(k, coll, f"2026-07-01 08:{k:02}:00", delete) for k, (coll, delete, _) in enumerate(requests, 1)]
    rows = [(k, seq, doc) for k, (_, _, docs) in enumerate(requests, 1) for seq, doc in enumerate(docs)]
    return write_tables(spark, [(1, "books", [(*f, None, None) for f in fields])], batches, rows)


def found(corpus, query, offset=0, limit=None):
    return [(r["batch_id"], r["seq"]) for r in search(corpus, "books", query, offset, limit).orderBy("rank").collect()]


@pytest.fixture(scope="module")
def books(spark):
    return Corpus(spark, tables_of(spark, BOOKS, [r[1:4] for r in REQUESTS]))


def test_every_request_commits_or_is_rejected_whole(books):
    statuses = {r["batch_id"]: (r["status"], r["reason"]) for r in books.statuses.collect()}
    assert {what: statuses[k] for k, (what, *_) in enumerate(REQUESTS, 1)} == {what: (status, reason) for what, _, _, _, status, reason in REQUESTS}
    assert {r["field"]: (r["fix_n"], r["fix_bw"]) for r in books.widths.collect()} == {"pages": (1, 0), "price": (1, 0), "loans": (2, 0), "cover": (1, 3)}


@pytest.mark.parametrize(
    ("query", "hits"),
    [
        ({"isbn": "b3"}, [(1, 1)]),
        ({"isbn": "[b1,b3}"}, [(1, 0), (1, 1)]),
        ({"isbn": "(b1,b3)"}, [(1, 1)]),
        ({"pages": "{90,310}"}, [(1, 0), (10, 0)]),
        ({"title": "SALT tides"}, [(1, 0)]),
        ({"title": "salt water"}, []),
        ({"price": "8.25", "title": "?!", "author": "x"}, [(1, 0)]),
        ({"title": "?!"}, []),
        ({"author": "x"}, []),
    ],
)
def test_queries(books, query, hits):
    assert found(books, query) == hits


@pytest.mark.parametrize("query", [{"shelf": "a"}, {"cover": "AAEC"}, {"loans": "2026-03-01"}, {"pages": "many"}, {"isbn": "b1,b3"}])
def test_queries_that_cannot_be_answered(books, query):
    with pytest.raises(ValueError):
        search(books, "books", query)


def test_deletes_and_updates(spark):
    """Deletes see documents of earlier requests alone, compare text with single lower-case tokens, and numbers as they are written."""
    requests = [
        ("books", None, [{"isbn": 1e22, "title": "Harbour"}, {"isbn": "k", "title": "Lantern"}]),
        ("books", {"isbn": 10**22}, []),
        ("books", {"isbn": 1e22}, [{"isbn": 1e22, "title": "Harbour, revised"}]),
        ("books", [{"title": "Lantern"}, {"isbn": "none"}], []),
        ("books", [{"title": "lantern"}, {"isbn": "none"}], []),
        ("books", {}, []),
    ]
    corpus = Corpus(spark, tables_of(spark, BOOKS[:2], requests))
    effects = {r["batch_id"]: (r["n_deleted"], r["n_added"], r["live_after"]) for r in corpus.request_effects.collect()}
    assert effects == {1: (0, 2, 2), 2: (0, 0, 2), 3: (1, 1, 2), 4: (0, 0, 2), 5: (1, 0, 1), 6: (0, 0, 1)}
    assert [(r["batch_id"], r["seq"], r["code"], r["ins_order"]) for r in corpus.live.collect()] == [(3, 0, "", 1)]
    assert [(r["qid"], r["batch_id"]) for r in corpus.self_matches.collect()] == [(3, 3)]
