"""Stored collections that grow by commits, against collections built from all requests at once."""

import datetime as dt
import json
import tempfile

import pytest

from conftest import write_tables
from docsift.plans import documents, reindex, search
from docsift.plans.corpus import Corpus

FIELDS = [("code", "string"), ("title", "text"), ("tags", "string"), ("memo", "store"), ("level", "int"), ("views", "long"), ("score", "float"), ("price", "double"), ("published", "date"), ("icon", "binary")]
#: Made-up notices: (delete, documents) of one request a day from 2026-07-01 on.
REQUESTS = [
    (None, [{"code": "a", "title": "north gate open", "views": 5}, {"code": "b", "title": "north north", "tags": [" x ", "y"]}]),
    (None, [{"code": "c", "title": "gate", "views": 5_000_000_000, "memo": "old lamp"}]),
    ({"code": "b"}, [{"code": "b", "title": "north again", "tags": " x\u0001"}]),
    (None, [{"code": "d", "title": "bad", "views": "many"}]),
    ([{"title": "gate"}, {"code": "b"}], [{"code": "e", "title": "south", "tags": [], "published": "2026-01-02"}, {"code": "f", "title": None}]),
    (None, [{"code": "g", "title": "gate south", "views": [1, 2]}]),
    ({"code": "e"}, [{"code": "h", "title": "south gate"}]),
]


def at(day, hour=12):
    return dt.datetime(2026, 7, day, hour)


@pytest.fixture(scope="module")
def folder(spark):
    batches = [(k, "notices", str(at(k)), delete) for k, (delete, _) in enumerate(REQUESTS, 1)]
    rows = [(k, seq, doc) for k, (_, docs) in enumerate(REQUESTS, 1) for seq, doc in enumerate(docs)]
    path = write_tables(spark, [(1, "notices", [(*f, None, "yes") for f in FIELDS])], batches, rows)
    queries = [{"title": "north"}, {"title": "gate"}, {"title": "south"}, {"code": "b"}]
    asked = [(10 * day + k, at(day, 18), "index/search", "notices", json.dumps(q), None) for day in (1, 3, 7) for k, q in enumerate(queries)]
    params = "struct<offset: string, limit: string, search: string>"
    asked += [(100 + k, at(8), "logserver/list", "logserver", None, (None, None, text)) for k, text in enumerate(("on", "ON on", "off"))]
    spark.createDataFrame(asked, f"req_id long, requested_at timestamp_ntz, endpoint string, coll_name string, body string, params {params}").write.parquet(f"{path}/search_requests.parquet")
    lines = [("n", f"all.logs.2026-{day}", k, text, at(1)) for k, (day, text) in enumerate([("10-31", "on"), ("11-01", "on"), ("11-01", "off on"), ("11-02", "off")])]
    spark.createDataFrame(lines, "host string, log_file string, number int, line string, shipped_at timestamp_ntz").write.parquet(f"{path}/log_lines.parquet")
    return path


def rows_of(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


@pytest.fixture(scope="module")
def whole(spark, folder):
    return Corpus.shared(spark, folder)


def test_stored_fields(spark, folder):
    found = {r["code"]: r for r in documents.project_stored_fields(spark, folder).collect()}
    assert (found["f"]["title"], found["f"]["tags"], found["f"]["memo"], found["f"]["views"]) == ("", [""], "", None)
    early = documents.stored_projection(Corpus(spark, folder, at(3, 18)), "notices")
    assert rows_of(early, "code", "tags__all", "memo") == [("a", [""], ""), ("b", ["x"], ""), ("c", [""], "old lamp")]
    first = documents.stored_projection(Corpus(spark, folder, at(1, 18)), "notices")
    assert rows_of(first, "code", "tags", "tags__all") == [("a", "", [""]), ("b", " x ", [" x ", "y"])]


def test_indexing_again_sets_apart_what_does_not_fit(spark, folder):
    before = Corpus(spark, folder, at(2, 18))
    out = tempfile.mkdtemp(prefix="docsift-again-")
    found = reindex.reindex(before, "notices", "notices_v2", reindex.NOTICES_V2, out).where("field = 'memo'")
    assert rows_of(found, "batch_id", "seq", "bad_field", "docno", "tokens") == [(1, 0, None, 1, []), (1, 1, None, 2, []), (2, 0, "views", None, ["old", "lamp"])]
