"""Values keep their text, and nothing but a whole value passes; made-up documents."""

from conftest import write_tables
from pyspark.sql import functions as F

from docsift.functions.dates import parse_local_ts
from docsift.functions.values import parse_integer
from docsift.plans.corpus import Corpus
from docsift.sources import tables

FIELDS = [("code", "string", None, None), ("n", "int", None, None), ("price", "double", None, "yes")]


def test_number_text_and_empty_code(spark):
    batches = [(k, "goods", f"2026-01-02 0{k}:00:00", None) for k in (1, 2, 3)]
    folder = write_tables(spark, [(1, "goods", FIELDS)], batches, [(1, 0, {"code": [], "price": 17.0}), (2, 0, {"code": "a", "n": 1.0}), (3, 0, {"code": "b", "n": "7\n"})])
    raw = '{"code":"c-1, 2","price":[10.50,1e3,null,"x"]}'
    spark.createDataFrame([(1, 1, raw)], "batch_id long, seq int, doc string").write.mode("append").parquet(f"{folder}/doc_rows.parquet")
    corpus = Corpus(spark, folder)
    coerced = {(r.batch_id, r.seq, r.field): (r.vals, r.ok) for r in corpus.coerced.collect()}
    assert coerced[1, 0, "price"] == (["17.0"], True)
    assert coerced[1, 1, "price"][0] == ["10.50", "1e3", "", "x"]
    assert not coerced[2, 0, "n"][1] and not coerced[3, 0, "n"][1]
    assert {r.code for r in corpus.live.collect()} <= {"", "c-1, 2"}


def test_line_break_is_no_value(spark):
    row = spark.range(1).select(parse_integer(F.lit("7\n")), parse_local_ts(F.lit("20260102\n")), parse_integer(F.lit("7"))).first()
    assert tuple(row) == (None, None, 7)


def test_snapshot_time_is_local(spark):
    import datetime as dt

    folder = write_tables(spark, [(1, "goods", FIELDS)], [(1, "goods", "2026-01-02 00:30:00", None)], [(1, 0, {"code": "a"})])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert tables.requests(spark, folder, dt.datetime(2026, 1, 2)).count() == 0
        assert tables.requests(spark, folder, dt.datetime(2026, 1, 2, 1)).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
