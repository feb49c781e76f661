import datetime as dt

from pyspark.sql import functions as F

from docsift.functions import dates, values


def evaluate(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_date_shapes(spark):
    expect = 1622080800000  # 2021-05-27 10:00:00 at UTC+8
    for raw in ["2021-05-27 10:00:00", "2021-05-27 10:00:00.123", "20210527100000", "2021-05-27T10:00:00", "1622080800000"]:
        assert evaluate(spark, dates.parse_epoch_ms(F.lit(raw))) == expect, raw
    day = 1622044800000
    for raw in ["2021-05-27", "20210527", "2021/05/27", "2021.05.27"]:
        assert evaluate(spark, dates.parse_epoch_ms(F.lit(raw))) == day, raw
    assert evaluate(spark, dates.parse_local_ts(F.lit("2021-05-27T10:00:00"))) == dt.datetime(2021, 5, 27, 10, 0)


def test_invalid_dates(spark):
    for raw in ["21-5", "2021-05", "2021-02-30", "2021-05-27 24:00:00", "2021-05-27 10:00:00x123", "bad"]:
        assert evaluate(spark, dates.parse_epoch_ms(F.lit(raw))) is None, raw


def test_integer_text(spark):
    assert evaluate(spark, values.parse_integer(F.lit("+12"), "int")) == 12
    for raw in ["1.0", " 1", "x", "", "3000000000"]:
        assert evaluate(spark, values.parse_integer(F.lit(raw), "int")) is None, raw
    assert evaluate(spark, values.parse_integer(F.lit("3000000000"), "long")) == 3000000000


def test_floating_text(spark):
    assert evaluate(spark, values.parse_floating(F.lit(" 1.5 "), "double")) == 1.5
    assert evaluate(spark, values.parse_floating(F.lit("1e3"), "double")) == 1000.0
    assert evaluate(spark, values.parse_floating(F.lit("-Infinity"), "double")) == float("-inf")
    assert evaluate(spark, values.parse_floating(F.lit("0.1"), "float")) != 0.1
    assert evaluate(spark, values.parse_floating(F.lit("1,5"), "double")) is None


def test_range_parts(spark):
    rp = values.range_parts(F.lit("[N1,N9}"))
    row = spark.range(1).select(*[c.alias(k) for k, c in rp.items()]).first()
    assert (row["lo"], row["hi"], row["lo_inclusive"], row["hi_inclusive"], row["bracketed"]) == ("N1", "N9", True, False, True)
    rp = values.range_parts(F.lit("a,b"))
    assert spark.range(1).select(rp["bracketed"].alias("b")).first()["b"] is False
