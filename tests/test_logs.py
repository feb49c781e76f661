"""Day lists, page histograms and reports of made-up logs."""

import pytest
from docsift.plans.log_reports import message_patterns, time_report, traced_answers

VIEW = "host string, log_file string, number int, day string, line string"


def view_of(spark, lines):
    """Lines given as (day, number, text) of one host."""
    return spark.createDataFrame([("n1", f"all.logs.{day}", number, day, text) for day, number, text in lines], VIEW)


def test_reports(spark):
    """Two threads take turns; the last answer has no request of its own."""
    lines = [
        (1, "dock 07:00:00.001 INFO [w1] Gate:1 GET /berths/12 now"),
        (2, "dock 07:00:00.002 INFO [w2] Gate:1 POST /cranes"),
        (3, 'dock 07:00:00.003 INFO [w1] Gate:2 res(40): {"error":"full"}'),
        (4, "dock 07:00:00.004 ERROR [w2] Gate:2 res(7): {}\nres(9): stack"),
        (5, "dock 07:00:00.005 INFO [w1] Gate:2 res(99999999999999999999): {}"),
        (6, "dock 07:00:00.006 INFO [w1] Gate:2 res(5): {}"),
    ]
    view = view_of(spark, [("2026-05-04", *line) for line in lines])
    traced = [(r["number"], r["request_number"], r["path"], r["took_us"], r["failed"]) for r in traced_answers(view).orderBy("number").collect()]
    assert traced == [(3, 1, "/berths/12", 40, True), (4, 2, "/cranes", 7, False), (6, None, None, 5, False)]
    assert [tuple(r) for r in time_report(view).collect()] == [("2026-05-04", "dock", 3, 1, 7, 40, 40)]
    patterns = {r["pattern"]: (r["lines"], r["errors"]) for r in message_patterns(view).collect()}
    assert patterns == {"GET /berths/# now": (1, 0), "POST /cranes": (1, 0), 'res(#): {"error":"full"}': (1, 0), "res(#): {}": (3, 1)}
