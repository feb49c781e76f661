"""Physical plans: scans read only the needed columns and receive the filters."""

import datetime as dt
import os
from docsift.plans.corpus import Corpus


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_filter_reaches_request_scan(spark, data_dir):
    c = Corpus(spark, os.path.join(data_dir, "sf0.01"), as_of=dt.datetime(2026, 11, 15))
    plan = plan_of(c.requests)
    assert "LessThanOrEqual(received_at" in plan


def test_postings_lookup_pushes_terms(spark, data_dir):
    import tempfile

    from docsift.plans import text

    c = Corpus.shared(spark, os.path.join(data_dir, "sf0.01"))
    index = c.text_index(["notices"])
    out = os.path.join(tempfile.mkdtemp(prefix="docsift-post-"), "postings")
    text.write_postings(index, out)
    terms = ["rifi", "通"]
    got = text.read_postings_for_terms(spark, out, "notices", "body", terms)
    assert "In(term" in plan_of(got) or "EqualTo(term" in plan_of(got)
    expect = index.postings.filter("coll_name = 'notices' AND field = 'body'").filter(index.postings.term.isin(*terms))
    cols = ["coll_name", "field", "term", "batch_id", "seq", "tf"]
    assert got.select(*cols).exceptAll(expect.select(*cols)).count() == 0
    assert expect.select(*cols).exceptAll(got.select(*cols)).count() == 0
