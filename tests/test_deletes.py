"""Deletes by equal queries, on small tables made up here."""

import pytest

from conftest import write_tables
from docsift.operators import clauses as C
from docsift.plans.corpus import Corpus


@pytest.fixture
def compared(monkeypatch):
    """How many pairs of an exact value and a document that holds it each match starts from."""
    pairs, match = [], C.match_objects

    def counted(clauses, points, carry, doc_filter=None):
        pairs.append(clauses.where("kind = 'eq'").join(points, ["coll_name", "field", "eq_key"]).count())
        return match(clauses, points, carry, doc_filter)

    monkeypatch.setattr(C, "match_objects", counted)
    return pairs


@pytest.fixture
def shelves(spark):
    """Five requests that each delete all red books and add two; the last but one does so by a list with a repeated query."""
    fields = [("code", "string", None, "yes"), ("colour", "string", None, "yes")]
    red = {"colour": "red"}
    deletes = [red, red, red, [red, {"colour": "blue"}, red], red]
    batches = [(k, "books", f"2026-05-0{k} 08:00:00", d) for k, d in enumerate(deletes, 1)]
    rows = [(k, s, {"code": f"{k}{s}", "colour": c}) for k in range(1, 6) for s, c in enumerate(["red", "blue" if k == 2 else "green"])]
    return Corpus(spark, write_tables(spark, [(1, "books", fields)], batches, rows))


def test_next_delete_removes_and_equal_ones_are_matched_once(shelves, compared):
    gone = {(r.batch_id, r.seq): r.del_batch_id for r in shelves.removals.collect()}
    assert gone == {(1, 0): 2, (2, 0): 3, (3, 0): 4, (4, 0): 5, (2, 1): 4}
    assert compared == [6]  # five red books and a blue one, not once for each delete


def test_rows_matched_by_their_own_request_meet_no_other_delete(shelves, compared):
    assert sorted({(r.qid, r.batch_id, r.seq) for r in shelves.self_matches.collect()}) == [(k, k, 0) for k in range(1, 6)]
    assert compared == [6]  # one red book for each delete, two for the one that names red twice
