"""The set-based request pipeline against a plain sequential simulation.

The simulation applies requests one at a time, in (received_at, batch_id)
order per collection, exactly as a single-writer service would: validate,
delete matching live documents, add rows. It shares no code with the library.
"""

import base64
import datetime as dt
import json
import math
import os
import re
import struct

import pyarrow.parquet as pq
import pytest

from docsift.plans.corpus import Corpus

TYPES = {"string", "text", "store", "int", "long", "float", "double", "date", "binary"}
SORTS = {"sorted", "sortedset", "numeric", "sortednumeric"}
POINT = {"int", "long", "float", "double", "date", "binary"}


def registered(collections):
    out = {}
    for c in sorted(collections, key=lambda c: (c["opened_at"], c["def_id"])):
        fields = c["fields"] or []

        def ok(f):
            t = (f["type"] or "").lower()
            s = (f["sort"] or "").lower()
            return (f["field"] or "").strip() != "" and t in TYPES and (s.strip() == "" or s in SORTS)

        if c["coll_name"] not in out and fields and all(ok(f) for f in fields):
            out[c["coll_name"]] = [(f["field"].lower(), f["type"].lower()) for f in fields]
    return out


def parse_int(s, bits):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def parse_float(s, single):
    if not re.fullmatch(r"\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?\s*", s):
        return None
    v = float(s.strip().rstrip("fFdD").replace("Infinity", "inf"))
    if single and not math.isnan(v) and not math.isinf(v):
        v = struct.unpack("f", struct.pack("f", v))[0]
    return v


def parse_date(s):
    if re.fullmatch(r"[0-9]{13}", s):
        return int(s)
    if len(s) > 19:
        if s[19] != ".":
            return None
        s = s[:19]
    if not 6 <= len(s) <= 19:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})", s) or re.fullmatch(
        r"([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})", s
    )
    parts = None
    if m:
        parts = [int(x) for x in m.groups()]
    else:
        m = re.fullmatch(r"([0-9]{4})([-/.]?)([0-9]{2})\2([0-9]{2})", s)
        if m:
            parts = [int(m.group(1)), int(m.group(3)), int(m.group(4)), 0, 0, 0]
    if parts is None:
        return None
    try:
        t = dt.datetime(*parts)
    except ValueError:
        return None
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000) - 8 * 3600 * 1000


def text_of(v):
    if v is None:
        return ""
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def field_values(doc, name, ftype):
    """(values, ok, byte_width) of one field of one document."""
    present = name in doc and doc[name] is not None
    raw = doc.get(name)
    is_list = isinstance(raw, list)
    if ftype in ("string", "store"):
        return ([text_of(x) for x in raw] if is_list else [text_of(raw) if present else ""]), True, None
    if ftype == "text":
        return ([text_of(x) for x in raw] if is_list else ([text_of(raw)] if present else [])), True, None
    if is_list:
        texts = [text_of(x) for x in raw]
    else:
        texts = [] if not present or text_of(raw).strip() == "" else [text_of(raw)]
    if ftype == "binary":
        bs = [base64.b64decode(re.sub("[^A-Za-z0-9+/]", "", t) + "==", validate=False) if t else b"" for t in texts]
        widths = {len(b) for b in bs}
        return texts, True, (widths.pop() if len(widths) == 1 else -1) if bs else None
    if ftype in ("int", "long"):
        vals = [parse_int(t, 32 if ftype == "int" else 64) for t in texts]
    elif ftype in ("float", "double"):
        vals = [parse_float(t, ftype == "float") for t in texts]
    else:
        vals = [parse_date(t) for t in texts]
    return vals, all(v is not None for v in vals), None


def clause_ok_and_pred(ftype, value):
    """(ok, predicate over a document's values) of one delete clause; text uses raw terms."""
    if ftype in ("store", "binary"):
        return False, None
    if isinstance(value, list):
        if ftype != "text":
            return False, None
        terms = [text_of(x) for x in value]
        return True, lambda vals, toks: all(t in toks for t in terms)
    s = text_of(value)
    if ftype == "text":
        return True, lambda vals, toks: s in toks
    pos = s.find(",")
    if pos >= 0:
        if len(s) < 3 or s[0] not in "[({" or s[-1] not in "])}" or pos == len(s) - 1:
            return False, None
        lo, hi = s[1:pos], s[pos + 1 : -1]
        if ftype == "string":
            lo_b, hi_b = lo.encode(), hi.encode()
            li, hi_inc = s[0] == "[", s[-1] == "]"
            return True, lambda vals, toks: any(
                (v.encode() >= lo_b if li else v.encode() > lo_b) and (v.encode() <= hi_b if hi_inc else v.encode() < hi_b)
                for v in vals
            )
        parse = {"int": lambda x: parse_int(x, 32), "long": lambda x: parse_int(x, 64), "date": parse_date,
                 "float": lambda x: parse_float(x, True), "double": lambda x: parse_float(x, False)}[ftype]
        a, b = parse(lo), parse(hi)
        if a is None or b is None:
            return False, None
        return True, lambda vals, toks: any(v is not None and a <= v <= b for v in vals)
    if ftype == "string":
        return True, lambda vals, toks: s in vals
    parse = {"int": lambda x: parse_int(x, 32), "long": lambda x: parse_int(x, 64), "date": parse_date,
             "float": lambda x: parse_float(x, True), "double": lambda x: parse_float(x, False)}[ftype]
    a = parse(s)
    if a is None:
        return False, None
    return True, lambda vals, toks: any(v == a for v in vals)


def simulate(folder, token_lookup, until=None):
    colls = registered(pq.read_table(f"{folder}/collections.parquet").to_pylist())
    batches = {}
    for b in pq.read_table(f"{folder}/doc_batches.parquet").to_pylist():
        if until is None or b["received_at"] <= until:
            batches.setdefault(b["batch_id"], b)
    rows = {}
    for r in pq.read_table(f"{folder}/doc_rows.parquet").to_pylist():
        rows.setdefault(r["batch_id"], {}).setdefault(r["seq"], r["doc"])
    status, removed, live = {}, {}, {}
    widths = {}
    order = sorted(batches.values(), key=lambda b: (b["received_at"], b["batch_id"]))
    for b in order:
        bid, coll = b["batch_id"], b["coll_name"]
        if coll not in colls:
            status[bid] = "ignored"
            continue
        docs = rows.get(bid, {})
        if b["delete_json"] is None and not docs:
            status[bid] = "ignored"
            continue
        preds, bad = [], False
        if b["delete_json"] is not None:
            try:
                d = json.loads(b["delete_json"])
            except ValueError:
                d = None
            objs = [d] if isinstance(d, dict) else d if isinstance(d, list) else None
            if objs is None or not all(isinstance(o, dict) for o in objs):
                bad = True
            else:
                for o in objs:
                    clauses = []
                    for name, ftype in colls[coll]:
                        if name in o and o[name] is not None:
                            ok, p = clause_ok_and_pred(ftype, o[name])
                            bad = bad or not ok
                            clauses.append((name, p))
                    preds.append(clauses)
        if bad:
            status[bid] = "rejected"
            continue
        parsed = {}
        bad_value = False
        for seq, text in docs.items():
            try:
                doc = json.loads(text)
            except ValueError:
                doc = {}
            doc = doc if isinstance(doc, dict) else {}
            vals = {}
            for name, ftype in colls[coll]:
                v, ok, bw = field_values(doc, name, ftype)
                bad_value = bad_value or not ok
                vals[name] = (v, bw)
            parsed[seq] = vals
        if bad_value:
            status[bid] = "rejected"
            continue
        own = {}
        broken = False
        for seq in sorted(parsed):
            for name, ftype in colls[coll]:
                if ftype not in POINT:
                    continue
                v, bw = parsed[seq][name]
                if not v:
                    continue
                ref = widths.get((coll, name)) or own.setdefault(name, (len(v), bw if ftype == "binary" else None))
                mine = (len(v), bw if ftype == "binary" else None)
                if mine != ref or (ftype == "binary" and bw == -1):
                    broken = True
        if broken:
            status[bid] = "rejected"
            continue
        status[bid] = "committed"
        for name, w in own.items():
            widths.setdefault((coll, name), w)
        for key, doc in list(live.items()):
            if doc["coll"] != coll:
                continue
            for clauses in preds:
                if clauses and all(p(doc["vals"][n][0], token_lookup(key, n)) for n, p in clauses):
                    removed[key] = bid
                    del live[key]
                    break
        for seq, vals in parsed.items():
            live[(bid, seq)] = {"coll": coll, "vals": vals, "received_at": b["received_at"]}
    return status, removed, live


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pipeline_equals_sequential_simulation(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    c = Corpus(spark, folder)
    toks = {}
    for r in c.coerced.filter("type = 'text'").select("batch_id", "seq", "field", "tokens").collect():
        toks[((r["batch_id"], r["seq"]), r["field"])] = set(r["tokens"])
    status, removed, live = simulate(folder, lambda key, field: toks.get((key, field), set()))
    got_status = {r["batch_id"]: r["status"] for r in c.statuses.collect()}
    assert got_status == status
    got_removed = {(r["batch_id"], r["seq"]): r["del_batch_id"] for r in c.removals.collect()}
    assert got_removed == removed
    got_live = {(r["batch_id"], r["seq"]): r["ins_order"] for r in c.live.collect()}
    assert set(got_live) == set(live)
    per_coll = {}
    for key in sorted(live, key=lambda k: (live[k]["coll"], live[k]["received_at"], k[0], k[1])):
        per_coll.setdefault(live[key]["coll"], []).append(key)
    for keys in per_coll.values():
        assert [got_live[k] for k in keys] == list(range(1, len(keys) + 1))


def test_snapshot_equals_simulation_up_to_time(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    until = dt.datetime(2026, 11, 15)
    c = Corpus(spark, folder, as_of=until)
    toks = {}
    for r in c.coerced.filter("type = 'text'").select("batch_id", "seq", "field", "tokens").collect():
        toks[((r["batch_id"], r["seq"]), r["field"])] = set(r["tokens"])
    _status, _removed, live = simulate(folder, lambda key, field: toks.get((key, field), set()), until)
    got = {(r["batch_id"], r["seq"]) for r in c.live.collect()}
    assert got == set(live) and got
