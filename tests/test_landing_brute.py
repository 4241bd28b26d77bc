"""Landing envelopes, fetch walks, quarantine and normalisation against the
plain-Python statements in ``tests.brute``, on sf0.01 and the odd tables."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from callboard import jobs
from tests import brute as B


@pytest.fixture(params=["sf01", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _canon_json(text):
    return B.canon(json.loads(text, parse_float=float)) if text is not None else None


def test_cdr_pages_unwrap(spark, tables):
    rows = B.landing_rows(tables)
    exp = Counter()
    for td, fid, page, pos, e in B.cdr_page_records(rows):
        rid = B.json_text(e.get("id")) if isinstance(e, dict) else None
        exp[(td, fid, page, pos, rid, B.canon(json.loads(json.dumps(e, default=float))))] += 1
    got = Counter(
        (r.target_date, r.fetch_id, r.page_no, r.pos, r.record_id, _canon_json(r.record))
        for r in jobs.cdr_pages_unwrap(spark, tables).collect()
    )
    assert got == exp


def test_cdr_fetch_complete(spark, tables):
    exp = B.fetch_complete(B.landing_rows(tables))
    got = {
        r.fetch_id: (r.target_date, r.end_page, r.complete, r.records)
        for r in jobs.cdr_fetch_complete(spark, tables).collect()
    }
    assert got == exp
    assert any(v[2] for v in exp.values()) and any(not v[2] for v in exp.values())


def test_quarantine_reasons(spark, tables):
    exp = {}
    for r in B.distinct_pages(B.landing_rows(tables)):
        why = B.reason(r)
        if why:
            exp[(r["fetch_id"], r["page_no"])] = why
    got = {(r.fetch_id, r.page_no): r.reason for r in jobs.landing_quarantine(spark, tables).collect()}
    assert got == exp
    assert set(exp.values()) >= {"http_status", "unparseable"}


def test_stats_unwrap(spark, tables):
    exp = {}
    for r in B.distinct_pages(B.landing_rows(tables)):
        if r["endpoint"] != "stats":
            continue
        v = B.parse(r["body"])
        choice = B.stats_choice(v) if v is not B.ABSENT else B.ABSENT
        usable = B.ok(r["status"]) and isinstance(choice, dict)
        rec = B.canon(json.loads(json.dumps(choice, default=float))) if usable else None
        exp[r["fetch_id"]] = (r["target_date"], r["queue_id"], usable, rec)
    got = {
        r.fetch_id: (r.target_date, r.queue_id, r.usable, _canon_json(r.record))
        for r in jobs.queue_stats_unwrap(spark, tables).collect()
    }
    assert got == exp


@pytest.mark.parametrize("endpoint", ["splits", "queues"])
def test_plain_unwrap(spark, tables, endpoint):
    exp = Counter()
    for r in B.distinct_pages(B.landing_rows(tables)):
        if r["endpoint"] != endpoint or not B.ok(r["status"]):
            continue
        v = B.parse(r["body"])
        if v is B.ABSENT:
            continue
        lst = B.plain_list(v)
        if not isinstance(lst, list):
            continue
        for i, e in enumerate(lst):
            exp[(r["fetch_id"], r["page_no"], i, B.canon(json.loads(json.dumps(e, default=float))))] += 1
    if endpoint == "splits":
        df = jobs.queue_splits_unwrap(spark, tables)
        got = Counter((r.fetch_id, 1, r.pos, _canon_json(r.record)) for r in df.collect())
    else:
        df = jobs.queue_list_unwrap(spark, tables)
        got = Counter((r.fetch_id, r.page_no, r.pos, _canon_json(r.record)) for r in df.collect())
    assert got == exp


def test_cdr_normalize(spark, tables):
    exp = {}
    for td, fid, page, pos, e in B.cdr_page_records(B.landing_rows(tables)):
        if isinstance(e, dict):
            exp[(fid, page, pos)] = B.cdr_normalize(e, td)
    cols = list(next(iter(exp.values())).keys())
    got = {
        (r.fetch_id, r.page_no, r.pos): {c: r[c] for c in cols}
        for r in jobs.cdr_normalize(spark, tables).collect()
    }
    assert got == exp


def test_catalog_normalize(spark, tables):
    exp = {}
    for r in B.distinct_pages(B.landing_rows(tables)):
        if r["endpoint"] != "queues" or not B.ok(r["status"]):
            continue
        lst = B.plain_list(B.parse(r["body"]))
        if not isinstance(lst, list):
            continue
        for i, e in enumerate(lst):
            if isinstance(e, dict):
                qid = B.first(e, ("id", "queue_id"), None)
                desc = B.first(e, ("description", "name"), "")
                exp[(r["fetch_id"], r["page_no"], i)] = (B.json_text(qid), B.json_text(desc) if desc != "" else "")
    got = {
        (r.fetch_id, r.page_no, r.pos): (r.queue_id, r.description)
        for r in jobs.queue_catalog_normalize(spark, tables).collect()
    }
    assert got == exp
    assert any(v[0] is None for v in exp.values())
