"""Fetch audit, skipped requests, catalogue diff and discovery, refetch
diff, key violations and table creation against plain-Python statements."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from callboard import jobs
from callboard.sources.tables import read_table
from tests import brute as B
from tests.tables import write_tables

NOW = dt.datetime(2025, 5, 3, 6, 0)


@pytest.fixture(params=["sf01", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _eligible(rows):
    """Per fetch: endpoint, date, queue and whether a load may use it."""
    done = B.fetch_complete(rows)
    per = {}
    for r in B.distinct_pages(rows):
        f = per.setdefault(r["fetch_id"], [r["endpoint"], r["target_date"], r["queue_id"], True])
        if B.reason(r):
            f[3] = False
    for fid, f in per.items():
        if f[0] == "cdrs":
            f[3] = done.get(fid, (None, None, False))[2]
    return per


def test_fetch_audit(spark, tables):
    rows = B.landing_rows(tables)
    elig = _eligible(rows)
    groups = defaultdict(list)
    for r in rows:
        groups[(r["endpoint"], r["target_date"], r["queue_id"])].append(r)
    exp = {}
    for g, rs in groups.items():
        pages = {(r["fetch_id"], r["page_no"]): r for r in rs}
        fids = {r["fetch_id"] for r in rs}
        good = [f for f in fids if elig[f][3]]
        exp[g] = (
            len(fids), len(pages), len(rs) - len(pages),
            sum(1 for p in pages.values() if B.reason(p)),
            max(fids), max(good) if good else None,
            min(r["fetched_at"] for r in rs), max(r["fetched_at"] for r in rs),
        )
    got = {(r.endpoint, r.target_date, r.queue_id): tuple(r)[3:] for r in jobs.landing_fetch_audit(spark, tables).collect()}
    assert got == exp


def test_skipped_requests(spark, tables):
    rows = B.landing_rows(tables)
    elig = _eligible(rows)
    queues = pq.read_table(f"{tables}/queue_config.parquet").to_pylist()
    routed = [q["queue_id"] for q in queues if q["queue_label"] in ("english", "french", "ai")]
    days = sorted({r["target_date"] for r in rows if r["target_date"] is not None})
    exp = {}
    for d in days:
        for q in routed:
            for ep in ("stats", "splits"):
                fids = {f for f, e in elig.items() if e[0] == ep and e[1] == d and e[2] == q}
                good = [f for f in fids if elig[f][3]]
                exp[(d, ep, q)] = (len(fids), max(good) if good else None, not good)
    got = {(r.target_date, r.endpoint, r.queue_id): (r.attempts, r.fetch_id, r.skipped)
           for r in jobs.skip_failed_fetches(spark, tables).collect()}
    assert got == exp
    assert any(v[2] for v in exp.values())


def _catalog(rows):
    recs = []
    for r in B.distinct_pages(rows):
        if r["endpoint"] != "queues" or not B.ok(r["status"]):
            continue
        lst = B.plain_list(B.parse(r["body"]))
        if isinstance(lst, list):
            for i, e in enumerate(lst):
                if isinstance(e, dict):
                    qid = B.json_text(B.first(e, ("id", "queue_id"), None))
                    desc = B.first(e, ("description", "name"), "")
                    recs.append(((r["fetch_id"], r["page_no"], i), qid, B.json_text(desc) if desc != "" else ""))
    last = {}
    for key, qid, desc in sorted(recs, key=lambda x: x[0]):
        if qid is not None:
            last[qid] = desc
    return last


def test_refetch_diff(spark, tables):
    rows = B.landing_rows(tables)
    stored = pq.read_table(f"{tables}/raw_cdrs.parquet").to_pylist()
    ids_all = {r["cdr_id"] for r in stored}
    cols = ("to_id", "start_time", "answer_time", "end_time", "duration", "caller_name", "user_extension")
    days = sorted({r["target_date"] for r in rows if r["target_date"] is not None and r["endpoint"] == "cdrs"})
    exp = {}
    for d in days:
        fid = B.chosen_cdr_fetch(rows, d)
        if fid is None:
            continue
        batch = B.cdr_batch(rows, d)
        last = {}
        for b in batch:
            if b["cdr_id"] is not None:
                last[b["cdr_id"]] = b
        on = {r["cdr_id"]: r for r in stored if r["start_time"] is not None and r["start_time"].date() == d}
        exp[d] = (
            len(batch), len(on),
            len([i for i in last if i not in ids_all]),
            len([i for i in on if i not in last]),
            len([i for i in last if i in on and any(last[i][c] != on[i][c] for c in cols)]),
            len([b for b in batch if b["start_time"] is None or b["start_time"].date() != d]),
        )
    got = {r.target_date: tuple(r)[1:] for r in jobs.cdr_refetch_diff(spark, tables, now=NOW).collect()}
    assert got == exp


def test_key_violations_on_made_up_rows(spark):
    ts = dt.datetime(2025, 1, 1)
    tables = write_tables(
        raw_cdrs=[dict(cdr_id="a", ingested_at=ts, ingestion_batch="b")] * 2
        + [dict(cdr_id=None, ingested_at=ts, ingestion_batch="b")],
        raw_queue_splits=[dict(queue_id="q", interval_ts=ts, period_type="day", ingested_at=ts)] * 3,
        trust_state=[dict(id=1, state=None), dict(id=None, state="blocked")],
        validation_days=[dict(call_date=dt.date(2025, 1, 2))],
    )
    got = sorted(tuple(r) for r in jobs.key_violations(spark, tables).collect())
    assert got == [
        ("raw_cdrs", '["a"]', 2, "duplicate"),
        ("raw_cdrs", "[null]", 1, "null_key"),
        ("raw_queue_splits", '["q","2025-01-01 00:00:00","day"]', 3, "duplicate"),
        ("trust_state", '["1"]', 1, "null_required"),
        ("trust_state", "[null]", 1, "null_key"),
    ]


def test_key_violations_clean_tables(spark, sf01):
    assert jobs.key_violations(spark, sf01).count() == 0


def test_tables_init_creates_only_missing(spark, sf01):
    wh = tempfile.mkdtemp(prefix="callboard-init-")
    layout = jobs.tables_init(spark, sf01, warehouse=wh, now=NOW).collect()
    assert len(layout) == 48
    assert [r.data_type for r in layout if r.table_name == "raw_cdrs"] == [
        "string", "string", "timestamp_ntz", "timestamp_ntz", "timestamp_ntz", "int", "string",
        "string", "timestamp_ntz", "string"]
    trust = read_table(spark, wh, "trust_state").collect()
    assert [(r.id, r.state, r.updated_at) for r in trust] == [(1, "blocked", NOW)]
    assert read_table(spark, wh, "raw_cdrs").count() == 0
    jobs.tables_init(spark, sf01, warehouse=wh, now=NOW + dt.timedelta(days=1)).collect()
    assert [(r.id, r.updated_at) for r in read_table(spark, wh, "trust_state").collect()] == [(1, NOW)]


def test_ingest_counts(spark, tables):
    rows = B.landing_rows(tables)
    elig = _eligible(rows)
    done = B.fetch_complete(rows)
    queues = pq.read_table(f"{tables}/queue_config.parquet").to_pylist()
    routed = [q["queue_id"] for q in queues if q["queue_label"] in ("english", "french", "ai")]
    days = sorted({r["target_date"] for r in rows if r["target_date"] is not None})
    stored = pq.read_table(f"{tables}/raw_cdrs.parquet").to_pylist()
    exp = {}
    for d in days:
        fid = B.chosen_cdr_fetch(rows, d)
        received = done[fid][3] if fid is not None else 0
        batch = B.cdr_batch(rows, d)
        stored, applied = B.apply_cdr_day(stored, batch, d)
        refused = bool(batch) and not applied
        exp[(d, "cdrs", None)] = (received, 0 if refused else received)
        for q in routed:
            for ep in ("stats", "splits"):
                good = [f for f, e in elig.items() if e[0] == ep and e[1] == d and e[2] == q and e[3]]
                if not good:
                    exp[(d, ep, q)] = (0, 0)
                    continue
                if ep == "stats":
                    exp[(d, ep, q)] = (1, 1)
                    continue
                page = next(r for r in B.distinct_pages(rows) if r["fetch_id"] == max(good))
                lst = B.plain_list(B.parse(page["body"]))
                objs = [e for e in lst if isinstance(e, dict)] if isinstance(lst, list) else []
                ivals = set()
                for e in objs:
                    v = B.first(e, ("interval", "timestamp"), d.isoformat() + "T00:00:00")
                    if v is not None:
                        ivals.add(B.wallclock(B.json_text(v)))
                exp[(d, ep, q)] = (len(objs), len(ivals))
    got = {(r.target_date, r.endpoint, r.queue_id): (r.received, r.loaded)
           for r in jobs.ingest_counts(spark, tables, now=NOW).collect()}
    assert got == exp
