"""The set-based reload logic against the one-date-at-a-time rules on
random small scenarios. Ids come from a small pool so that batches clash
with stored rows and with each other: moved calls, repeated ids, records of
another day and calls without a start time. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from callboard.operators import merge as M
from callboard.sources.schemas import RAW_CDRS
from tests import brute as B

DAYS = [dt.date(2025, 3, d) for d in range(1, 6)]
ING = dt.datetime(2025, 4, 1)
BATCH_COLS = ["target_date", "fetch_id", "page_no", "pos"] + [f.name for f in RAW_CDRS.fields]


def _row(cid, start, batch_day=None, dur=1):
    return {
        "cdr_id": cid, "to_id": "15555550100", "start_time": start, "answer_time": start,
        "end_time": start, "duration": dur, "caller_name": "made up", "user_extension": "1",
        "ingested_at": ING, "ingestion_batch": f"daily-{batch_day or (start.date() if start else None)}",
    }


def _start(rng, day):
    if rng.random() < 0.08:
        return None
    d = day if rng.random() < 0.75 else rng.choice(DAYS)
    return dt.datetime.combine(d, dt.time(rng.randint(0, 23), rng.randint(0, 59)))


def _scenario(seed):
    rng = random.Random(seed)
    pool = [f"id{i}" for i in range(14)]
    stored, used = [], set()
    for _ in range(rng.randint(3, 9)):
        cid = rng.choice(pool)
        if cid in used:
            continue
        used.add(cid)
        start = _start(rng, rng.choice(DAYS))
        stored.append(_row(cid, start))
    batches = {}
    for day in rng.sample(DAYS, rng.randint(1, len(DAYS))):
        ids = rng.sample(pool, rng.randint(1, 5))
        if rng.random() < 0.1:
            ids.append(rng.choice(ids))
        if rng.random() < 0.05:
            ids.append(None)
        batches[day] = [_row(cid, _start(rng, day), batch_day=day, dur=rng.randint(1, 9)) for cid in ids]
    return stored, batches


def _key(rows):
    cols = [f.name for f in RAW_CDRS.fields]
    return sorted((tuple(r[c] for c in cols) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("seed", range(30))
def test_reload_matches_one_date_at_a_time(spark, seed):
    stored, batches = _scenario(seed)
    state = list(stored)
    rejected, at_load = [], []
    for day in sorted(batches):
        state, applied = B.apply_cdr_day(state, batches[day], day)
        if not applied:
            rejected.append(day)
    state2 = list(stored)
    for day in DAYS:
        if day in batches:
            state2, _ = B.apply_cdr_day(state2, batches[day], day)
        at_load += [r for r in state2 if r["start_time"] is not None and r["start_time"].date() == day]

    stored_df = spark.createDataFrame([tuple(r[f.name] for f in RAW_CDRS.fields) for r in stored], RAW_CDRS)
    rows = []
    for day, recs in batches.items():
        for i, r in enumerate(recs):
            rows.append((day, 1, 1, i) + tuple(r[f.name] for f in RAW_CDRS.fields))
    schema = "target_date date, fetch_id bigint, page_no int, pos int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in RAW_CDRS.fields
    )
    batch = M.with_start_date(spark.createDataFrame(rows, schema))
    accepted, refused = M.resolve_cdr_dates(stored_df, batch)
    assert refused == rejected
    final = M.cdr_replace(stored_df, batch, accepted).collect()
    assert _key([r.asDict() for r in final]) == _key(state)
    views = M.cdr_rows_at_load(stored_df, batch, accepted).where("start_time is not null").collect()
    assert _key([r.asDict() for r in views]) == _key(at_load)


@pytest.mark.parametrize("seed", range(10))
def test_split_upserts_match_one_date_at_a_time(spark, seed):
    """Split writes keyed (queue, interval, 'day'): later dates and later
    positions win; the view of a day is the state right after that day."""
    from callboard.sources.schemas import RAW_QUEUE_SPLITS

    rng = random.Random(100 + seed)
    queues = ["q1", "q2"]

    def ts(d, h=0):
        return dt.datetime.combine(d, dt.time(h))

    stored = {}
    for q in queues:
        for d in DAYS:
            if rng.random() < 0.6:
                stored[(q, ts(d), "day")] = ("lab", rng.randint(0, 9), ING)
            stored[(q, ts(d, 9), "hour")] = ("lab", 99, ING)
    writes = []
    for day in sorted(rng.sample(DAYS, rng.randint(1, 4))):
        for q in queues:
            for pos in range(rng.randint(0, 3)):
                d = day if rng.random() < 0.7 else rng.choice(DAYS)
                writes.append((q, "new", ts(d), rng.randint(10, 99), "day", ING, day, pos))
    state = dict(stored)
    views = {}
    for day in DAYS:
        for w in sorted((w for w in writes if w[6] == day), key=lambda w: w[7]):
            state[(w[0], w[2], "day")] = (w[1], w[3], w[5])
        views.update({k: v for k, v in state.items() if k[1].date() == day})
    cols = "queue_id string, queue_label string, interval_ts timestamp_ntz, volume int, period_type string, ingested_at timestamp_ntz"
    stored_df = spark.createDataFrame(
        [(k[0], v[0], k[1], v[1], k[2], v[2]) for k, v in stored.items()], RAW_QUEUE_SPLITS
    )
    writes_df = spark.createDataFrame(writes, cols + ", written_on date, pos int")

    def as_map(df):
        return {(r.queue_id, r.interval_ts, r.period_type): (r.queue_label, r.volume, r.ingested_at) for r in df.collect()}

    assert as_map(M.queue_splits_upsert(stored_df, writes_df)) == state
    assert as_map(M.splits_at_load(stored_df, writes_df)) == views
