"""Callbacks, capacity, drift causes, table rewrites and refused reloads
against plain rules over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from callboard import jobs
from callboard.operators.capacity import agents_needed
from callboard.operators import merge as M
from callboard.sources.tables import PARTITION_DATES, read_table
from tests import brute as B
from tests.compare import normalise
from tests.tables import write_tables
from tests.test_reload_random import BATCH_COLS, ING, _scenario

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up calls of a few callers, close together, with ties and NULLs."""
    rng = random.Random(5)
    base = dt.datetime(2025, 3, 1)
    calls, callers = [], []
    for i in range(400):
        start = base + dt.timedelta(minutes=10 * rng.randrange(900)) if rng.random() > 0.03 else None
        answered = start and rng.random() < 0.3
        answer = start + dt.timedelta(seconds=rng.choice([0, 20])) if answered else None
        duration = rng.choice([None, 60, 600, 7200, 90000]) if answered else rng.choice([0, 0, 0, None, 30])
        end = start + dt.timedelta(minutes=rng.choice([-5, 0, 10, 200])) if start and rng.random() < 0.5 else None
        calls.append(dict(cdr_id=f"c{i:03}", to_id=rng.choice(["15555550100", "5555550100", "5555550100", "1"]),
                          start_time=start, answer_time=answer, end_time=end, duration=duration,
                          caller_name=rng.choice([None, "", f"name {i}"]), ingested_at=ING))
        if rng.random() < 0.9:
            callers.append(dict(cdr_id=f"c{i:03}", caller_number=rng.choice(
                [None, "", "anonymous", *[f"+1 555 010{k}" for k in range(40)]])))
    callers.append(dict(cdr_id="gone", caller_number="+1 555 0100"))
    return write_tables(raw_cdrs=calls, cdr_callers=callers)


def _rows(spark, tables, name):
    return [r.asDict() for r in read_table(spark, tables, name).collect()]


def _monitored(spark, tables):
    number = {r["cdr_id"]: r["caller_number"] for r in _rows(spark, tables, "cdr_callers")}
    out = []
    for r in _rows(spark, tables, "raw_cdrs"):
        if r["to_id"] in ("15555550100", "5555550100") and r["start_time"]:
            n = number.get(r["cdr_id"])
            r["caller"] = n if n and any(c in "0123456789" for c in n) else None
            r["abandoned"] = r["answer_time"] is None and r["duration"] == 0
            out.append(r)
    return out


def _by_caller(calls):
    by = defaultdict(list)
    for r in calls:
        by[r["caller"]].append(r)
    by.pop(None, None)
    return by


def test_repeat_calls(spark, made_up):
    calls = _monitored(spark, made_up)
    by = _by_caller(calls)
    want = []
    for day in {r["start_time"].date() for r in calls if r["abandoned"]}:
        lost = [r for r in calls if r["abandoned"] and r["start_time"].date() == day]
        repeats = defaultdict(list)
        for r in lost:
            repeats[r["caller"]] += [x for x in by.get(r["caller"], ())
                                     if r["start_time"] < x["start_time"] <= r["start_time"] + DAY]
        want.append((day, len(lost), sum(r["caller"] is None for r in lost), len(set(repeats) - {None}),
                     sum(bool(x) for x in repeats.values()),
                     sum(any(c["answer_time"] for c in x) for x in repeats.values())))
    got = jobs.caller_repeat_calls(spark, made_up).collect()
    assert sorted(map(tuple, got)) == sorted(want) and any(w[5] for w in want)


def test_callback_list(spark, made_up):
    want = []
    for caller, rows in _by_caller(_monitored(spark, made_up)).items():
        answers = [r["start_time"] for r in rows if r["answer_time"]]
        still = [r for r in rows if r["abandoned"] and not any(a > r["start_time"] for a in answers)]
        if still:
            last = max(r["start_time"] for r in still)
            name = min((r for r in still if r["start_time"] == last), key=lambda r: r["cdr_id"])["caller_name"]
            want.append((caller, len(still), min(r["start_time"] for r in still), last, name))
    assert normalise(map(tuple, jobs.callback_list(spark, made_up).collect())) == normalise(want)


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def test_peak_concurrent_calls(spark, made_up):
    spans, starts = [], Counter()
    for r in _rows(spark, made_up, "raw_cdrs"):
        if r["start_time"]:
            end = r["end_time"] or (r["answer_time"] or r["start_time"]) + dt.timedelta(seconds=r["duration"] or 0)
            spans.append((r["start_time"], end))
            starts[_hour(r["start_time"])] += 1
    want = []
    for hour, n in starts.items():
        moments = sorted({hour, *(s for s, _ in spans if _hour(s) == hour)})
        level = {m: sum(s <= m < e for s, e in spans) for m in moments}
        peak = max(level.values())
        want.append((hour.date(), hour.hour, n, peak, min(m for m in moments if level[m] == peak)))
    assert sorted(map(tuple, jobs.peak_concurrent_calls(spark, made_up).collect())) == sorted(want)


def test_agents_needed_by_the_definition():
    for load in (0.01, 0.7, 3.0, 12.4, 60.0):
        for talk in (15.0, 240.0):
            n = math.floor(load) + 1
            while True:
                top = load**n / math.factorial(n) * n / (n - load)
                waits = top / (sum(load**k / math.factorial(k) for k in range(n)) + top)
                if 1 - waits * math.exp(-(n - load) * 20 / talk) >= 0.8:
                    break
                n += 1
            assert agents_needed(load, talk, 0.8, 20) == n
    assert 5000 < agents_needed(5000.0, 300.0, 0.8, 20) < 5200


def test_staffing_by_hour(spark, made_up):
    calls = _monitored(spark, made_up)
    groups, dates = defaultdict(list), defaultdict(set)
    for r in calls:
        weekday = r["start_time"].isoweekday() % 7
        groups[weekday, r["start_time"].hour].append(r)
        dates[weekday].add(r["start_time"].date())
    got = {(r.day_of_week, r.call_hour): r for r in jobs.staffing_by_hour(spark, made_up).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        talk = [r["duration"] for r in rows if r["answer_time"] and r["duration"] is not None]
        r, per_day = got[key], len(rows) / len(dates[key[0]])
        assert r.calls_per_day == per_day
        if talk and sum(talk) > 0:
            mean = sum(talk) / len(talk)
            assert math.isclose(r.talk_seconds, mean) and math.isclose(r.load, per_day * mean / 3600)
            assert r.agents == agents_needed(r.load, r.talk_seconds, 0.8, 20)
        else:
            assert r.load is None and r.agents is None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_drift_causes(spark, request, which):
    tables = request.getfixturevalue(which)
    labels = ("english", "french", "ai")
    splits, stats = _rows(spark, tables, "raw_queue_splits"), _rows(spark, tables, "raw_queue_stats")
    queues = {r["queue_id"] for r in _rows(spark, tables, "queue_config") if r["queue_label"] in labels}
    calls = Counter((r["start_time"].date(), r["start_time"].hour) for r in _rows(spark, tables, "raw_cdrs")
                    if r["start_time"] and r["to_id"] in ("15555550100", "5555550100"))
    board = {r.call_date: r for r in jobs.kpi_daily(spark, tables).collect()}
    after = {r.call_date: r.after_hours_calls for r in jobs.after_hours_drift(spark, tables).collect()}
    want = []
    for day, status in [(r.call_date, r.drift_status) for r in jobs.drift_status(spark, tables).collect()]:
        if day is None or status == "clean":
            continue
        own = [r for r in splits if r["interval_ts"].date() == day]
        there = {r["queue_id"] for r in own if r["period_type"] == "day" and r["volume"] is not None}
        offered = sum(r["calls_offered"] or 0 for r in stats
                      if r["date_start"] == r["date_end"] == day and r["queue_label"] in labels)
        hourly = [r for r in own if r["period_type"] == "hour" and r["queue_label"] in labels
                  and 8 <= r["interval_ts"].hour <= 16]
        gaps = {h: calls[day, h] - sum(r["volume"] or 0 for r in hourly if r["interval_ts"].hour == h)
                for h in range(8, 17)}
        worst = max(gaps, key=lambda h: (abs(gaps[h]), -h))
        found = (worst, gaps[worst]) if hourly and gaps[worst] else (None, None)
        b = board[day]
        want.append((day, status, b.kpi1_total_incoming - b.queue_offered_total, after[day],
                     len(queues - there), offered, *found))
    got = jobs.drift_causes(spark, tables)
    assert normalise(map(tuple, got.collect())) == normalise(want) and want


def test_compacted_tables_hold_the_same_rows(spark, made_up, sf001, scratch):
    for source in (sf001, made_up):
        warehouse = f"{scratch}/{len(source)}"
        first = normalise(map(tuple, jobs.tables_compact(spark, source, warehouse).collect()))
        assert normalise(map(tuple, jobs.tables_compact(spark, source, warehouse).collect())) == first
        for name in PARTITION_DATES:
            old, new = (read_table(spark, root, name) for root in (source, warehouse))
            assert normalise(map(tuple, new.collect())) == normalise(map(tuple, old.collect()))
            assert sum(r[2] for r in first if r[0] == name) == old.count()


@pytest.mark.parametrize("seed", range(100, 108))
def test_refused_dates_in_order(spark, seed):
    stored, batches = _scenario(seed)
    now, want = stored, []
    for day in sorted(batches):
        batch = batches[day]
        off = {(b["cdr_id"], B._sd(b["start_time"])) for b in batch if B._sd(b["start_time"]) != day}
        ids = B.Counter_ids([r for r in now if B._sd(r["start_time"]) != day
                             and (r["cdr_id"], B._sd(r["start_time"])) not in off] + batch)
        want += [(day, i, n, "null_id" if i is None else "duplicate") for i, n in ids.items() if i is None or n > 1]
        now, _ = B.apply_cdr_day(now, batch, day)
    rows = [(d, 1, 1, i, *(r[c] for c in BATCH_COLS[4:])) for d, b in batches.items() for i, r in enumerate(b)]
    table = M.RAW_CDRS
    first = "target_date date, fetch_id bigint, page_no int, pos int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in table.fields)
    batch = M.with_start_date(spark.createDataFrame(rows, first))
    old = spark.createDataFrame([tuple(r[f.name] for f in table.fields) for r in stored], table)
    assert normalise(map(tuple, M.batch_key_check(old, batch).collect())) == normalise(want)
