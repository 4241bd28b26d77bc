"""Service level, workload, counting models, refetch plan, payload fields and week approval against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from callboard import jobs
from callboard.settings import DEFAULT_NUMBERS
from callboard.sources.tables import read_table
from tests.compare import normalise
from tests.tables import write_tables

NOW = dt.datetime(2025, 5, 3, 6, 0, 0)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def overlapping(spark):
    """Made-up calls that overlap, pass midnight, end before they begin or lack times."""
    at = lambda text: dt.datetime.fromisoformat(f"2025-03-{text}") if text else None
    rows = [
        ("01 23:00:00", "01 23:00:10.5", "03 01:00:00", 9, "10"), ("02 10:00:00", "02 10:00:20", "02 10:10:00", 5, "10"),
        ("02 10:05:00", "02 10:05:21", "02 10:20:00", None, "10"), ("02 11:00:00", "02 10:59:00", None, 60, "10"),
        ("02 12:00:00", "02 12:00:05", "02 11:00:00", 3, "11"), ("02 13:00:00", None, "02 13:01:00", 0, None),
        ("02 13:03:00", None, None, 0, ""), ("02 13:08:30", "02 13:09:00", "03 00:00:00", 1, ""), (None, "04 10:00:00", "04 10:01:00", 7, "12"),
    ]
    calls = [dict(cdr_id=f"c{i}", to_id=DEFAULT_NUMBERS[0] if i != 1 else "9", start_time=at(s), answer_time=at(a), end_time=at(e), duration=d,
                  user_extension=x, ingested_at=NOW) for i, (s, a, e, d, x) in enumerate(rows)]
    return write_tables(raw_cdrs=calls, cdr_callers=[dict(cdr_id=f"c{i}", caller_number=n) for i, n in enumerate(["5", "5", "6", "x", "6", "5", "5", "5"])])


@pytest.fixture(params=["overlapping", "sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _calls(spark, tables):
    return [r.asDict() for r in read_table(spark, tables, "raw_cdrs").collect()]


def _monitored(calls):
    return [c for c in calls if c["to_id"] in DEFAULT_NUMBERS and c["start_time"]]


def test_service_level(spark, tables):
    want, days = [], defaultdict(list)
    for c in _monitored(_calls(spark, tables)):
        days[c["start_time"].date()].append(c)
    seconds = lambda c, end: max((c[end] - c["start_time"]).total_seconds(), 0)
    for day, calls in days.items():
        waits = sorted(seconds(c, "answer_time") for c in calls if c["answer_time"])
        given_up = [seconds(c, "end_time") for c in calls if not c["answer_time"] and c["duration"] == 0 and c["end_time"]]
        hours = defaultdict(list)
        for c in calls:
            hours[c["start_time"].hour].append(bool(c["answer_time"]) and seconds(c, "answer_time") <= 20)
        in_time = sum(w <= 20 for w in waits)
        at = lambda share: waits[-(-len(waits) * share // 10) - 1] if waits else None
        want.append((day, len(calls), len(waits), in_time, in_time * 100 / len(calls), at(5), at(9),
                     sum(given_up) / len(given_up) if given_up else None, sum(sum(h) / len(h) < .8 for h in hours.values())))
    assert normalise(map(tuple, jobs.service_level_daily(spark, tables).collect())) == normalise(want) and want


def test_workload(spark, tables):
    taken, busy = defaultdict(list), defaultdict(list)
    for c in _calls(spark, tables):
        if c["answer_time"] and c["user_extension"]:
            taken[c["answer_time"].date(), c["user_extension"]].append(c)
            start, end = c["answer_time"], c["end_time"] or c["answer_time"] + dt.timedelta(seconds=c["duration"] or 0)
            while start < end:
                stop = min(end, dt.datetime.combine(start.date() + DAY, dt.time()))
                busy[start.date(), c["user_extension"]].append((start, stop))
                start = stop
    want = []
    for (day, extension), calls in taken.items():
        total, last = 0.0, dt.datetime.min
        for start, stop in sorted(busy[day, extension]):
            total += max((stop - max(start, last)).total_seconds(), 0)
            last = max(last, stop)
        answers = [c["answer_time"] for c in calls]
        want.append((day, extension, len(calls), sum(c["to_id"] in DEFAULT_NUMBERS for c in calls), sum(c["duration"] or 0 for c in calls),
                     total, min(answers), max(answers)))
    assert normalise(map(tuple, jobs.agent_workload(spark, tables).collect())) == normalise(want) and want


def test_counting_models(spark, tables):
    numbers = {r.cdr_id: r.caller_number for r in read_table(spark, tables, "cdr_callers").collect()}
    offered = {r.call_date: r.kpi3_english + r.kpi4_french + r.kpi5_ai for r in jobs.queue_pivot(spark, tables).collect()}
    last, count = {}, defaultdict(lambda: [0, 0, set(), 0])
    for c in sorted(_monitored(_calls(spark, tables)), key=lambda c: c["start_time"]):
        caller, day = numbers.get(c["cdr_id"]) or "", count[c["start_time"].date()]
        day[0] += 1
        if not any("0" <= x <= "9" for x in caller):
            day[1] += 1
            day[3] += 1
            continue
        day[1] += caller not in last or c["start_time"] - last[caller] > dt.timedelta(minutes=5)
        day[2].add(caller)
        last[caller] = c["start_time"]
    want = []
    for day, (calls, contacts, callers, unknown) in count.items():
        n, q = {"calls": calls, "contacts": contacts, "callers": len(callers) + unknown}, offered.get(day, 0)
        want.append((day, *n.values(), q, *[abs(x - q) * 100 / x if x else None for x in n.values()], min(n, key=lambda m: abs(n[m] - q))))
    assert normalise(map(tuple, jobs.counting_models(spark, tables).collect())) == normalise(want) and want


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_refetch_plan(spark, request, source):
    tables = request.getfixturevalue(source)
    rows = {n: [r.asDict() for r in read_table(spark, tables, n).collect()] for n in ("raw_queue_splits", "raw_queue_stats", "queue_config", "api_landing")}
    calls = _calls(spark, tables)
    started = {c["start_time"].date() for c in calls if c["start_time"]}
    monitored = Counter(c["start_time"].date() for c in _monitored(calls))
    offered, volumes, reports = Counter(), defaultdict(list), defaultdict(list)
    for r in rows["raw_queue_splits"]:
        if r["period_type"] == "day":
            volumes[r["interval_ts"].date(), r["queue_id"]].append(r["volume"])
            if r["queue_label"] in ("english", "french", "ai"):
                offered[r["interval_ts"].date()] += r["volume"] or 0
    for r in rows["raw_queue_stats"]:
        if r["date_start"] == r["date_end"]:
            reports[r["date_start"], r["queue_id"]].append(r["calls_offered"])
    landed = {(r.target_date, r.endpoint, r.queue_id): r.chosen_fetch_id for r in jobs.landing_fetch_audit(spark, tables).collect()}
    days = started | {r["target_date"] for r in rows["api_landing"] if r["target_date"]}
    day, want = min(days), []
    while day <= max(days):
        if reason := "missing" if day not in started else "short" if offered[day] > monitored[day] else None:
            want.append((day, "cdrs", None, reason, landed.get((day, "cdrs", None))))
        for queue in [q["queue_id"] for q in rows["queue_config"] if q["queue_label"] in ("english", "french", "ai")]:
            volume, report = volumes.get((day, queue)), reports.get((day, queue))
            total = sum(v or 0 for v in volume or ())
            stats = "missing" if report is None else "empty" if not max(r or 0 for r in report) and total > 0 else None
            split = "missing" if volume is None else "empty" if all(v is None for v in volume) else None
            want += [(day, e, queue, r, landed.get((day, e, queue))) for e, r in (("stats", stats), ("splits", split)) if r]
        day += DAY
    assert normalise(map(tuple, jobs.refetch_plan(spark, tables).collect())) == normalise(want) and want


def test_payload_fields(spark):
    land = lambda endpoint, fetch, body, day, status=200, page=1: dict(
        endpoint=endpoint, target_date=day, fetch_id=fetch, page_no=page, status=status, body=json.dumps(body), fetched_at=NOW)
    first, second = dt.date(2025, 4, 10), dt.date(2025, 4, 11)
    calls = {"data": [{"id": "a", "to": {"id": 1, "x/y~": {"z": None}}, "tags": [{"no": 1}]}, {"id": 2.5, "to": {}}, 7], "more": False}
    rows = [land("cdrs", 1, calls, first), land("cdrs", 1, calls, first), land("cdrs", 2, {"data": [{"id": "b"}]}, second),
            land("cdrs", 3, {"data": [{"bad": 1}]}, second, status=500), land("queues", 4, [{"name": True}], None),
            land("stats", 5, {"data": {"calls_offered": 3}}, second), land("splits", 6, [], second)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.payload_fields(spark, write_tables(api_landing=rows)).collect()}
    third = 100 / 3
    assert normalise((*k, *v) for k, v in got.items()) == normalise([
        ("cdrs", "/id", "string", 2, 2 * third, first, second), ("cdrs", "/id", "number", 1, third, first, first),
        ("cdrs", "/to", "object", 2, 2 * third, first, first), ("cdrs", "/to/id", "number", 1, third, first, first),
        ("cdrs", "/to/x~1y~0", "object", 1, third, first, first), ("cdrs", "/to/x~1y~0/z", "null", 1, third, first, first),
        ("cdrs", "/tags", "array", 1, third, first, first), ("queues", "/name", "boolean", 1, 100.0, None, None),
        ("stats", "/calls_offered", "number", 1, 100.0, second, second)])


def test_weeks_lift_the_trust_block(spark, scratch):
    monday, signed = dt.date(2024, 12, 30), dt.datetime(2025, 1, 20, 9)
    day = lambda n, **k: dict(call_date=monday + n * DAY, invariant_pass=True, drift_status="clean") | k
    days = [day(n) for n in range(7)] + [day(n) for n in range(7, 13)] + [day(13, drift_status="failed", tech_signoff_at=signed, ops_signoff_at=signed - DAY)]
    late = [day(14, drift_status="failed", tech_signoff_at=signed)]
    trust = dict(id=1, state="blocked", approved_week="2025-W01", updated_at=signed)
    for i, (more, row, releases) in enumerate([
        ([], trust, "2025-W02"), (late, trust, "2025-W02"), ([late[0] | {"invariant_pass": False}], trust, None),
        ([], trust | {"approved_week": "2025-W03"}, None), ([], trust | {"approved_week": None}, "2025-W02"), ([], trust | {"id": 2}, None)]):
        tables = write_tables(validation_days=days + more, trust_state=[row])
        weeks = {r.week: r for r in jobs.week_approval(spark, tables, now=NOW, warehouse=f"{scratch}/{i}").collect()}
        assert [w for w, r in weeks.items() if r.releases] == ([releases] if releases else [])
        assert tuple(weeks["2025-W01"])[1:5] == (monday, 7, 7, True) and len(weeks) == 2 + bool(more)
        if releases:
            got = read_table(spark, f"{scratch}/{i}", "trust_state").first()
            assert (got.state, got.approved_week, got.last_signoff, got.updated_at) == ("trusted", "2025-W02", signed, NOW)
