"""A small board worked out by hand: calls, splits and statistics over a
few days, with the expected board, weekday profile, hourly profile and day
verdicts. Every row is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from callboard import jobs
from tests.tables import write_tables

D = dt.date
T = dt.datetime

CALLS = [
    ("c1", "15555550100", T(2024, 1, 7, 9, 0), True, 120),
    ("c2", "5555550100", T(2024, 1, 7, 9, 30), True, 61),
    ("c3", "15555550100", T(2024, 1, 7, 10, 0), False, 0),
    ("c4", "15555550100", T(2024, 1, 7, 10, 10), False, 15),
    ("c5", "15555550199", T(2024, 1, 7, 10, 20), True, 600),
    ("c6", "15555550100", T(2024, 1, 8, 8, 0), True, None),
    ("c7", "15555550100", T(2024, 1, 8, 8, 30), True, 90),
    ("c8", "15555550100", T(2024, 1, 8, 19, 0), False, None),
    ("c9", "15555550100", T(2024, 1, 9, 11, 0), True, 0),
    ("c10", "15555550100", T(2024, 1, 10, 12, 0), False, 0),
]
SPLITS = [
    ("8020", "english", T(2024, 1, 7), 1, "day"),
    ("8021", "french", T(2024, 1, 7), 1, "day"),
    ("8030", "ai", T(2024, 1, 7), 1, "day"),
    ("8031", "ai", T(2024, 1, 7), 1, "day"),
    ("8020", "english", T(2024, 1, 7, 9), 9, "hour"),
    ("8020", "english", T(2024, 1, 8), 2, "day"),
    ("8099", "unknown", T(2024, 1, 8), 5, "day"),
    ("8020", "english", T(2024, 1, 9), 2, "day"),
    ("8020", "english", T(2024, 1, 15), 4, "day"),
]
STATS = [
    ("8020", "english", D(2024, 1, 7), D(2024, 1, 7), 1, 120),
    ("8030", "ai", D(2024, 1, 7), D(2024, 1, 7), 0, 30),
    ("8031", "ai", D(2024, 1, 7), D(2024, 1, 7), 2, 100),
    ("8020", "english", D(2024, 1, 7), D(2024, 1, 9), 50, 999),
    ("8099", "unknown", D(2024, 1, 8), D(2024, 1, 8), 3, 45),
]


@pytest.fixture(scope="module")
def golden():
    ing = T(2024, 2, 1)
    return write_tables(
        raw_cdrs=[
            dict(cdr_id=i, to_id=to, start_time=ts, answer_time=ts + dt.timedelta(seconds=5) if ans else None,
                 end_time=ts + dt.timedelta(minutes=1), duration=dur, caller_name="x",
                 user_extension="101", ingested_at=ing, ingestion_batch=f"daily-{ts.date()}")
            for i, to, ts, ans, dur in CALLS
        ],
        raw_queue_splits=[
            dict(queue_id=q, queue_label=lab, interval_ts=ts, volume=v, period_type=p, ingested_at=ing)
            for q, lab, ts, v, p in SPLITS
        ],
        raw_queue_stats=[
            dict(queue_id=q, queue_label=lab, date_start=a, date_end=b, calls_offered=10, calls_handled=9,
                 abandoned_calls=ab, abandoned_rate=0.1, average_talk_time=tt, average_handle_time=tt + 30,
                 ingested_at=ing)
            for q, lab, a, b, ab, tt in STATS
        ],
    )


def test_board(spark, golden):
    got = {r.call_date: tuple(r)[1:] for r in jobs.kpi_daily(spark, golden).collect()}
    assert got == {
        D(2024, 1, 7): (4, 1, 3, 1, 1, 2, 25.0, 25.0, 25.0, 50.0, 2.0, 0.0, 1.67, 4, 0.0),
        D(2024, 1, 8): (3, 0, 3, 2, 0, 0, 0.0, 66.67, 0.0, 0.0, 0.0, 0.0, 0.0, 2, 33.33),
        D(2024, 1, 9): (1, 0, 0, 2, 0, 0, 0.0, 200.0, 0.0, 0.0, 0.0, 0.0, 0.0, 2, 100.0),
        D(2024, 1, 10): (1, 1, 0, 0, 0, 0, 100.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 100.0),
    }


def test_weekday_profile(spark, golden):
    got = sorted(tuple(r) for r in jobs.kpi9_dow_avg(spark, golden).collect())
    assert got == [
        (D(2024, 1, 1), "Monday", 1, 5.5),
        (D(2024, 1, 1), "Sunday", 0, 4.0),
        (D(2024, 1, 1), "Tuesday", 2, 2.0),
    ]


def test_hourly_profile(spark, golden):
    got = sorted(tuple(r) for r in jobs.kpi10_hourly_duration(spark, golden).collect())
    assert got == [
        (D(2024, 1, 7), 9, 2, 1.51),
        (D(2024, 1, 8), 8, 2, 1.5),
        (D(2024, 1, 9), 11, 1, 0.0),
    ]


def test_verdicts(spark, golden):
    dates = [D(2024, 1, 7), D(2024, 1, 8), D(2024, 1, 9), D(2024, 1, 10), D(2024, 1, 15)]
    got = {r.call_date: tuple(r)[1:] for r in jobs.validate_days(spark, golden, dates=dates).collect()}
    assert got == {
        D(2024, 1, 7): (True, True, 0.0, "clean", None, None),
        D(2024, 1, 8): (True, True, 33.33, "review_required", None, None),
        D(2024, 1, 9): (True, False, 100.0, "failed", "queue_sum(2+0+0=2) > total_incoming(1)", None),
        D(2024, 1, 10): (True, True, 100.0, "review_required", None, None),
        D(2024, 1, 15): (False, False, None, "failed", None, "fail"),
    }


def test_default_dates_are_the_set_range(spark, golden):
    got = sorted(r.call_date for r in jobs.validate_days(spark, golden).collect())
    assert got == [D(2025, 1, 1) + dt.timedelta(days=i) for i in range(120)]
