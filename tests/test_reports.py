"""Approximate reports against exact answers, and the volume forecast
against a numpy fit of the same model and a held-out accuracy check."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from callboard import jobs
from callboard.operators import calls as C
from callboard.operators import forecast as FC
from callboard.sources.schemas import RAW_QUEUE_SPLITS
from callboard.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_distinct_callers_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    calls = C.logical_calls(read_table(spark, tables, "raw_cdrs"))
    exact = {
        r.call_date: (r.calls, r.e)
        for r in calls.groupBy("call_date")
        .agg(F.count(F.lit(1)).alias("calls"), F.countDistinct("caller_name").alias("e"))
        .collect()
    }
    got = {r.call_date: (r.calls, r.approx_callers) for r in jobs.approx_distinct_callers_daily(spark, tables).collect()}
    assert set(got) == set(exact)
    for d, (n, approx) in got.items():
        n_exact, e = exact[d]
        assert n == n_exact
        assert abs(approx - e) <= math.ceil(0.05 * e), (d, approx, e)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_quantiles_within_rank_tolerance(spark, request, which):
    tables = request.getfixturevalue(which)
    calls = C.logical_calls(read_table(spark, tables, "raw_cdrs"))
    per_day: dict = {}
    for r in calls.where("answer_time is not null and duration is not null").select("call_date", "duration").collect():
        per_day.setdefault(r.call_date, []).append(r.duration)
    got = {r.call_date: r for r in jobs.approx_duration_quantiles(spark, tables).collect()}
    assert set(got) == set(per_day)
    for d, vals in per_day.items():
        vals = sorted(vals)
        n = len(vals)
        row = got[d]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (d, q, v)
            assert min(abs(r / n - q) for r in ranks) <= 0.01 + 1 / n, (d, q, v)


def _splits(spark, rows):
    return spark.createDataFrame(rows, RAW_QUEUE_SPLITS)


def _synthetic(days=140, start=dt.date(2025, 1, 1), seed=7):
    """Made-up daily volumes with a trend, a weekday pattern and noise."""
    rng = np.random.default_rng(seed)
    weekday = [20, 60, 55, 50, 52, 58, 15]
    out = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        for label, scale in (("english", 1.0), ("french", 0.4)):
            base = scale * (weekday[(d.isoweekday()) % 7] + 0.1 * i)
            v = max(0, int(round(base + rng.normal(0, 3))))
            ts = dt.datetime.combine(d, dt.time())
            out.append(("q-" + label, label, ts, v, "day", ts))
            out.append(("q-" + label, label, ts.replace(hour=9), 999, "hour", ts))
    return out


def test_forecast_matches_numpy_fit(spark):
    rows = _synthetic()
    got = {(r.queue_label, r.forecast_date): r.forecast_volume for r in FC.volume_forecast(_splits(spark, rows), 14).collect()}
    for label in ("english", "french"):
        hist = [(r[2].date(), r[3]) for r in rows if r[1] == label and r[4] == "day"]
        t = np.array([(d - dt.date(2000, 1, 1)).days for d, _ in hist], dtype=float)
        y = np.array([v for _, v in hist], dtype=float)
        b, a = np.polyfit(t, y, 1)
        resid = y - (a + b * t)
        wd = np.array([(d.isoweekday()) % 7 for d, _ in hist])
        season = {k: resid[wd == k].mean() for k in range(7)}
        last = max(d for d, _ in hist)
        for k in range(1, 15):
            d = last + dt.timedelta(days=k)
            tt = (d - dt.date(2000, 1, 1)).days
            exp = max(0.0, a + b * tt + season[d.isoweekday() % 7])
            assert abs(got[(label, d)] - round(exp, 1)) <= 0.051, (label, d)


def test_forecast_beats_flat_mean_on_held_out_weeks(spark):
    rows = _synthetic(days=168)
    cut = dt.date(2025, 1, 1) + dt.timedelta(days=140)
    train = [r for r in rows if r[2].date() < cut]
    test = {(r[1], r[2].date()): r[3] for r in rows if r[2].date() >= cut and r[4] == "day"}
    fc = {(r.queue_label, r.forecast_date): r.forecast_volume for r in FC.volume_forecast(_splits(spark, train), 28).collect()}
    err = np.mean([abs(fc[k] - v) for k, v in test.items()])
    means = {lab: np.mean([r[3] for r in train if r[1] == lab and r[4] == "day"]) for lab in ("english", "french")}
    flat = np.mean([abs(means[k[0]] - v) for k, v in test.items()])
    assert err < 0.5 * flat, (err, flat)


def test_forecast_ignores_hour_rows_and_runs_on_tables(spark, sf01):
    df = jobs.volume_forecast(spark, sf01)
    rows = df.collect()
    labels = {r.queue_label for r in read_table(spark, sf01, "raw_queue_splits").select("queue_label").distinct().collect()}
    assert {r.queue_label for r in rows} == {x for x in labels if x is not None}
    assert all(r.lower_volume <= r.forecast_volume <= r.upper_volume for r in rows)
