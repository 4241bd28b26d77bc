"""Loads: the set-based day reloads against a plain-Python run of the
rules one date at a time, backfill against day-by-day loads, and reloads
against a single load."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callboard import jobs
from callboard.sources.tables import read_table
from tests import brute as B

NOW = dt.datetime(2025, 5, 3, 6, 0, 0)
CDR_COLS = [
    "cdr_id", "to_id", "start_time", "answer_time", "end_time", "duration",
    "caller_name", "user_extension", "ingestion_batch",
]


def _rows(df, cols, drop=()):
    keep = [c for c in cols if c not in drop]
    return sorted(
        (tuple(r[c] for c in keep) for r in df.select(*keep).collect()),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_backfill_calls_match_python_sequence(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = B.landing_rows(tables)
    stored = pq.read_table(f"{tables}/raw_cdrs.parquet").to_pylist()
    days = sorted({r["target_date"] for r in rows if r["target_date"] is not None})
    rejected = []
    for d in days:
        batch = B.cdr_batch(rows, d)
        stored, applied = B.apply_cdr_day(stored, batch, d)
        if batch and not applied:
            rejected.append(d)
    wh = tempfile.mkdtemp(prefix="callboard-wh-")
    jobs.backfill_load(spark, tables, now=NOW, warehouse=wh).collect()
    got = _rows(read_table(spark, wh, "raw_cdrs"), CDR_COLS)
    exp = sorted(
        (tuple(r[c] for c in CDR_COLS) for r in stored),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )
    assert got == exp
    report = spark.read.parquet(f"{wh}/_reports/rejected_cdr_dates").collect()
    assert sorted(r.target_date for r in report) == rejected
    assert rejected, "the tables hold a day whose batch repeats a record"


def _table_rows(spark, wh, name, drop=("ingested_at", "updated_at")):
    df = read_table(spark, wh, name)
    return _rows(df, df.columns, drop)


def test_backfill_equals_one_date_at_a_time(spark, sf01):
    days = [dt.date(2025, 4, d) for d in range(10, 17)]
    seq = tempfile.mkdtemp(prefix="callboard-seq-")
    seq_verdicts = []
    for d in days:
        seq_verdicts += jobs.daily_load(spark, sf01, dates=[d], now=NOW, warehouse=seq).collect()
    one = tempfile.mkdtemp(prefix="callboard-one-")
    verdicts = jobs.backfill_load(spark, sf01, dates=days, now=NOW, warehouse=one).collect()
    assert sorted(verdicts) == sorted(seq_verdicts)
    for name in ("raw_cdrs", "raw_queue_stats", "raw_queue_splits", "validation_days", "trust_state"):
        assert _table_rows(spark, one, name, drop=()) == _table_rows(spark, seq, name, drop=()), name


def test_second_load_changes_nothing(spark, sf01):
    wh = tempfile.mkdtemp(prefix="callboard-twice-")
    first = jobs.daily_load(spark, sf01, now=NOW, warehouse=wh).collect()
    snap = {n: _table_rows(spark, wh, n) for n in ("raw_cdrs", "raw_queue_stats", "raw_queue_splits",
                                                    "validation_days", "trust_state")}
    second = jobs.daily_load(spark, sf01, now=NOW + dt.timedelta(days=1), warehouse=wh).collect()
    assert sorted(first) == sorted(second)
    for n, rows in snap.items():
        assert _table_rows(spark, wh, n) == rows, n


def test_reload_rewrites_only_changed_days(spark, sf01):
    wh = tempfile.mkdtemp(prefix="callboard-part-")
    jobs.daily_load(spark, sf01, now=NOW, warehouse=wh).collect()
    day = F.to_date("start_time") == "2025-02-03"
    before = sorted(read_table(spark, wh, "raw_cdrs").where(day).collect())
    assert before
    files = {p: os.path.getmtime(p) for p in glob.glob(f"{wh}/raw_cdrs.parquet/call_date=2025-02-03/*")}
    jobs.cdr_replace_day(spark, sf01, dates=[dt.date(2025, 4, 12)], now=NOW, warehouse=wh).collect()
    day_files = glob.glob(f"{wh}/raw_cdrs.parquet/call_date=2025-02-03/*.parquet")
    assert day_files
    after = sorted(read_table(spark, wh, "raw_cdrs").where(day).collect())
    assert before == after
    assert {p: os.path.getmtime(p) for p in glob.glob(f"{wh}/raw_cdrs.parquet/call_date=2025-02-03/*")} == files
