"""Changes that are cut off, and loads that are taken back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from callboard import jobs
from callboard.plans.undo import take_back
from callboard.sources import changes as CH
from callboard.sources.tables import Warehouse, read_table
from tests.tables import write_tables

NOW = dt.datetime(2025, 5, 3, 6, 0, 0)
DAYS = [dt.date(2025, 4, 10), dt.date(2025, 4, 11)]
LOADED = ("raw_cdrs", "raw_queue_stats", "raw_queue_splits", "validation_days", "trust_state")


def _rows(df, drop=()):
    return sorted(str(tuple(r)) for r in df.drop(*drop).collect())


class Stopped(Exception):
    """The job was cut off."""


def test_a_change_cut_off_anywhere_is_made_whole_or_not_at_all(spark, sf001, scratch, monkeypatch):
    wh = Warehouse(spark, scratch, sf001)
    wh.adopt("raw_queue_splits", "trust_state")
    move, seen = CH.Folders.move, set()
    for cut_off_at in range(40):
        left = [cut_off_at]

        def stop(self, source, target):
            if not left[0]:
                raise Stopped
            left[0] -= 1
            move(self, source, target)

        old = _rows(wh.read("raw_queue_splits")), _rows(wh.read("trust_state"))
        monkeypatch.setattr(CH.Folders, "move", stop)
        try:
            with wh.changing():
                some = wh.read_days("raw_queue_splits", DAYS).withColumn("volume", F.lit(cut_off_at))
                wh.write_days("raw_queue_splits", some.where("interval_ts < '2025-04-11'"), DAYS)
                wh.write("trust_state", wh.read("trust_state").withColumn("state", F.lit(f"s{cut_off_at}")))
                new = _rows(wh.read("raw_queue_splits")), _rows(wh.read("trust_state"))
            done = True
        except Stopped:
            done = False
        monkeypatch.setattr(CH.Folders, "move", move)
        got = tuple(_rows(read_table(spark, scratch, name)) for name in ("raw_queue_splits", "trust_state"))
        assert got in (old, new) and (got == new or not done)
        seen.add(("new" if got == new else "old", done))
        if done:
            break
    assert seen == {("old", False), ("new", False), ("new", True)}


def test_a_failing_write_changes_nothing(spark, sf001, scratch):
    wh = Warehouse(spark, scratch, sf001)
    wh.adopt("validation_days", "raw_queue_stats")
    old = {n: _rows(wh.read(n)) for n in ("validation_days", "raw_queue_stats")}
    days = wh.read("validation_days")
    with pytest.raises(PySparkException), wh.changing():
        wh.write("raw_queue_stats", wh.read("raw_queue_stats").limit(1))
        wh.write("validation_days", days.withColumn("evidence", F.raise_error(F.lit("no more room"))))
    assert {n: _rows(wh.read(n)) for n in old} == old and not wh.folders.names("_staging")
    with pytest.raises(ValueError, match="other days"):
        wh.write_days("raw_queue_stats", wh.read("raw_queue_stats"), DAYS)


def test_rows_without_a_date_stay_when_days_change(spark, scratch):
    at = dt.datetime(2025, 4, 10, 12)
    tables = write_tables(raw_cdrs=[dict(cdr_id=str(i), start_time=t, ingested_at=NOW) for i, t in enumerate([None, at, at, at + dt.timedelta(1)])])
    wh = Warehouse(spark, scratch, tables)
    wh.adopt("raw_cdrs")
    ids = lambda: sorted(r.cdr_id for r in wh.read("raw_cdrs").collect())
    with wh.changing():
        wh.write_days("raw_cdrs", wh.read_days("raw_cdrs", DAYS[:1]).where("cdr_id = '1'"), DAYS[:1])
        assert ids() == ["0", "1", "3"]
    assert ids() == ["0", "1", "3"]
    wh.write_days("raw_cdrs", wh.read("raw_cdrs").limit(0), [None, *DAYS])
    assert ids() == []
    wh.adopt("raw_cdrs")
    wh.write_days("raw_cdrs", read_table(spark, tables, "raw_cdrs"), [None, *DAYS])
    assert ids() == ["0", "1", "2", "3"] and wh.is_by_day("raw_cdrs")


def test_loads_are_taken_back(spark, sf001, scratch):
    undo_from, dates = dt.date(2025, 4, 20), [dt.date(2025, 4, d) for d in (12, 17, 20, 24, 25)]
    early, whole, undone = (Warehouse(spark, f"{scratch}/{n}", sf001) for n in ("early", "whole", "undone"))
    jobs.backfill_load(spark, sf001, dates[:2], now=NOW, warehouse=early.root)
    jobs.backfill_load(spark, sf001, dates, now=NOW, warehouse=whole.root)
    jobs.load_rollback(spark, sf001, dates, undo_from, now=NOW, warehouse=undone.root)
    want = {n: _rows(early.read(n)) for n in LOADED}
    assert {n: _rows(undone.read(n)) for n in LOADED} == want
    assert not take_back(undone, undo_from) and not take_back(whole, dt.date(2025, 4, 26))
    undone.write("validation_days", undone.read("validation_days").withColumn("tech_approver", F.lit("A. Tester")))  # made up
    jobs.backfill_load(spark, sf001, dates[2:], now=NOW, warehouse=undone.root)
    for name in ("raw_cdrs", "raw_queue_stats", "raw_queue_splits"):
        assert _rows(undone.read(name)) == _rows(whole.read(name))
    assert _rows(undone.read("validation_days"), ["tech_approver"]) == _rows(whole.read("validation_days"), ["tech_approver"])
    assert take_back(undone, dates[0])
    given = Warehouse(spark, f"{scratch}/given", sf001)
    for name in LOADED:
        assert _rows(undone.read(name), ["tech_approver"]) == _rows(given.read(name), ["tech_approver"])
    assert undone.read("validation_days").where("tech_approver = 'A. Tester'").count()
