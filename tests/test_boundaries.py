"""Threshold, rounding and table-change cases on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from callboard import jobs
from callboard.functions import pct
from callboard.operators import merge as M
from callboard.operators import validation as V
from callboard.sources.schemas import TRUST_STATE, VALIDATION_DAYS
from callboard.sources.tables import read_table
from tests.tables import write_tables

D = dt.date
T = dt.datetime
NOW = T(2025, 5, 3, 6, 0)


def _board(spark, n, offered, dropped=0, english=None):
    en = offered if english is None else english
    row = (D(2025, 1, 6), n, dropped, en, 0, 0, offered)
    df = spark.createDataFrame(
        [row],
        "call_date date, kpi1_total_incoming bigint, kpi2_dropped_cdr bigint, kpi3_english bigint, "
        "kpi4_french bigint, kpi5_ai bigint, queue_offered_total bigint",
    )
    n_, o = F.col("kpi1_total_incoming"), F.col("queue_offered_total")
    return df.withColumn("reconciliation_drift_pct", pct(F.abs(n_ - o), n_))


@pytest.mark.parametrize(
    "n,offered,drift,status",
    [(100, 98, 2.0, "clean"), (4991, 4891, 2.0, "clean"), (100, 97, 3.0, "review_required"),
     (1000, 1001, 0.1, "failed")],
)
def test_drift_threshold(spark, n, offered, drift, status):
    r = V.drift_status(_board(spark, n, offered)).first()
    assert (r.drift_pct, r.drift_status) == (drift, status)


def test_both_invariants_name_their_evidence(spark):
    r = V.invariant_check(_board(spark, 1, 2, dropped=2, english=2)).first()
    assert r.invariant_pass is False
    assert r.evidence == "queue_sum(2+0+0=2) > total_incoming(1); dropped(2) > total_incoming(1)"


def test_rounding_rounds_the_scaled_value(spark):
    got = spark.range(1).select(pct(F.lit(201), F.lit(20000)).alias("p"), pct(F.lit(1), F.lit(0)).alias("z")).first()
    assert got.p == 1.0 and got.z is None


# --- Loads on made-up landing rows ---------------------------------------------------

ING = T(2025, 1, 1)


def _cdr(i, start, to="15555550100", dur=30):
    return {"id": i, "to": {"id": to}, "start_time": start, "answer_time": start, "end_time": start,
            "duration": dur, "caller_name": "made up", "user": "101"}


def _page(fid, day, records, page=1, more=False, status=200, key="result"):
    body = json.dumps({key: records, "more": more})
    return dict(endpoint="cdrs", target_date=day, queue_id=None, fetch_id=fid, page_no=page,
                status=status, body=body, fetched_at=T(2025, 1, 3))


def _stored_cdr(i, start):
    return dict(cdr_id=i, to_id="15555550100", start_time=start, answer_time=start, end_time=start,
                duration=30, caller_name="made up", user_extension="101", ingested_at=ING,
                ingestion_batch=f"daily-{start.date()}")


QUEUES = [dict(queue_id="8020", queue_label="english", description="English", discovered_at=ING)]


def _ids(df):
    return sorted(r.cdr_id for r in df.collect())


def test_second_load_of_a_day_replaces_the_first(spark):
    d = D(2025, 1, 2)
    tables = write_tables(
        raw_cdrs=[_stored_cdr("old", T(2025, 1, 2, 9)), _stored_cdr("keep", T(2025, 1, 1, 9))],
        queue_config=QUEUES,
        api_landing=[
            _page(1, d, [_cdr("a", "2025-01-02T09:00:00"), _cdr("b", "2025-01-02T10:00:00")]),
            _page(2, d, [_cdr("a", "2025-01-02T09:00:00")]),
        ],
    )
    got = jobs.cdr_replace_day(spark, tables, now=NOW)
    assert _ids(got) == ["a", "keep"]


def test_reload_with_no_records_keeps_the_day(spark):
    d = D(2025, 1, 2)
    tables = write_tables(
        raw_cdrs=[_stored_cdr("old", T(2025, 1, 2, 9))],
        queue_config=QUEUES,
        api_landing=[_page(1, d, [])],
    )
    assert _ids(jobs.cdr_replace_day(spark, tables, now=NOW)) == ["old"]


def test_incomplete_fetch_and_repeated_id_change_nothing(spark):
    d1, d2 = D(2025, 1, 2), D(2025, 1, 3)
    tables = write_tables(
        raw_cdrs=[_stored_cdr("s1", T(2025, 1, 2, 9)), _stored_cdr("s2", T(2025, 1, 3, 9))],
        queue_config=QUEUES,
        api_landing=[
            _page(1, d1, [_cdr("x", "2025-01-02T09:00:00")], more=True),
            _page(2, d2, [_cdr("y", "2025-01-03T09:00:00"), _cdr("y", "2025-01-03T09:00:00")]),
        ],
    )
    wh = tempfile.mkdtemp(prefix="callboard-wh-")
    assert _ids(jobs.cdr_replace_day(spark, tables, now=NOW, warehouse=wh)) == ["s1", "s2"]
    report = spark.read.parquet(f"{wh}/_reports/rejected_cdr_dates").collect()
    assert [r.target_date for r in report] == [d2]


def test_previous_evening_call_moves_to_the_later_batch(spark):
    d1, d2 = D(2025, 1, 2), D(2025, 1, 3)
    tables = write_tables(
        queue_config=QUEUES,
        api_landing=[
            _page(1, d1, [_cdr("eve", "2025-01-02T23:59:00", dur=5)]),
            _page(2, d2, [_cdr("eve", "2025-01-02T23:59:00", dur=7), _cdr("z", "2025-01-03T08:00:00")]),
        ],
    )
    wh = tempfile.mkdtemp(prefix="callboard-wh-")
    jobs.backfill_load(spark, tables, now=NOW, warehouse=wh).collect()
    rows = {r.cdr_id: (r.duration, r.ingestion_batch) for r in read_table(spark, wh, "raw_cdrs").collect()}
    assert rows == {"eve": (7, "daily-2025-01-03"), "z": (30, "daily-2025-01-03")}


def _stats_page(fid, day, body, status=200):
    return dict(endpoint="stats", target_date=day, queue_id="8020", fetch_id=fid, page_no=1,
                status=status, body=body, fetched_at=T(2025, 1, 3))


def _stored_stats(a, b, offered):
    return dict(queue_id="8020", queue_label="english", date_start=a, date_end=b, calls_offered=offered,
                calls_handled=offered, abandoned_calls=0, abandoned_rate=0.0, average_talk_time=60,
                average_handle_time=90, ingested_at=ING)


def test_stats_reload_cases(spark):
    d1, d2, d3 = D(2025, 1, 6), D(2025, 1, 7), D(2025, 1, 8)
    tables = write_tables(
        queue_config=QUEUES,
        raw_queue_stats=[
            _stored_stats(d1, d1, 5), _stored_stats(d1, D(2025, 1, 12), 50),
            _stored_stats(d2, d2, 7), _stored_stats(d3, d3, 9),
        ],
        api_landing=[
            _stats_page(1, d1, "[]"),
            _stats_page(2, d2, '{"detail": "server error"}', status=500),
            _stats_page(3, d3, '{"data": {"calls_offered": 12.5, "average_talk_time": null}}'),
        ],
    )
    got = {(r.date_start, r.date_end): (r.calls_offered, r.average_talk_time, r.calls_handled)
           for r in jobs.queue_stats_replace(spark, tables, now=NOW).collect()}
    assert got == {(d1, d1): (0, 0, 0), (d2, d2): (7, 60, 7), (d3, d3): (12, None, 0)}


def test_split_upsert_later_position_wins(spark):
    d = D(2025, 1, 6)
    body = json.dumps([{"interval": "2025-01-06T00:00:00", "volume": 8},
                       {"interval": "2025-01-06T00:00:00", "volume": 3}])
    tables = write_tables(
        queue_config=QUEUES,
        raw_queue_splits=[
            dict(queue_id="8020", queue_label="english", interval_ts=T(2025, 1, 5), volume=4,
                 period_type="day", ingested_at=ING),
            dict(queue_id="8020", queue_label="english", interval_ts=T(2025, 1, 6), volume=1,
                 period_type="day", ingested_at=ING),
        ],
        api_landing=[dict(endpoint="splits", target_date=d, queue_id="8020", fetch_id=1, page_no=1,
                          status=200, body=body, fetched_at=T(2025, 1, 7))],
    )
    got = {r.interval_ts: r.volume for r in jobs.queue_splits_upsert(spark, tables, now=NOW).collect()}
    assert got == {T(2025, 1, 5): 4, T(2025, 1, 6): 3}


def test_validation_upsert_keeps_signoffs_and_old_fail(spark):
    stored = spark.createDataFrame(
        [
            (D(2025, 1, 6), False, 9.0, "failed", "checked by hand", "old text", "tech-a", "ops-b",
             T(2025, 1, 7), T(2025, 1, 8), "fail"),
            (D(2025, 1, 7), True, 1.0, "clean", None, "kept", None, None, None, None, None),
        ],
        VALIDATION_DAYS,
    )
    verdicts = spark.createDataFrame(
        [(D(2025, 1, 6), True, True, 0.5, "clean", None, None),
         (D(2025, 1, 7), False, False, None, "failed", None, "fail")],
        "call_date date, has_data boolean, invariant_pass boolean, drift_pct double, drift_status string, "
        "evidence string, final_decision string",
    )
    got = {r.call_date: r for r in M.validation_upsert(stored, verdicts).collect()}
    a = got[D(2025, 1, 6)]
    assert (a.invariant_pass, a.drift_pct, a.drift_status, a.evidence) == (True, 0.5, "clean", None)
    assert (a.explanation, a.tech_approver, a.ops_approver, a.final_decision) == (
        "checked by hand", "tech-a", "ops-b", "fail")
    b = got[D(2025, 1, 7)]
    assert (b.invariant_pass, b.drift_status, b.final_decision, b.drift_pct, b.evidence) == (
        False, "failed", "fail", 1.0, "kept")


def test_trust_is_seeded_once_and_never_unblocked(spark):
    trusted = spark.createDataFrame([(1, "trusted", "m", "2025-W01", None, T(2025, 1, 1))], TRUST_STATE)
    seeded = M.trust_seed(trusted, NOW)
    assert [tuple(r) for r in seeded.collect()] == [tuple(r) for r in trusted.collect()]
    ok = spark.createDataFrame([(D(2025, 1, 6), True, True)], "call_date date, has_data boolean, invariant_pass boolean")
    assert M.trust_block(seeded, ok, NOW).first().state == "trusted"
    no_data = spark.createDataFrame([(D(2025, 1, 6), False, False)], "call_date date, has_data boolean, invariant_pass boolean")
    assert M.trust_block(seeded, no_data, NOW).first().state == "trusted"
    bad = spark.createDataFrame([(D(2025, 1, 6), True, False)], "call_date date, has_data boolean, invariant_pass boolean")
    r = M.trust_block(seeded, bad, NOW).first()
    assert (r.state, r.updated_at, r.counting_model) == ("blocked", NOW, "m")
    empty = spark.createDataFrame([], TRUST_STATE)
    assert M.trust_seed(empty, NOW).first().state == "blocked"
    assert M.trust_block(empty, bad, NOW).count() == 0


@pytest.mark.parametrize(
    "load_first,first_ok,expect_ids,expect_rejected",
    [
        (False, True, ["moved", "other"], [D(2025, 1, 3)]),
        (True, True, ["moved", "z1"], []),
        (True, False, ["moved", "other"], [D(2025, 1, 2), D(2025, 1, 3)]),
    ],
)
def test_a_moved_call_depends_on_the_earlier_day(spark, load_first, first_ok, expect_ids, expect_rejected):
    """The stored call "moved" starts on 1/2; the 1/3 batch has it starting
    on 1/3. Alone, 1/3 would hold "moved" twice. Loading 1/2 first (whose
    batch no longer has it) removes the old row, so 1/3 then passes; a
    refused 1/2 leaves the old row and 1/3 is refused too."""
    d2, d3 = D(2025, 1, 2), D(2025, 1, 3)
    first_batch = [_cdr("z1", "2025-01-02T09:00:00")]
    if not first_ok:
        first_batch = first_batch * 2
    landing = [_page(2, d3, [_cdr("moved", "2025-01-03T09:00:00")])]
    if load_first:
        landing.append(_page(1, d2, first_batch))
    tables = write_tables(
        raw_cdrs=[_stored_cdr("moved", T(2025, 1, 2, 9)), _stored_cdr("other", T(2025, 1, 2, 10))],
        queue_config=QUEUES,
        api_landing=landing,
    )
    wh = tempfile.mkdtemp(prefix="callboard-wh-")
    jobs.backfill_load(spark, tables, now=NOW, warehouse=wh).collect()
    rows = read_table(spark, wh, "raw_cdrs").collect()
    assert sorted(r.cdr_id for r in rows) == expect_ids
    report = spark.read.parquet(f"{wh}/_reports/rejected_cdr_dates").collect()
    assert sorted(r.target_date for r in report) == expect_rejected
