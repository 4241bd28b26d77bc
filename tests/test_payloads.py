"""Envelope and record shapes of landed responses, and the queue label
rules, on made-up bodies written as a landing table."""

from __future__ import annotations

import datetime as dt
import json

from callboard import jobs
from tests.tables import write_tables

D = dt.date(2025, 1, 6)
T = dt.datetime(2025, 1, 7, 6, 0)


def _land(endpoint, fid, body, queue_id=None, status=200, page=1, day=D):
    return dict(endpoint=endpoint, target_date=day, queue_id=queue_id, fetch_id=fid, page_no=page,
                status=status, body=body, fetched_at=T)


QUEUES = [dict(queue_id="8020", queue_label="english", description="English", discovered_at=T)]


def test_cdr_envelopes(spark):
    tables = write_tables(api_landing=[
        _land("cdrs", 1, '{"result":[],"data":[{"id":"a"}]}'),
        _land("cdrs", 2, '{"results":[{"id":"a"},{"id":7},"scalar"]}'),
        _land("cdrs", 3, '{"result":null}'),
        _land("cdrs", 4, '[{"id":"a"}]'),
        _land("cdrs", 5, '{"result":[{"id":"a","id":"b"}]}'),
        _land("cdrs", 6, '{"result":[{"id":"cut"}'),
    ])
    got = sorted((r.fetch_id, r.pos, r.record_id) for r in jobs.cdr_pages_unwrap(spark, tables).collect())
    assert got == [(2, 0, "a"), (2, 1, "7"), (2, 2, None)]
    reasons = {r.fetch_id: r.reason for r in jobs.landing_quarantine(spark, tables).collect()}
    assert reasons == {3: "bad_shape", 4: "bad_shape", 5: "unparseable", 6: "unparseable"}


def test_fetch_walk(spark):
    tables = write_tables(api_landing=[
        _land("cdrs", 1, '{"result":[{"id":"a"}],"more":true}'),
        _land("cdrs", 2, '{"result":[{"id":"a"}],"more":true}'),
        _land("cdrs", 2, '{"result":[{"id":"b"},{"id":"c"}],"more":false}', page=2),
        _land("cdrs", 2, '{"result":[{"id":"d"}]}', page=3),
        _land("cdrs", 3, '{"result":[{"id":"a"}],"more":"true"}'),
        _land("cdrs", 4, '{"result":[{"id":"a"}],"more":true}'),
        _land("cdrs", 4, '{"result":[{"id":"a"}]}', page=3),
        _land("cdrs", 5, '{"result":[{"id":"a"}],"more":true}'),
        _land("cdrs", 5, "busy", page=2, status=503),
    ])
    got = {r.fetch_id: (r.end_page, r.complete, r.records) for r in jobs.cdr_fetch_complete(spark, tables).collect()}
    assert got == {1: (2, False, None), 2: (2, True, 3), 3: (1, True, 1), 4: (2, False, None), 5: (2, False, None)}


def test_cdr_record_defaults(spark):
    recs = [
        {"id": "a", "to": {"id": "1"}, "to_id": "2"},
        {"id": "b", "to": {}, "to_id": "2"},
        {"id": "c", "to": "x", "to_id": "2", "duration": None},
        {"id": "d", "to_id": 15555550100, "duration": 12.5, "caller_name": None, "user": 101,
         "start_time": "2025-01-06 08:00:00.25-05:00", "end_time": "2025-01-06T08:01:00Z"},
    ]
    tables = write_tables(api_landing=[_land("cdrs", 1, json.dumps({"data": recs}))])
    got = {r.cdr_id: r for r in jobs.cdr_normalize(spark, tables, now=T).collect()}
    assert (got["a"].to_id, got["a"].duration, got["a"].caller_name) == ("1", 0, "")
    assert got["b"].to_id == ""
    assert (got["c"].to_id, got["c"].duration) == ("2", None)
    d = got["d"]
    assert (d.to_id, d.duration, d.caller_name, d.user_extension) == ("15555550100", 12, None, "101")
    assert d.start_time == dt.datetime(2025, 1, 6, 8, 0, 0, 250000)
    assert d.end_time == dt.datetime(2025, 1, 6, 8, 1)
    assert {r.ingestion_batch for r in got.values()} == {"daily-2025-01-06"}


def test_stats_and_split_envelopes(spark):
    tables = write_tables(queue_config=QUEUES, api_landing=[
        _land("stats", 1, "[]", "8020"),
        _land("stats", 2, '[{"calls_offered":3},{"calls_offered":9}]', "8020"),
        _land("stats", 3, '{"data":[{"calls_offered":3}]}', "8020"),
        _land("stats", 4, '{"data":null}', "8020"),
        _land("stats", 5, '{"calls_offered":4}', "8020"),
        _land("splits", 6, '{"data":null,"results":[{"volume":1}]}', "8020"),
        _land("splits", 7, '{"results":[{"volume":null,"count":7},{"count":2,"timestamp":"2025-01-06T08:00:00"}]}', "8020"),
        _land("splits", 8, '"text"', "8020"),
    ])
    stats = {r.fetch_id: (r.usable, r.record) for r in jobs.queue_stats_unwrap(spark, tables).collect()}
    assert stats[1] == (True, "{}") and stats[3][0] is False and stats[4][0] is False
    assert json.loads(stats[2][1]) == {"calls_offered": 3}
    norm = {r.fetch_id: r.calls_offered for r in jobs.queue_stats_normalize(spark, tables, now=T).collect()}
    assert norm == {1: 0, 2: 3, 5: 4}
    splits = sorted((r.fetch_id, r.pos, r.interval_ts, r.volume)
                    for r in jobs.queue_splits_normalize(spark, tables, now=T).collect())
    assert splits == [(7, 0, dt.datetime(2025, 1, 6), None), (7, 1, dt.datetime(2025, 1, 6, 8), 2)]
    skip = {r.fetch_id for r in jobs.landing_quarantine(spark, tables).collect()}
    assert skip == {3, 4, 8}


def test_catalogue_records(spark):
    body = json.dumps({"data": [{"queue_id": 8020, "name": "English"}, {"id": "8021", "description": None},
                                {"name": "no id"}, {"id": "8022"}]})
    tables = write_tables(api_landing=[_land("queues", 1, body, day=None)])
    got = sorted(((r.queue_id or ""), r.description) for r in jobs.queue_catalog_normalize(spark, tables).collect())
    assert got == [("", "no id"), ("8020", "English"), ("8021", None), ("8022", "")]


def test_number_ids_keep_their_spelling(spark):
    numbers = ["1.50", "1.0", "1", "1e2", "-0", "12345678901234567890123456789012345678901", "7"]
    body = lambda key: '{"data": [%s], "more": false}' % ", ".join(
        f'{{"{key}" : {n}, "to": {{"id": {n}}}, "caller_name": "\\"id\\": 1.50,", "duration": 1.5}}' for n in numbers)
    tables = write_tables(api_landing=[_land("cdrs", 1, body("id")), _land("queues", 2, body("queue_id"), day=None)])
    calls = jobs.cdr_normalize(spark, tables).orderBy("pos").collect()
    assert [r.cdr_id for r in calls] == [r.to_id for r in calls] == numbers
    assert {(r.caller_name, r.duration) for r in calls} == {('"id": 1.50,', 2)}
    assert [r.queue_id for r in jobs.queue_catalog_normalize(spark, tables).orderBy("pos").collect()] == numbers
    records = jobs.cdr_pages_unwrap(spark, tables).orderBy("pos").collect()
    assert [r.record_id for r in records] == numbers and json.loads(records[0].record)["id"] == 1.5
