"""Streams fed with table files arriving in several rounds, restarted from
their checkpoint in between; the final output must equal the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from callboard import jobs
from callboard.sources.tables import read_table
from callboard.streaming import jobs as S

NOW = dt.datetime(2025, 5, 3, 6, 0, 0)


def _split_into(src: str, dst: str, parts: int, sort_by: str | None = None) -> list[str]:
    """Write the rows of ``src`` as ``parts`` files (in ``sort_by`` order) in
    a new folder ``dst``; returns the file paths, in order."""
    t = pq.read_table(src)
    if sort_by:
        t = t.sort_by([(sort_by, "ascending")])
    os.makedirs(dst, exist_ok=True)
    n = t.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def _staged(src: str, parts: int, sort_by=None):
    """Files prepared aside, to be moved into the watched folder in rounds."""
    aside = tempfile.mkdtemp(prefix="callboard-aside-")
    watched = tempfile.mkdtemp(prefix="callboard-watched-")
    return _split_into(src, aside, parts, sort_by), watched


def _arrive(paths, watched, upto):
    for p in paths[:upto]:
        target = os.path.join(watched, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def _key(df):
    return sorted(
        (tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t)
    )


def test_hourly_counts_survive_restart(spark, sf01):
    paths, watched = _staged(f"{sf01}/raw_cdrs.parquet", 4, sort_by="ingested_at")
    out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    from callboard.sources.schemas import RAW_CDRS

    for upto in (1, 3, 4):
        _arrive(paths, watched, upto)
        S.hourly_calls_stream(S.stream_files(spark, watched, RAW_CDRS), out, ck).awaitTermination()
    from callboard.operators import calls as C

    exp = C.hourly_call_counts(C.logical_calls(read_table(spark, sf01, "raw_cdrs")))
    assert _key(spark.read.parquet(out)) == _key(exp)


def test_board_stream_survives_restart(spark, sf01):
    from callboard.sources.schemas import RAW_CDRS, RAW_QUEUE_SPLITS, RAW_QUEUE_STATS

    c, cw = _staged(f"{sf01}/raw_cdrs.parquet", 3, sort_by="ingested_at")
    s, sw = _staged(f"{sf01}/raw_queue_splits.parquet", 3, sort_by="ingested_at")
    t, tw = _staged(f"{sf01}/raw_queue_stats.parquet", 3, sort_by="ingested_at")
    out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    for upto in (1, 2, 3):
        _arrive(c, cw, upto)
        _arrive(s, sw, 4 - upto)
        _arrive(t, tw, upto)
        S.kpi_daily_stream(
            S.stream_files(spark, cw, RAW_CDRS, max_files_per_trigger=1),
            S.stream_files(spark, sw, RAW_QUEUE_SPLITS, max_files_per_trigger=1),
            S.stream_files(spark, tw, RAW_QUEUE_STATS, max_files_per_trigger=1),
            out,
            ck,
        ).awaitTermination()
    _arrive(s, sw, 3)
    S.kpi_daily_stream(
        S.stream_files(spark, cw, RAW_CDRS),
        S.stream_files(spark, sw, RAW_QUEUE_SPLITS),
        S.stream_files(spark, tw, RAW_QUEUE_STATS),
        out,
        ck,
    ).awaitTermination()
    assert _key(spark.read.parquet(out)) == _key(jobs.kpi_daily(spark, sf01))


def test_landing_health_counts_late_copies_once(spark, odd):
    from callboard.sources.schemas import API_LANDING

    paths, watched = _staged(f"{odd}/api_landing.parquet", 4, sort_by="fetched_at")
    out, ck = tempfile.mkdtemp(), tempfile.mkdtemp()
    for upto in (2, 4):
        _arrive(paths, watched, upto)
        S.landing_health_stream(S.stream_files(spark, watched, API_LANDING), out, ck).awaitTermination()
    got = {(r.endpoint, r.target_date): tuple(r)[2:] for r in S.landing_health_result(out, spark).collect()}
    audit = jobs.landing_fetch_audit(spark, odd)
    from pyspark.sql import functions as F

    exp = {
        (r.endpoint, r.target_date): (r.rows, r.pages, r.duplicate_rows, r.bad_pages, r.fetches, r.last_fetched_at)
        for r in audit.groupBy("endpoint", "target_date").agg(
            (F.sum("pages") + F.sum("duplicate_rows")).alias("rows"),
            F.sum("pages").alias("pages"),
            F.sum("duplicate_rows").alias("duplicate_rows"),
            F.sum("bad_pages").alias("bad_pages"),
            F.sum("fetches").alias("fetches"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        ).collect()
    }
    assert got == exp
    assert any(v[2] > 0 for v in exp.values())


def test_incremental_ingest_equals_backfill_after_restarts(spark, sf01):
    from callboard.sources.schemas import API_LANDING

    paths, watched = _staged(f"{sf01}/api_landing.parquet", 3, sort_by="fetched_at")
    wh, ck = tempfile.mkdtemp(prefix="callboard-inc-"), tempfile.mkdtemp()
    for upto in (1, 3):
        _arrive(paths, watched, upto)
        S.incremental_ingest(
            spark, S.stream_files(spark, watched, API_LANDING), wh, ck, seed=sf01, now=NOW
        ).awaitTermination()
    one = tempfile.mkdtemp(prefix="callboard-bf-")
    verdicts = jobs.backfill_load(spark, sf01, now=NOW, warehouse=one)
    assert _key(S.incremental_verdicts(spark, wh)) == _key(verdicts)
    for name in ("raw_cdrs", "raw_queue_stats", "raw_queue_splits", "validation_days", "trust_state"):
        assert _key(read_table(spark, wh, name)) == _key(read_table(spark, one, name)), name


def test_incremental_ingest_in_date_order_takes_the_fast_path(spark, sf01, caplog):
    import pyarrow.compute as pc

    from callboard.sources.schemas import API_LANDING

    t = pq.read_table(f"{sf01}/api_landing.parquet")
    aside = tempfile.mkdtemp(prefix="callboard-aside-")
    watched = tempfile.mkdtemp(prefix="callboard-watched-")
    cuts = [dt.date(2025, 4, 17), dt.date(2025, 4, 24)]
    td = t.column("target_date")
    groups = [
        pc.or_(pc.less(td, cuts[0]), pc.is_null(td)),
        pc.and_(pc.greater_equal(td, cuts[0]), pc.less(td, cuts[1])),
        pc.greater_equal(td, cuts[1]),
    ]
    paths = []
    for i, g in enumerate(groups):
        p = os.path.join(aside, f"part-{i:03d}.parquet")
        pq.write_table(t.filter(g), p)
        paths.append(p)
    wh, ck = tempfile.mkdtemp(prefix="callboard-inc-"), tempfile.mkdtemp()
    caplog.set_level("INFO", logger="callboard.streaming.jobs")
    for upto in (1, 2, 3):
        _arrive(paths, watched, upto)
        S.incremental_ingest(
            spark, S.stream_files(spark, watched, API_LANDING), wh, ck, seed=sf01, now=NOW
        ).awaitTermination()
    assert sum(" loading " in m for m in caplog.messages) == 3 and not any("reloading" in m for m in caplog.messages)
    one = tempfile.mkdtemp(prefix="callboard-bf-")
    verdicts = jobs.backfill_load(spark, sf01, now=NOW, warehouse=one)
    assert _key(S.incremental_verdicts(spark, wh)) == _key(verdicts)
    for name in ("raw_cdrs", "raw_queue_stats", "raw_queue_splits", "validation_days", "trust_state"):
        assert _key(read_table(spark, wh, name)) == _key(read_table(spark, one, name)), name


def test_incremental_ingest_keeps_what_people_enter_between_triggers(spark, sf001):
    from pyspark.sql import functions as F

    from callboard.sources.schemas import API_LANDING
    from callboard.sources.tables import Warehouse

    paths, watched = _staged(f"{sf001}/api_landing.parquet", 2, sort_by="fetched_at")
    wh, ck = tempfile.mkdtemp(prefix="callboard-inc-"), tempfile.mkdtemp()
    for upto in (1, 2):
        _arrive(paths, watched, upto)
        S.incremental_ingest(
            spark, S.stream_files(spark, watched, API_LANDING), wh, ck, seed=sf001, now=NOW
        ).awaitTermination()
        if upto == 1:  # made-up entries of two people
            own = Warehouse(spark, wh)
            own.write("validation_days", own.read("validation_days").withColumn("tech_approver", F.lit("A. Tester")))
            own.write("trust_state", own.read("trust_state").withColumn("approved_week", F.lit("2025-W17")))
            signed = {r.call_date for r in own.read("validation_days").collect()}
    rows = read_table(spark, wh, "validation_days").collect()
    assert all(r.tech_approver == "A. Tester" for r in rows if r.call_date in signed)
    assert read_table(spark, wh, "trust_state").first().approved_week == "2025-W17"
