"""Physical plans: filters reach the Parquet scans, scans read only the
columns used, the board joins are broadcast, and no query evaluates Python
row by row."""

from __future__ import annotations

import contextlib
import io

import pytest

from callboard import jobs


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_board_plan(spark, sf01):
    p = plan(jobs.kpi_daily(spark, sf01))
    assert "PushedFilters: [In(to_id, [15555550100,5555550100])]" in p
    assert "EqualTo(period_type,day)" in p
    assert "ReadSchema: struct<to_id:string,start_time:timestamp_ntz,answer_time:timestamp_ntz,duration:int>" in p
    assert "caller_name" not in p
    assert p.count("BroadcastHashJoin LeftOuter") == 2
    assert "SortMergeJoin" not in p


def test_landing_scans_push_endpoint_filters(spark, sf01):
    p = plan(jobs.queue_splits_unwrap(spark, sf01))
    assert "EqualTo(endpoint,splits)" in p


@pytest.mark.parametrize(
    "name",
    ["kpi_daily", "validate_days", "kpi9_dow_avg", "kpi10_hourly_duration", "cdr_pages_unwrap",
     "cdr_fetch_complete", "cdr_normalize", "landing_fetch_audit", "queue_catalog_diff",
     "approx_duration_quantiles", "volume_forecast", "ingest_lateness", "key_violations"],
)
def test_no_python_evaluation(spark, sf01, name):
    p = plan(getattr(jobs, name)(spark, sf01))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p, (name, node)


def test_date_restriction_reaches_all_three_scans(spark, sf01):
    p = plan(jobs.kpi_for_date(spark, sf01))
    assert "GreaterThanOrEqual(start_time," in p
    assert "GreaterThanOrEqual(interval_ts," in p
    assert "In(date_start," in p
