"""Loads into the tables' own folder, whatever its layout, and the SQL views."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callboard import jobs
from callboard.plans.views import VIEWS, kpi_views
from callboard.sources.tables import read_days, read_table
from tests.tables import write_tables

NOW = dt.datetime(2025, 5, 3, 6, 0, 0)
DAY = dt.date(2025, 4, 24)


def _copy(tables: str) -> str:
    root = tempfile.mkdtemp(prefix="callboard-own-")
    for path in glob.glob(f"{tables}/*.parquet"):
        if os.path.basename(path)[:3] in ("raw", "api", "que", "val", "tru"):
            shutil.copy(path, root)
            os.chmod(os.path.join(root, os.path.basename(path)), 0o644)
    return root


def _calls(spark, root):
    return sorted((r.cdr_id, str(r.start_time), r.duration) for r in read_table(spark, root, "raw_cdrs").collect())


def _files_read(df) -> int:
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    return plan.collectLeaves().head().metrics().apply("numFiles").value()


@pytest.mark.parametrize("layout", ["file", "folder", "partitioned"])
def test_in_place_load_keeps_all_other_calls(spark, sf001, layout):
    fresh = tempfile.mkdtemp(prefix="callboard-wh-")
    jobs.daily_load(spark, sf001, dates=[DAY], now=NOW, warehouse=fresh)
    own = _copy(sf001)
    if layout != "file":
        rows = spark.read.parquet(f"{sf001}/raw_cdrs.parquet")
        os.rename(f"{own}/raw_cdrs.parquet", f"{own}/old-file")
        if layout == "partitioned":
            rows.withColumn("call_date", F.to_date("start_time")).write.partitionBy("call_date").parquet(f"{own}/raw_cdrs.parquet")
        else:
            rows.write.parquet(f"{own}/raw_cdrs.parquet")
    jobs.daily_load(spark, own, dates=[DAY], now=NOW, warehouse=own)
    assert _calls(spark, own) == _calls(spark, fresh)
    assert _files_read(read_days(spark, own, "raw_cdrs", [DAY])) == len(
        glob.glob(f"{own}/raw_cdrs.parquet/call_date={DAY}/*.parquet"))


def test_views_equal_their_jobs_and_are_sorted(spark, sf001):
    rows = {r.view_name: r for r in kpi_views(spark, sf001).collect()}
    assert set(rows) == set(VIEWS)
    for view, job in (("v_logical_calls", jobs.logical_calls), ("v_kpi_daily", jobs.kpi_daily),
                      ("v_kpi9_dow_avg", jobs.kpi9_dow_avg), ("v_kpi10_hourly_duration", jobs.kpi10_hourly_duration)):
        want, got = job(spark, sf001), spark.table(view)
        assert got.dtypes == want.dtypes
        listed = [tuple(r) for r in got.collect()]
        assert sorted(map(str, listed)) == sorted(str(tuple(r)) for r in want.collect())
        assert rows[view].row_count == len(listed)
    days = [r.call_date for r in spark.sql("SELECT * FROM v_kpi_daily").collect()]
    assert days == sorted(days)
    assert spark.sql(f"SELECT * FROM v_kpi_daily WHERE call_date = DATE'{days[0]}'").count() == 1


def test_tables_init_copies_the_given_layout(spark):
    tables = write_tables()
    spark.createDataFrame([], T.StructType([T.StructField("id", T.IntegerType()), T.StructField("state", T.StringType()),
                                            T.StructField("note", T.StringType())])).write.mode("overwrite").parquet(
        f"{tables}/trust_state.parquet")
    got = [r.column_name for r in jobs.tables_init(spark, tables, now=NOW).collect() if r.table_name == "trust_state"]
    assert got == ["id", "state", "note"]


def test_refetch_diff_reports_an_empty_fetch(spark):
    page = dict(endpoint="cdrs", target_date=DAY, fetch_id=1, page_no=1, status=200, fetched_at=NOW,
                body='{"result": [], "more": false}')
    got = jobs.cdr_refetch_diff(spark, write_tables(api_landing=[page]), now=NOW).collect()
    assert [tuple(r) for r in got] == [(DAY, 0, 0, 0, 0, 0, 0)]
