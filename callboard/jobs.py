"""Entry points: one function per report or job, taking a Spark session and
the folder that holds the stored tables (``<name>.parquet`` each).

Each reads only the tables it needs, with declared schemas, and returns a
DataFrame. Jobs that change tables write into a warehouse folder (a fresh
one under the session's checkpoint folder unless given) and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions import variant_is_object, variant_text
from callboard.operators import approval as AP
from callboard.operators import callers as CL
from callboard.operators import calls as C
from callboard.operators import capacity as CP
from callboard.operators import catalog as CAT
from callboard.operators import causes as CS
from callboard.operators import fields as FD
from callboard.operators import forecast as FC
from callboard.operators import kpis as K
from callboard.operators import merge as M
from callboard.operators import normalize as N
from callboard.operators import queues as Q
from callboard.operators import requests as R
from callboard.operators import service as SV
from callboard.operators import validation as V
from callboard.plans import load as P
from callboard.plans import tables as T
from callboard.plans.undo import take_back
from callboard.session import checkpoint_root, fresh_folder
from callboard.settings import DEFAULT_DRIFT_THRESHOLD, DEFAULT_NUMBERS, FIRST_DATE, LAST_DATE, UNDO_FROM
from callboard.sources import landing as L
from callboard.streaming import jobs as S
from callboard.sources.schemas import STORED_TABLES, TABLE_KEYS
from callboard.sources.tables import Warehouse, file_layout, read_days, read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def board_inputs(spark: SparkSession, tables_dir: str):
    return (
        _t(spark, tables_dir, "raw_cdrs"),
        _t(spark, tables_dir, "raw_queue_splits"),
        _t(spark, tables_dir, "raw_queue_stats"),
    )


def landing_dates(spark: SparkSession, tables_dir: str) -> list[dt.date]:
    """Distinct target dates of the landing table (bounded by the calendar)."""
    rows = (
        _t(spark, tables_dir, "api_landing")
        .where(F.col("target_date").isNotNull())
        .select("target_date")
        .distinct()
        .collect()
    )
    return sorted(r[0] for r in rows)


# --- KPI board and its parts -------------------------------------------------


def logical_calls(spark, tables_dir, numbers: Sequence[str] = DEFAULT_NUMBERS) -> DataFrame:
    return C.logical_calls(_t(spark, tables_dir, "raw_cdrs"), numbers)


def cdr_totals(spark, tables_dir, numbers: Sequence[str] = DEFAULT_NUMBERS) -> DataFrame:
    return C.cdr_totals(logical_calls(spark, tables_dir, numbers))


def queue_daily(spark, tables_dir) -> DataFrame:
    return Q.queue_daily(_t(spark, tables_dir, "raw_queue_splits"))


def queue_pivot(spark, tables_dir) -> DataFrame:
    return Q.queue_pivot(queue_daily(spark, tables_dir))


def queue_stats_daily(spark, tables_dir) -> DataFrame:
    return Q.queue_stats_daily(_t(spark, tables_dir, "raw_queue_stats"))


def stats_pivot(spark, tables_dir) -> DataFrame:
    return Q.stats_pivot(queue_stats_daily(spark, tables_dir))


def daily_totals(spark, tables_dir) -> DataFrame:
    return Q.daily_totals(_t(spark, tables_dir, "raw_queue_splits"))


def kpi9_dow_avg(spark, tables_dir) -> DataFrame:
    return Q.kpi9_dow_avg(daily_totals(spark, tables_dir))


def kpi10_hourly_duration(spark, tables_dir, numbers=DEFAULT_NUMBERS) -> DataFrame:
    return C.kpi10_hourly_duration(logical_calls(spark, tables_dir, numbers))


def kpi_daily(spark, tables_dir, numbers: Sequence[str] = DEFAULT_NUMBERS) -> DataFrame:
    return K.kpi_daily(*board_inputs(spark, tables_dir), numbers)


def kpi_for_date(spark, tables_dir, dates=None, numbers=DEFAULT_NUMBERS) -> DataFrame:
    if dates is None:
        dates = landing_dates(spark, tables_dir)
    _, splits, stats = board_inputs(spark, tables_dir)
    return K.kpi_for_date(read_days(spark, tables_dir, "raw_cdrs", dates), splits, stats, dates, numbers)


def kpi_monthly_summary(spark, tables_dir, numbers=DEFAULT_NUMBERS) -> DataFrame:
    return K.kpi_monthly_summary(kpi_daily(spark, tables_dir, numbers))


def after_hours_drift(spark, tables_dir, numbers=DEFAULT_NUMBERS) -> DataFrame:
    return K.after_hours_drift(*board_inputs(spark, tables_dir), numbers)


def ingest_lateness(spark, tables_dir) -> DataFrame:
    return C.ingest_lateness(_t(spark, tables_dir, "raw_cdrs"))


def approx_distinct_callers_daily(spark, tables_dir, numbers=DEFAULT_NUMBERS) -> DataFrame:
    return C.approx_distinct_callers_daily(logical_calls(spark, tables_dir, numbers))


def approx_duration_quantiles(spark, tables_dir, numbers=DEFAULT_NUMBERS) -> DataFrame:
    return C.approx_duration_quantiles(logical_calls(spark, tables_dir, numbers))


def queue_label_assign(spark, tables_dir) -> DataFrame:
    return Q.relabel_splits(
        _t(spark, tables_dir, "raw_queue_splits"), _t(spark, tables_dir, "queue_config")
    )


# --- Callbacks and capacity ----------------------------------------------------


def caller_repeat_calls(spark, tables_dir, numbers=DEFAULT_NUMBERS) -> DataFrame:
    return CL.caller_repeat_calls(
        logical_calls(spark, tables_dir, numbers), _t(spark, tables_dir, "cdr_callers")
    )


def callback_list(spark, tables_dir, numbers=DEFAULT_NUMBERS) -> DataFrame:
    return CL.callback_list(
        logical_calls(spark, tables_dir, numbers), _t(spark, tables_dir, "cdr_callers")
    )


def peak_concurrent_calls(spark, tables_dir) -> DataFrame:
    return CP.peak_concurrent_calls(_t(spark, tables_dir, "raw_cdrs"))


def staffing_by_hour(
    spark,
    tables_dir,
    target: float = CP.SERVICE_LEVEL,
    wait_seconds: float = CP.ANSWER_SECONDS,
    numbers=DEFAULT_NUMBERS,
) -> DataFrame:
    return CP.staffing_by_hour(logical_calls(spark, tables_dir, numbers), target, wait_seconds)


def service_level_daily(
    spark, tables_dir, limit: float = CP.ANSWER_SECONDS, target: float = CP.SERVICE_LEVEL, numbers=DEFAULT_NUMBERS
) -> DataFrame:
    return SV.service_level_daily(logical_calls(spark, tables_dir, numbers), limit, target)


def agent_workload(spark, tables_dir, numbers=DEFAULT_NUMBERS) -> DataFrame:
    return SV.agent_workload(_t(spark, tables_dir, "raw_cdrs"), numbers)


def _queue_offered(spark, tables_dir) -> DataFrame:
    """The board's queue volume per date."""
    total = F.col("kpi3_english") + F.col("kpi4_french") + F.col("kpi5_ai")
    return queue_pivot(spark, tables_dir).select("call_date", total.alias("queue_offered_total"))


def counting_models(spark, tables_dir, gap_minutes: int = 5, numbers=DEFAULT_NUMBERS) -> DataFrame:
    """Each day's demand counted as calls, contacts and callers, against queue volume."""
    return CL.counting_models(
        logical_calls(spark, tables_dir, numbers), _t(spark, tables_dir, "cdr_callers"), _queue_offered(spark, tables_dir), gap_minutes
    )


# --- Verdicts ----------------------------------------------------------------


def invariant_check(spark, tables_dir, numbers=DEFAULT_NUMBERS) -> DataFrame:
    return V.invariant_check(kpi_daily(spark, tables_dir, numbers))


def drift_status(
    spark, tables_dir, threshold: float = DEFAULT_DRIFT_THRESHOLD, numbers=DEFAULT_NUMBERS
) -> DataFrame:
    return V.drift_status(kpi_daily(spark, tables_dir, numbers), threshold)


def _dates(spark, tables_dir, dates) -> DataFrame:
    if dates is None:
        return V.date_span(spark, FIRST_DATE, LAST_DATE)
    if isinstance(dates, DataFrame):
        return dates
    return V.date_frame(spark, dates)


def drift_causes(
    spark, tables_dir, threshold: float = DEFAULT_DRIFT_THRESHOLD, numbers=DEFAULT_NUMBERS
) -> DataFrame:
    return CS.drift_causes(
        *board_inputs(spark, tables_dir), _t(spark, tables_dir, "queue_config"), threshold, numbers
    )


def missing_kpi_days(spark, tables_dir, dates=None, numbers=DEFAULT_NUMBERS) -> DataFrame:
    return V.missing_kpi_days(_dates(spark, tables_dir, dates), kpi_daily(spark, tables_dir, numbers))


def validate_days(
    spark,
    tables_dir,
    dates=None,
    threshold: float = DEFAULT_DRIFT_THRESHOLD,
    numbers=DEFAULT_NUMBERS,
) -> DataFrame:
    return V.validate_days(
        _dates(spark, tables_dir, dates), kpi_daily(spark, tables_dir, numbers), threshold
    )


def verdict_changes(spark, tables_dir, threshold=DEFAULT_DRIFT_THRESHOLD, numbers=DEFAULT_NUMBERS):
    stored = _t(spark, tables_dir, "validation_days")
    dates = (
        stored.select("call_date")
        .unionByName(
            _t(spark, tables_dir, "api_landing")
            .where(F.col("target_date").isNotNull())
            .select(F.col("target_date").alias("call_date"))
        )
        .distinct()
    )
    fresh = V.validate_days(dates, kpi_daily(spark, tables_dir, numbers), threshold)
    return V.verdict_changes(stored, fresh)


def verdict_summary(spark, tables_dir, threshold=DEFAULT_DRIFT_THRESHOLD, numbers=DEFAULT_NUMBERS):
    return V.verdict_summary(validate_days(spark, tables_dir, None, threshold, numbers))


# --- Landed responses ----------------------------------------------------------


def _landing(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir, "api_landing")


def cdr_pages_unwrap(spark, tables_dir) -> DataFrame:
    recs = L.cdr_page_records(_landing(spark, tables_dir))
    r = F.col("record_v")
    rid = F.when(variant_is_object(r), variant_text(F.try_variant_get("record_t", "$.id", "variant")))
    return recs.select(
        "target_date", "fetch_id", "page_no", "pos", rid.alias("record_id"),
        F.to_json(r).alias("record"),
    )


def cdr_fetch_complete(spark, tables_dir) -> DataFrame:
    return L.cdr_fetch_complete(L.page_facts(_landing(spark, tables_dir)))


def queue_stats_unwrap(spark, tables_dir) -> DataFrame:
    return L.stats_records(_landing(spark, tables_dir)).select(
        "fetch_id", "target_date", "queue_id", "usable", F.to_json("record_v").alias("record")
    )


def queue_splits_unwrap(spark, tables_dir) -> DataFrame:
    return L.plain_list_records(_landing(spark, tables_dir), "splits").select(
        "fetch_id", "pos", "target_date", "queue_id", F.to_json("record_v").alias("record")
    )


def queue_list_unwrap(spark, tables_dir) -> DataFrame:
    return L.plain_list_records(_landing(spark, tables_dir), "queues").select(
        "fetch_id", "page_no", "pos", F.to_json("record_v").alias("record")
    )


def landing_quarantine(spark, tables_dir, quarantine_dir: str | None = None) -> DataFrame:
    """Unusable landed pages with their reason. The rows, body included, are
    written to ``quarantine_dir`` (a new folder under the checkpoint folder
    unless given) and the listing is returned from that copy."""
    out = quarantine_dir or fresh_folder(spark, "quarantine")
    L.landing_quarantine(_landing(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(
        "fetch_id", "page_no", "endpoint", "target_date", "queue_id", "status", "reason"
    )


def landing_fetch_audit(spark, tables_dir) -> DataFrame:
    return L.landing_fetch_audit(L.page_facts(_landing(spark, tables_dir)))


def cdr_normalize(spark, tables_dir, now: dt.datetime | None = None) -> DataFrame:
    recs = L.cdr_page_records(_landing(spark, tables_dir))
    return N.cdr_normalize(recs, now).drop("target_date")


def queue_stats_normalize(spark, tables_dir, now: dt.datetime | None = None) -> DataFrame:
    return N.queue_stats_normalize(
        L.stats_records(_landing(spark, tables_dir)), _t(spark, tables_dir, "queue_config"), now
    )


def queue_splits_normalize(spark, tables_dir, now: dt.datetime | None = None) -> DataFrame:
    recs = L.plain_list_records(_landing(spark, tables_dir), "splits")
    return N.queue_splits_normalize(recs, _t(spark, tables_dir, "queue_config"), now).drop(
        "target_date"
    )


def queue_catalog_normalize(spark, tables_dir) -> DataFrame:
    return N.queue_catalog_normalize(L.plain_list_records(_landing(spark, tables_dir), "queues"))


def queue_label_infer(spark, tables_dir) -> DataFrame:
    return CAT.queue_label_infer(_t(spark, tables_dir, "queue_config"))


def queue_label_infer_whole_word(spark, tables_dir) -> DataFrame:
    return CAT.queue_label_infer(_t(spark, tables_dir, "queue_config"), whole_word=True)


def queue_catalog_diff(spark, tables_dir, whole_word: bool = False) -> DataFrame:
    catalog = CAT.latest_catalog(queue_catalog_normalize(spark, tables_dir), whole_word)
    return CAT.queue_catalog_diff(catalog, _t(spark, tables_dir, "queue_config"))


def ingest_plan(spark, tables_dir, dates=None) -> DataFrame:
    if dates is None:
        dates = landing_dates(spark, tables_dir)
    return R.ingest_plan(spark, dates, _t(spark, tables_dir, "queue_config"))


def skip_failed_fetches(spark, tables_dir, dates=None) -> DataFrame:
    plan = ingest_plan(spark, tables_dir, dates)
    fetches = L.fetch_choice(L.page_facts(_landing(spark, tables_dir)))
    return R.skip_failed_fetches(plan, fetches)


def payload_fields(spark, tables_dir) -> DataFrame:
    """The fields of all usable landed records, by JSON type."""
    checkpoint_root(spark)
    good = L.usable_pages(_landing(spark, tables_dir))
    lists = {e: L.plain_list_records(good, e) for e in ("splits", "queues")}
    found = {"cdrs": L.cdr_page_records(good), "stats": L.stats_records(good).where("usable"), **lists}
    records = [r.select(F.lit(e).alias("endpoint"), "target_date", "record_v") for e, r in found.items()]
    return FD.payload_fields(reduce(DataFrame.unionByName, records).where(variant_is_object(F.col("record_v"))))


def refetch_plan(spark, tables_dir, numbers=DEFAULT_NUMBERS) -> DataFrame:
    """The days and queues to load again, from a landed response or from the API."""
    cdrs, splits, stats = board_inputs(spark, tables_dir)
    span = cdrs.select(F.to_date("start_time").alias("d")).unionByName(
        _landing(spark, tables_dir).select(F.col("target_date").alias("d"))).agg(F.min("d"), F.max("d")).first()
    days = [span[0] + dt.timedelta(n) for n in range((span[1] - span[0]).days + 1)] if span[0] else []
    calls = cdr_totals(spark, tables_dir, numbers)
    return R.refetch_plan(
        R.ingest_plan(spark, days, _t(spark, tables_dir, "queue_config")), cdrs, splits, stats,
        _queue_offered(spark, tables_dir).toDF("target_date", "offered"),
        calls.select(F.col("call_date").alias("target_date"), F.col("kpi1_total_incoming").alias("calls")),
        landing_fetch_audit(spark, tables_dir),
    )


# --- Table changes and loads -----------------------------------------------------


def _warehouse(spark, tables_dir, warehouse: str | None) -> Warehouse:
    """The warehouse a job writes: ``warehouse`` when given (updated in
    place), else a new folder under the checkpoint folder seeded from
    ``tables_dir``."""
    root = warehouse or fresh_folder(spark, "warehouse")
    return Warehouse(spark, root, seed=tables_dir)


def _all_landing_dates(spark, tables_dir, dates):
    return landing_dates(spark, tables_dir) if dates is None else sorted(set(dates))


def _prepared(spark, tables_dir, dates, now, stored=None):
    days = _all_landing_dates(spark, tables_dir, dates)
    inp = P.prepare(
        spark,
        _landing(spark, tables_dir),
        _t(spark, tables_dir, "raw_cdrs") if stored is None else stored,
        _t(spark, tables_dir, "queue_config"),
        days,
        now or dt.datetime.now(),
    )
    return inp


def off_date_records(spark, tables_dir, now=None) -> DataFrame:
    """Records of each date's chosen CDR fetch that start on another date."""
    days = landing_dates(spark, tables_dir)
    lnd = P.landing_for(_landing(spark, tables_dir), days)
    batch, _ = P.cdr_batches(lnd, L.page_facts(lnd), now or dt.datetime.now())
    return batch.where(M.off_date_flag()).select(
        "target_date", "fetch_id", "page_no", "pos", "cdr_id", "start_time"
    )


def cdr_batch_key_check(spark, tables_dir, now=None) -> DataFrame:
    """Dates whose reload would break the cdr_id key, with the ids at fault,
    when all landed dates are loaded in order."""
    days = landing_dates(spark, tables_dir)
    lnd = P.landing_for(_landing(spark, tables_dir), days)
    checkpoint_root(spark)
    batch, _ = P.cdr_batches(lnd, L.page_facts(lnd), now or dt.datetime.now())
    return M.batch_key_check(_t(spark, tables_dir, "raw_cdrs"), batch.checkpoint())


def cdr_refetch_diff(spark, tables_dir, now=None) -> DataFrame:
    days = landing_dates(spark, tables_dir)
    lnd = P.landing_for(_landing(spark, tables_dir), days)
    checkpoint_root(spark)
    batch, fetches = P.cdr_batches(lnd, L.page_facts(lnd), now or dt.datetime.now())
    fetched = L.chosen_cdr_fetch(fetches).select("target_date").distinct()
    return M.refetch_diff(_t(spark, tables_dir, "raw_cdrs"), batch.checkpoint(), fetched)


def ingest_counts(spark, tables_dir, dates=None, now=None) -> DataFrame:
    return _prepared(spark, tables_dir, dates, now).counts


def key_violations(spark, tables_dir) -> DataFrame:
    out = None
    for name, key in TABLE_KEYS.items():
        required = ("state",) if name == "trust_state" else ()
        v = M.key_violations(_t(spark, tables_dir, name), name, key, required)
        out = v if out is None else out.unionByName(v)
    return out


def cdr_replace_day(spark, tables_dir, dates=None, now=None, warehouse=None) -> DataFrame:
    """Reload each date's calls from its latest complete fetch, in date
    order, skipping dates whose batch would break the key. Writes only the
    changed day partitions (the whole table into a new warehouse) and a
    report of the skipped dates; returns the new table."""
    wh = _warehouse(spark, tables_dir, warehouse)
    wh.adopt("raw_cdrs")
    inp = _prepared(spark, tables_dir, dates, now, wh.read("raw_cdrs"))
    rows, changed, no_date = M.cdr_apply(
        wh.read("raw_cdrs"), inp.batch, inp.accepted,
        read_days=lambda days, none: wh.read_days("raw_cdrs", [*days, None] if none else days),
    )
    wh.write_days("raw_cdrs", rows, [*changed, None] if no_date else changed)
    P.report_rejected(spark, wh, inp.rejected)
    return wh.read("raw_cdrs")


def _queue_rows(spark, tables_dir, dates, now):
    days = _all_landing_dates(spark, tables_dir, dates)
    return P.queue_inputs(
        spark, _landing(spark, tables_dir), _t(spark, tables_dir, "queue_config"), days,
        now or dt.datetime.now(),
    )


def queue_stats_replace(spark, tables_dir, dates=None, now=None, warehouse=None) -> DataFrame:
    """Replace each reloaded queue's statistics of the day with its latest
    usable landed report (weekly rows starting that day go too)."""
    wh = _warehouse(spark, tables_dir, warehouse)
    wh.adopt("raw_queue_stats")
    stats_rows, _ = _queue_rows(spark, tables_dir, dates, now)
    days = P.days_of(stats_rows, "date_start")
    new = M.queue_stats_replace(wh.read_days("raw_queue_stats", days), stats_rows)
    wh.write_days("raw_queue_stats", new, days)
    return wh.read("raw_queue_stats")


def queue_splits_upsert(spark, tables_dir, dates=None, now=None, warehouse=None) -> DataFrame:
    """Upsert day-grain volumes from the latest usable split reports."""
    wh = _warehouse(spark, tables_dir, warehouse)
    wh.adopt("raw_queue_splits")
    writes = M.split_writes(_queue_rows(spark, tables_dir, dates, now)[1])
    days = P.days_of(writes, "interval_ts")
    new = M.queue_splits_upsert(wh.read_days("raw_queue_splits", days), writes)
    wh.write_days("raw_queue_splits", new, days)
    return wh.read("raw_queue_splits")


def tables_compact(spark, tables_dir, warehouse=None) -> DataFrame:
    """Rewrite the stored call and queue tables by date, losing no row."""
    return T.tables_compact(spark, _warehouse(spark, tables_dir, warehouse))


def trust_seed(spark, tables_dir, now=None, warehouse=None) -> DataFrame:
    wh = _warehouse(spark, tables_dir, warehouse)
    wh.write("trust_state", M.trust_seed(wh.read("trust_state"), now or dt.datetime.now()))
    return wh.read("trust_state")


def _fresh_verdicts(spark, tables_dir, wh, dates, threshold, numbers):
    """Verdicts on the tables of the warehouse, reading only the days judged."""
    days = _all_landing_dates(spark, tables_dir, dates)
    board = K.kpi_for_date(
        wh.read_days("raw_cdrs", days), wh.read("raw_queue_splits"), wh.read("raw_queue_stats"), days, numbers
    )
    return V.validate_days(V.date_frame(spark, days), board, threshold)


def validation_upsert(
    spark, tables_dir, dates=None, threshold=DEFAULT_DRIFT_THRESHOLD, numbers=DEFAULT_NUMBERS,
    warehouse=None,
) -> DataFrame:
    wh = _warehouse(spark, tables_dir, warehouse)
    verdicts = _fresh_verdicts(spark, tables_dir, wh, dates, threshold, numbers)
    wh.write("validation_days", M.validation_upsert(wh.read("validation_days"), verdicts))
    return wh.read("validation_days")


def week_approval(spark, tables_dir, now=None, warehouse=None) -> DataFrame:
    """Which weeks are fully accepted. The latest one lifts the trust block if nothing speaks against it."""
    wh = _warehouse(spark, tables_dir, warehouse)
    checkpoint_root(spark)
    weeks = AP.week_approval(wh.read("validation_days"), wh.read("trust_state")).checkpoint()
    if not weeks.where("releases").isEmpty():
        wh.write("trust_state", AP.trust_release(wh.read("trust_state"), weeks, now or dt.datetime.now()))
    return weeks.drop("last_signoff")


def trust_block(
    spark, tables_dir, dates=None, now=None, threshold=DEFAULT_DRIFT_THRESHOLD,
    numbers=DEFAULT_NUMBERS, warehouse=None,
) -> DataFrame:
    wh = _warehouse(spark, tables_dir, warehouse)
    verdicts = _fresh_verdicts(spark, tables_dir, wh, dates, threshold, numbers)
    wh.write("trust_state", M.trust_block(wh.read("trust_state"), verdicts, now or dt.datetime.now()))
    return wh.read("trust_state")


def daily_load(
    spark, tables_dir, dates=None, numbers=DEFAULT_NUMBERS, threshold=DEFAULT_DRIFT_THRESHOLD,
    now=None, warehouse=None,
) -> DataFrame:
    """Load the landed days into the stored tables, then judge every date on
    the new tables; returns the verdicts."""
    wh = _warehouse(spark, tables_dir, warehouse)
    days = _all_landing_dates(spark, tables_dir, dates)
    return P.run_load(spark, wh, days, numbers, threshold, now, point_in_time=False).verdicts


def backfill_load(
    spark, tables_dir, dates=None, numbers=DEFAULT_NUMBERS, threshold=DEFAULT_DRIFT_THRESHOLD,
    now=None, warehouse=None,
) -> DataFrame:
    """Load many landed days in one job with the tables and verdicts of
    loading them one day at a time in date order."""
    wh = _warehouse(spark, tables_dir, warehouse)
    days = _all_landing_dates(spark, tables_dir, dates)
    return P.run_load(spark, wh, days, numbers, threshold, now, point_in_time=True).verdicts


def load_rollback(
    spark, tables_dir, dates=None, undo_from: dt.date = UNDO_FROM, numbers=DEFAULT_NUMBERS,
    threshold=DEFAULT_DRIFT_THRESHOLD, now=None, warehouse=None,
) -> DataFrame:
    """Load the landed days, then undo the loads of ``undo_from`` and later dates:
    all stored tables go back to what they were before. Returns the stored calls."""
    wh = _warehouse(spark, tables_dir, warehouse)
    days = _all_landing_dates(spark, tables_dir, dates)
    P.run_load(spark, wh, days, numbers, threshold, now, point_in_time=True)
    take_back(wh, undo_from)
    return wh.read("raw_cdrs")


def tables_init(spark, tables_dir, warehouse=None, now=None) -> DataFrame:
    """Create the six tables (layout of those in ``tables_dir``) in a
    warehouse that lacks them, seed trust, and return the column layout."""
    layouts = {n: file_layout(spark, tables_dir, n) for n in STORED_TABLES}
    return T.tables_init(spark, warehouse or fresh_folder(spark, "warehouse"), layouts, now)


def queue_bootstrap(spark, tables_dir, now=None, whole_word=False, warehouse=None) -> DataFrame:
    """Discover and label queues from landed catalogue responses and upsert
    them into queue_config; records without an id are written to a report
    folder. Returns the new queue_config."""
    wh = _warehouse(spark, tables_dir, warehouse)
    new, no_id = T.queue_bootstrap(spark, wh, now, whole_word)
    no_id.write.mode("append").parquet(f"{wh.root}/_reports/queues_without_id")
    return new


# --- Streams -----------------------------------------------------------------------


def _folder(spark, given, purpose):
    return given or fresh_folder(spark, purpose)


def hourly_calls_stream(spark, tables_dir, output=None, checkpoint=None, numbers=DEFAULT_NUMBERS):
    """Hourly monitored-call counts kept current as call files arrive; runs
    until the files present are consumed and returns the output table."""
    out, ck = _folder(spark, output, "hourly"), _folder(spark, checkpoint, "hourly-ckpt")
    S.hourly_calls_stream(S.table_stream(spark, tables_dir, "raw_cdrs"), out, ck, numbers).awaitTermination()
    return spark.read.parquet(out)


def kpi_daily_stream(spark, tables_dir, output=None, checkpoint=None, numbers=DEFAULT_NUMBERS):
    """The daily board kept current as call and queue files arrive."""
    out, ck = _folder(spark, output, "board"), _folder(spark, checkpoint, "board-ckpt")
    q = S.kpi_daily_stream(
        S.table_stream(spark, tables_dir, "raw_cdrs"),
        S.table_stream(spark, tables_dir, "raw_queue_splits"),
        S.table_stream(spark, tables_dir, "raw_queue_stats"),
        out,
        ck,
        numbers,
    )
    q.awaitTermination()
    return spark.read.parquet(out)


def landing_health_stream(spark, tables_dir, output=None, checkpoint=None):
    """Pages, copies, unusable pages and fetches per endpoint and date,
    kept current as landing files arrive."""
    out, ck = _folder(spark, output, "health"), _folder(spark, checkpoint, "health-ckpt")
    S.landing_health_stream(S.table_stream(spark, tables_dir, "api_landing"), out, ck).awaitTermination()
    return S.landing_health_result(out, spark)


def incremental_ingest(
    spark, tables_dir, warehouse=None, checkpoint=None, numbers=DEFAULT_NUMBERS,
    threshold=DEFAULT_DRIFT_THRESHOLD, now=None,
):
    """The daily load run continuously over landing files as they arrive;
    returns the verdicts once the files present are consumed."""
    wh = _folder(spark, warehouse, "warehouse")
    ck = _folder(spark, checkpoint, "ingest-ckpt")
    q = S.incremental_ingest(
        spark,
        S.table_stream(spark, tables_dir, "api_landing"),
        wh,
        ck,
        seed=tables_dir,
        numbers=numbers,
        threshold=threshold,
        now=now or dt.datetime.now(),
    )
    q.awaitTermination()
    return S.incremental_verdicts(spark, wh)


def volume_forecast(spark, tables_dir, horizon_days: int = 28) -> DataFrame:
    """Daily volume forecast per queue label for the weeks after the stored
    history (trend plus weekday effect, with a band)."""
    return FC.volume_forecast(_t(spark, tables_dir, "raw_queue_splits"), horizon_days)


def queue_stats_weekly_check(spark, tables_dir) -> DataFrame:
    """Multi-day queue statistics rows against the sum of their one-day rows."""
    return Q.queue_stats_weekly_check(_t(spark, tables_dir, "raw_queue_stats"))


def signoff_backlog(spark, tables_dir) -> DataFrame:
    """Review or failed days still missing a sign-off."""
    return V.signoff_backlog(_t(spark, tables_dir, "validation_days"))
