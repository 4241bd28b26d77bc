"""Loading landed API responses into the stored tables, then judging days.

``daily_load`` and ``backfill_load`` share one plan:

1. Read the landing rows of the requested dates (a pushed-down filter on
   ``target_date``) and derive compact page facts; set unusable pages aside
   in a quarantine folder.
2. Per date, pick the latest complete CDR fetch and normalise its records
   into the day's batch; decide, in date order, which batches keep the
   ``cdr_id`` key intact (see ``callboard.operators.merge``).
3. Per planned statistics and splits request, pick the latest usable fetch
   and normalise it; skipped requests leave stored rows alone.
4. Keep what the load derived (``Inputs``) in the warehouse, so that it can be applied again.
5. Compute the changed days set-based, judge the dates, upsert the verdicts
   and block trust on an invariant failure. All tables change together or not at all.

The two jobs differ only in which state a verdict reads: ``daily_load``
judges every date on the final tables; ``backfill_load`` judges each date
as it stood right after that date loaded, which equals running
``daily_load`` one date at a time in ascending order.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.operators import kpis as K
from callboard.operators import merge as M
from callboard.operators import normalize as N
from callboard.operators import requests as R
from callboard.operators import validation as V
from callboard.session import checkpoint_root
from callboard.settings import DEFAULT_DRIFT_THRESHOLD, DEFAULT_NUMBERS
from callboard.sources import landing as L
from callboard.sources.schemas import TABLE_KEYS
from callboard.sources.tables import Warehouse, at_once


log = logging.getLogger(__name__)

#: The tables that a load changes.
LOADED = ("raw_cdrs", "raw_queue_stats", "raw_queue_splits", "validation_days", "trust_state")


class _Steps:
    """Logs the wall-clock time of each step of a load."""

    def __init__(self) -> None:
        self.t = time.perf_counter()

    def __call__(self, what: str) -> None:
        now = time.perf_counter()
        log.info("load step %s took %.2fs", what, now - self.t)
        self.t = now


@dataclass
class LoadInputs:
    """Everything a load derives from the landing table before writing."""

    dates: list[dt.date]
    facts: DataFrame
    cdr_fetches: DataFrame
    batch: DataFrame
    accepted: list[dt.date]
    rejected: list[dt.date]
    plan: DataFrame
    requests: DataFrame
    stats_rows: DataFrame
    split_rows: DataFrame
    counts: DataFrame


@dataclass
class Inputs:
    """What a load applies to the tables: for each date in ascending order, the calls of its batch
    (if ``accepted``), its queue statistics and its queue volumes."""

    dates: list[dt.date]
    accepted: list[dt.date]
    batch: DataFrame
    stats_rows: DataFrame
    split_writes: DataFrame
    folder: str


@dataclass
class LoadResult:
    verdicts: DataFrame
    rejected_dates: list[dt.date]
    quarantine_path: str
    counts: DataFrame


def cut(df: DataFrame, _name: str) -> DataFrame:
    return df.checkpoint(eager=True)


def kept(spark: SparkSession, folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """Stores results as Parquet tables under ``folder``."""
    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    return keep


def landing_for(landing: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Landing rows of the given target dates, catalogue rows left out."""
    lits = [F.lit(d) for d in sorted(set(dates))]
    return landing.where(F.col("endpoint").isin("cdrs", "stats", "splits")).where(
        F.col("target_date").isin(lits) if lits else F.lit(False)
    )


def cdr_batches(landing: DataFrame, facts: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The normalised records of each date's latest complete CDR fetch,
    plus the per-fetch completeness table."""
    fetches = L.cdr_fetch_complete(facts)
    chosen = L.chosen_cdr_fetch(fetches).select("fetch_id")
    pages = landing.where(F.col("endpoint") == "cdrs").join(chosen, "fetch_id", "left_semi")
    batch = M.with_start_date(N.cdr_normalize(L.cdr_page_records(pages), now))
    return batch, fetches


def parsed_landing(landing: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Landing rows of ``dates`` with their bodies parsed, kept for the
    several outputs that read them so each body is parsed once."""
    return L.parsed(landing_for(landing, dates)).persist(StorageLevel.MEMORY_AND_DISK)


def prepare_queues(
    spark: SparkSession,
    lnd: DataFrame,
    facts: DataFrame,
    queue_config: DataFrame,
    dates: Sequence[dt.date],
    now: dt.datetime,
    keep: Callable[[DataFrame, str], DataFrame] = cut,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Request plan, fetch choice, and the normalised statistics and split
    rows of the chosen fetches."""
    plan = R.ingest_plan(spark, dates, queue_config)
    requests = R.skip_failed_fetches(plan, L.fetch_choice(facts))
    chosen = requests.where(~F.col("skipped")).select("fetch_id")
    stats_rows = keep(N.queue_stats_normalize(
        L.stats_records(lnd).join(chosen, "fetch_id", "left_semi"), queue_config, now
    ), "stats_rows")
    split_recs = L.plain_list_records(lnd, "splits").join(chosen, "fetch_id", "left_semi")
    split_rows = keep(N.queue_splits_normalize(split_recs, queue_config, now), "split_rows")
    return plan, requests, stats_rows, split_rows


def queue_inputs(
    spark: SparkSession,
    landing: DataFrame,
    queue_config: DataFrame,
    dates: Sequence[dt.date],
    now: dt.datetime,
) -> tuple[DataFrame, DataFrame]:
    """Only the queue-report side of a load: statistics and split rows."""
    checkpoint_root(spark)
    days = sorted(set(dates))
    lnd = parsed_landing(landing.where(F.col("endpoint").isin("stats", "splits")), days)
    facts = L.page_facts(lnd).checkpoint(eager=True)
    _, _, stats_rows, split_rows = prepare_queues(spark, lnd, facts, queue_config, days, now)
    lnd.unpersist()
    return stats_rows, split_rows


def prepare(
    spark: SparkSession,
    landing: DataFrame,
    stored_cdrs: DataFrame,
    queue_config: DataFrame,
    dates: Sequence[dt.date],
    now: dt.datetime,
    keep: Callable[[DataFrame, str], DataFrame] = cut,
) -> LoadInputs:
    """Read the landed responses of ``dates``. ``keep`` stores a result under a name and returns it
    as stored; the default is a checkpoint."""
    checkpoint_root(spark)
    step = _Steps()
    days = sorted(set(dates))
    lnd = parsed_landing(landing, days)
    facts = L.page_facts(lnd).checkpoint(eager=True)
    step("page facts")
    batch, fetches = cdr_batches(lnd, facts, now)
    batch = keep(batch, "batch")
    step("call batches")
    (accepted, rejected), (plan, requests, stats_rows, split_rows) = at_once(
        lambda: M.resolve_cdr_dates(stored_cdrs, batch),
        lambda: prepare_queues(spark, lnd, facts, queue_config, days, now, keep),
    )
    lnd.unpersist()
    step("key decisions and queue reports")
    counts = ingest_counts(plan, requests, fetches, batch, split_rows, rejected)
    return LoadInputs(
        days, facts, fetches, batch, accepted, rejected, plan, requests, stats_rows, split_rows,
        counts,
    )


def ingest_counts(
    plan: DataFrame,
    requests: DataFrame,
    fetches: DataFrame,
    batch: DataFrame,
    split_rows: DataFrame,
    rejected: Sequence[dt.date],
) -> DataFrame:
    """Records received and rows loaded per planned request."""
    chosen_cdr = L.chosen_cdr_fetch(fetches).select(
        "target_date", F.col("records").alias("_cdr_received")
    )
    batch_dates = batch.select("target_date").distinct().withColumn("_has_batch", F.lit(True))
    split_counts = split_rows.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("_recv"),
        F.countDistinct("interval_ts").alias("_loaded"),
    )
    req = requests.join(split_counts, "fetch_id", "left")
    cdr_plan = (
        plan.where(F.col("endpoint") == "cdrs")
        .join(chosen_cdr, "target_date", "left")
        .join(batch_dates, "target_date", "left")
    )
    rej = [F.lit(d) for d in rejected]
    bad = F.col("target_date").isin(rej) if rej else F.lit(False)
    received = F.coalesce(F.col("_cdr_received"), F.lit(0))
    cdr = cdr_plan.select(
        "target_date",
        "endpoint",
        "queue_id",
        received.cast("bigint").alias("received"),
        F.when(bad, F.lit(0)).otherwise(received).cast("bigint").alias("loaded"),
    )
    skipped = F.col("skipped")
    feeds = req.select(
        "target_date",
        "endpoint",
        "queue_id",
        F.when(skipped, F.lit(0))
        .when(F.col("endpoint") == "stats", F.lit(1))
        .otherwise(F.coalesce(F.col("_recv"), F.lit(0)))
        .cast("bigint")
        .alias("received"),
        F.when(skipped, F.lit(0))
        .when(F.col("endpoint") == "stats", F.lit(1))
        .otherwise(F.coalesce(F.col("_loaded"), F.lit(0)))
        .cast("bigint")
        .alias("loaded"),
    )
    return cdr.unionByName(feeds)


def run_load(
    spark: SparkSession,
    wh: Warehouse,
    dates: Sequence[dt.date],
    numbers: Sequence[str] = DEFAULT_NUMBERS,
    threshold: float = DEFAULT_DRIFT_THRESHOLD,
    now: dt.datetime | None = None,
    point_in_time: bool = False,
    landing: DataFrame | None = None,
) -> LoadResult:
    """Load and judge ``dates``; ``point_in_time`` judges each date as it
    stood right after it loaded (backfill), else on the final tables.

    The landed responses come from the warehouse unless given."""
    now = now or dt.datetime.now()
    run = uuid.uuid4().hex
    step = _Steps()
    wh.adopt(*LOADED)
    step("own tables")
    folder = f"_loads/{run}"
    inp = prepare(
        spark, wh.read("api_landing") if landing is None else landing, wh.read("raw_cdrs"), wh.read("queue_config"),
        dates, now, kept(spark, f"{wh.root}/{folder}"),
    )
    quarantine = f"{wh.root}/_quarantine/run-{run}"
    counts = f"{wh.root}/_reports/ingest_counts/run-{run}"
    inputs = Inputs(inp.dates, inp.accepted, inp.batch, inp.stats_rows, M.split_writes(inp.split_rows), folder)
    verdicts, *_ = at_once(
        lambda: apply_load(wh, inputs, numbers, threshold, now, point_in_time),
        lambda: L.quarantine_from_facts(inp.facts).write.parquet(quarantine),
        lambda: inp.counts.write.parquet(counts),
        lambda: report_rejected(spark, wh, inp.rejected),
    )
    return LoadResult(verdicts, inp.rejected, quarantine, spark.read.parquet(counts))


def apply_load(
    wh: Warehouse,
    inputs: Inputs,
    numbers: Sequence[str],
    threshold: float,
    now: dt.datetime,
    point_in_time: bool,
) -> DataFrame:
    """Change the tables and judge the dates, as one change of the warehouse.

    Only the days that the load touches are read and written."""
    step = _Steps()
    days, batch, writes = inputs.dates, inputs.batch, inputs.split_writes
    read_calls = lambda some, no_date=False: wh.read_days("raw_cdrs", [*some, None] if no_date else some)
    stats_days, split_days = at_once(
        lambda: days_of(inputs.stats_rows, "date_start"), lambda: days_of(writes, "interval_ts"))
    touched = {"raw_queue_stats": stats_days, "raw_queue_splits": split_days}
    before = {name: wh.read_days(name, {*days, *touched.get(name, ())}) for name in LOADED[:3]}
    calls, changed, no_date = M.cdr_apply(before["raw_cdrs"], batch, inputs.accepted, read_days=read_calls)
    touched["raw_cdrs"] = [*changed, None] if no_date else changed
    new = {
        "raw_cdrs": calls,
        "raw_queue_stats": M.queue_stats_replace(
            wh.read_days("raw_queue_stats", touched["raw_queue_stats"]), inputs.stats_rows.drop("fetch_id")),
        "raw_queue_splits": M.queue_splits_upsert(wh.read_days("raw_queue_splits", touched["raw_queue_splits"]), writes),
    }
    with wh.changing() as change:
        held = dict(change.moves)
        at_once(*[partial(wh.write_days, name, new[name], touched[name]) for name in new if touched[name]])
        step("write changed days")
        stats, splits = (wh.read_days(n, {*days, *touched[n]}) for n in ("raw_queue_stats", "raw_queue_splits"))
        if point_in_time:
            board_calls = M.cdr_rows_at_load(before["raw_cdrs"], batch, inputs.accepted)
            board_splits = M.splits_at_load(before["raw_queue_splits"], writes)
        else:
            board_calls, board_splits = wh.read_days("raw_cdrs", days), splits
        board = K.kpi_for_date(board_calls, board_splits, stats, days, numbers)
        verdicts = V.validate_days(V.date_frame(wh.spark, days), board, threshold).checkpoint(eager=True)
        step("verdicts")
        judged = {
            "validation_days": M.validation_upsert(wh.read("validation_days"), verdicts),
            "trust_state": M.trust_block(wh.read("trust_state"), verdicts, now),
        }
        check_keys({"raw_queue_stats": stats, "raw_queue_splits": splits, **judged})
        step("key checks")
        at_once(*[partial(wh.write, name, rows) for name, rows in judged.items()])
        change.note["load"] = {
            "dates": [str(d) for d in days], "accepted": [str(d) for d in inputs.accepted], "inputs": inputs.folder,
            "now": now.isoformat(), "numbers": list(numbers), "threshold": threshold, "point_in_time": point_in_time,
            "before": wh.replaced_by(change, held),
        }
    step("write verdicts")
    return verdicts


def days_of(df: DataFrame, column: str) -> list[dt.date]:
    """The distinct dates of a column (bounded by the calendar)."""
    return [r[0] for r in df.select(F.to_date(column)).distinct().collect()]


class KeyViolation(ValueError):
    """New table contents that repeat a key or leave a key or required
    value NULL; the load stops before writing."""


def check_keys(tables: dict[str, DataFrame]) -> None:
    """Raise when any of the new table contents breaks its key (one job)."""
    found = None
    for name, df in tables.items():
        required = ("state",) if name == "trust_state" else ()
        v = M.key_violations(df, name, TABLE_KEYS[name], required)
        found = v if found is None else found.unionByName(v)
    bad = found.limit(5).collect() if found is not None else []
    if bad:
        raise KeyViolation(f"new contents would break a key: {[tuple(r) for r in bad]}")


def report_rejected(spark: SparkSession, wh: Warehouse, rejected: Sequence[dt.date]) -> None:
    """Append the dates whose batch was refused (it would break the cdr_id
    key) to the warehouse's report folder."""
    V.date_frame(spark, rejected).select(
        F.col("call_date").alias("target_date"), F.lit("cdr_id key").alias("reason")
    ).write.mode("append").parquet(f"{wh.root}/_reports/rejected_cdr_dates")
