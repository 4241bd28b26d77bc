"""Structured Streaming versions of the boards, the landing health view and
the daily load.

Every query reads Parquet files as they arrive (declared schema, no
inference), keeps its progress in a checkpoint folder given by the caller,
and writes its result through ``foreachBatch`` with writes that can be
repeated: a micro-batch re-run after a failure rewrites the same content,
so a restart from the checkpoint neither loses nor double-counts rows.

No watermark is used: late rows must still update their day or hour. The
state is one entry per date (or date and hour, or landed page), bounded by
the calendar and the landing volume rather than by the number of calls.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from callboard.functions import pct, rnd
from callboard.operators import calls as C
from callboard.operators import queues as Q
from callboard.plans import load as P
from callboard.plans.undo import take_back
from callboard.session import checkpoint_root
from callboard.settings import DEFAULT_DRIFT_THRESHOLD, DEFAULT_NUMBERS
from callboard.sources import landing as L
from callboard.sources.schemas import ALL_TABLES
from callboard.sources.tables import Warehouse, off_days, read_table, try_read_table


log = logging.getLogger(__name__)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    base_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or a glob)."""
    r = spark.readStream.schema(schema)
    if base_path:
        r = r.option("basePath", base_path)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def table_stream(spark: SparkSession, tables_dir: str, name: str, **kw) -> DataFrame:
    """Stream over table ``name`` of ``tables_dir``: the files of its folder,
    or the table's single file (matched by a glob rooted at the folder)."""
    if _is_folder_table(spark, tables_dir, name):
        return stream_files(spark, f"{tables_dir}/{name}.parquet", ALL_TABLES[name], **kw)
    return stream_files(
        spark, f"{tables_dir}/{name}.parque[t]", ALL_TABLES[name], base_path=tables_dir, **kw
    )


def _is_folder_table(spark: SparkSession, tables_dir: str, name: str) -> bool:
    df = try_read_table(spark, tables_dir, name)
    if df is None:
        return True
    files = df.inputFiles()
    prefix = f"{tables_dir.rstrip('/')}/{name}.parquet/"
    return any(prefix in f for f in files)


def _start(df: DataFrame, fn, checkpoint: str, mode: str, trigger: dict | None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


# --- Hourly call counts ---------------------------------------------------------


def hourly_calls_stream(
    cdrs: DataFrame,
    output: str,
    checkpoint: str,
    numbers: Sequence[str] = DEFAULT_NUMBERS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running calls, answers, abandons and answered talk seconds per date
    and hour of monitored calls; the output folder always holds the whole
    current table (at most 24 rows per date)."""
    counts = C.hourly_call_counts(C.logical_calls(cdrs, numbers))

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return _start(counts, write, checkpoint, "complete", trigger)


# --- Daily KPI board ------------------------------------------------------------

_FACT_SCHEMA = [
    ("call_date", "date"),
    ("calls", "bigint"),
    ("dropped", "bigint"),
    ("en", "bigint"),
    ("fr", "bigint"),
    ("ai", "bigint"),
    ("q_abandoned", "bigint"),
    ("t_en", "int"),
    ("t_fr", "int"),
    ("t_ai", "int"),
]


def _facts(**cols) -> list:
    return [
        (cols[n] if n in cols else F.lit(None)).cast(t).alias(n) for n, t in _FACT_SCHEMA
    ]


def board_facts(
    cdrs: DataFrame, splits: DataFrame, stats: DataFrame, numbers: Sequence[str]
) -> DataFrame:
    """The three inputs of the board as one stream of per-row facts with a
    common shape, so that one streaming aggregation per date builds it."""
    calls = C.logical_calls(cdrs, numbers).select(
        *_facts(
            call_date=F.col("call_date"),
            calls=F.lit(1),
            dropped=F.col("is_abandoned").cast("int"),
        )
    )

    def vol(label: str):
        return F.when(F.col("queue_label") == label, F.col("volume"))

    day = Q.day_splits(splits)
    vols = day.select(
        *_facts(
            call_date=F.to_date("interval_ts"), en=vol("english"), fr=vol("french"), ai=vol("ai")
        )
    ).where(F.col("call_date").isNotNull())

    def talk(label: str):
        return F.when(F.col("queue_label") == label, F.col("average_talk_time"))

    one_day = Q.queue_stats_daily(stats)
    st = one_day.select(
        *_facts(
            call_date=F.col("call_date"),
            q_abandoned=F.col("abandoned_calls"),
            t_en=talk("english"),
            t_fr=talk("french"),
            t_ai=talk("ai"),
        )
    ).where(F.col("call_date").isNotNull())
    return calls.unionByName(vols).unionByName(st)


def board_state(facts: DataFrame) -> DataFrame:
    return facts.groupBy("call_date").agg(
        F.sum("calls").alias("calls"),
        F.sum("dropped").alias("dropped"),
        F.sum("en").alias("en"),
        F.sum("fr").alias("fr"),
        F.sum("ai").alias("ai"),
        F.sum("q_abandoned").alias("q_abandoned"),
        F.max("t_en").alias("t_en"),
        F.max("t_fr").alias("t_fr"),
        F.max("t_ai").alias("t_ai"),
    )


def board_from_state(state: DataFrame) -> DataFrame:
    """The 16 board columns from the per-date state; dates without calls
    are not on the board."""
    n = F.col("calls")
    en = F.coalesce(F.col("en"), F.lit(0)).cast("bigint")
    fr = F.coalesce(F.col("fr"), F.lit(0)).cast("bigint")
    ai = F.coalesce(F.col("ai"), F.lit(0)).cast("bigint")
    offered = en + fr + ai

    def minutes(c: str):
        return rnd(F.coalesce(F.col(c), F.lit(0)).cast("double") / F.lit(60.0), 2)

    return state.where(F.col("calls") > 0).select(
        "call_date",
        n.cast("bigint").alias("kpi1_total_incoming"),
        F.col("dropped").cast("bigint").alias("kpi2_dropped_cdr"),
        F.coalesce(F.col("q_abandoned"), F.lit(0)).cast("bigint").alias("kpi2_dropped_queue"),
        en.alias("kpi3_english"),
        fr.alias("kpi4_french"),
        ai.alias("kpi5_ai"),
        pct(F.col("dropped"), n).alias("kpi6_pct_dropped"),
        pct(en, n).alias("kpi7_pct_english"),
        pct(fr, n).alias("kpi7_pct_french"),
        pct(ai, n).alias("kpi7_pct_ai"),
        minutes("t_en").alias("kpi8_avg_min_english"),
        minutes("t_fr").alias("kpi8_avg_min_french"),
        minutes("t_ai").alias("kpi8_avg_min_ai"),
        offered.alias("queue_offered_total"),
        pct(F.abs(n - offered), n).alias("reconciliation_drift_pct"),
    )


def kpi_daily_stream(
    cdrs: DataFrame,
    splits: DataFrame,
    stats: DataFrame,
    output: str,
    checkpoint: str,
    numbers: Sequence[str] = DEFAULT_NUMBERS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the daily board current as call records and queue reports
    arrive. One streaming aggregation keyed by date over the union of the
    three inputs; each trigger rewrites the board (one row per date)."""
    state = board_state(board_facts(cdrs, splits, stats, numbers))

    def write(batch: DataFrame, _batch_id: int) -> None:
        board_from_state(batch).write.mode("overwrite").parquet(output)

    return _start(state, write, checkpoint, "complete", trigger)


# --- Landing health ---------------------------------------------------------------


def landing_health_stream(
    landing: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per endpoint and target date: rows, distinct pages, duplicate copies,
    unusable pages, fetch attempts and the last fetch time.

    The stream is aggregated per landed page (update mode), so a copy landing
    late only raises that page's copy count. ``output`` is a warehouse with two tables: the distinct
    pages by target date, of which a trigger rewrites only the dates that got pages, and the summary. Both
    change together."""
    p = L.parsed(landing)
    pages = p.select(
        "fetch_id", "page_no", "endpoint", "target_date", L.page_reason().alias("reason"), "fetched_at"
    ).groupBy("fetch_id", "page_no").agg(
        F.first("endpoint").alias("endpoint"),
        F.first("target_date").alias("target_date"),
        F.first("reason").alias("reason"),
        F.count(F.lit(1)).alias("copies"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    spark = landing.sparkSession
    wh = Warehouse(spark, output)
    checkpoint_root(spark)

    def write(batch: DataFrame, _batch_id: int) -> None:
        wh.create("landed_pages", "landing_health")
        batch = batch.checkpoint()
        days = [r[0] for r in batch.select("target_date").distinct().collect()]
        old = wh.read_days("landed_pages", days).join(batch, ["fetch_id", "page_no"], "left_anti")
        with wh.changing():
            wh.write_days("landed_pages", old.unionByName(batch), days)
            fresh = wh.read_days("landed_pages", days).groupBy("endpoint", "target_date").agg(
                F.sum("copies").cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("pages"),
                (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
                F.count_if(F.col("reason").isNotNull()).alias("bad_pages"),
                F.countDistinct("fetch_id").alias("fetches"),
                F.max("last_fetched_at").alias("last_fetched_at"),
            )
            others = wh.read("landing_health").where(off_days(F.col("target_date"), days))
            wh.write("landing_health", others.unionByName(fresh))

    return _start(pages, write, checkpoint, "update", trigger)


def landing_health_result(output: str, spark: SparkSession) -> DataFrame:
    return read_table(spark, output, "landing_health")


# --- Incremental load ----------------------------------------------------------------


def incremental_ingest(
    spark: SparkSession,
    landing: DataFrame,
    warehouse: str,
    checkpoint: str,
    seed: str | None = None,
    numbers: Sequence[str] = DEFAULT_NUMBERS,
    threshold: float = DEFAULT_DRIFT_THRESHOLD,
    now: dt.datetime | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run the daily load continuously over landed responses read as a
    stream. Each trigger appends its rows to the warehouse's landing store, takes the tables back to what they
    were before the earliest of its dates was loaded, and loads from that date on. Usually that is a new date, and
    there is nothing to take back. A late page costs a reload of its date and the later ones.

    Pages of one fetch may arrive in different triggers; completeness is
    judged on all pages seen. Once everything is consumed the tables and
    verdicts equal a backfill over all landed dates. A trigger that runs again after a stop undoes
    its own load first."""
    wh = Warehouse(spark, warehouse, seed=seed)
    store = f"{wh.root}/_stream/api_landing.parquet"
    rows = landing.where(F.col("endpoint") != "queues")

    def load(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/batch={batch_id}")
        seen = read_table(spark, f"{wh.root}/_stream", "api_landing")
        new = _dates_of(spark.read.schema(seen.schema).parquet(f"{store}/batch={batch_id}"))
        if not new:
            return
        again = take_back(wh, new[0])
        days = _dates_of(seen.where(F.col("target_date") >= F.lit(new[0])))
        log.info("trigger %s: %s %d dates from %s on", batch_id, "reloading" if again else "loading", len(days), new[0])
        verdicts = P.run_load(spark, wh, days, numbers, threshold, now, point_in_time=True, landing=seen).verdicts
        wh.create("day_verdicts")
        wh.write("day_verdicts", wh.read("day_verdicts").where(off_days(F.col("call_date"), days)).unionByName(verdicts))

    return _start(rows, load, checkpoint, "append", trigger)


def _dates_of(landing: DataFrame) -> list[dt.date]:
    return sorted(
        r[0]
        for r in landing.where(F.col("target_date").isNotNull())
        .select("target_date")
        .distinct()
        .collect()
    )


def incremental_verdicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The verdict of every date loaded so far."""
    return read_table(spark, warehouse, "day_verdicts")
