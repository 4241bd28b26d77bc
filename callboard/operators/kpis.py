"""The daily KPI board and the reports built on it.

Each side is aggregated to one row per date before the two left joins, so
the joins are date-to-date (at most one row each) and their inputs are tiny
whatever the size of the fact tables: adaptive execution sees the real size
of the aggregated sides and broadcasts them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions import pct, rnd
from callboard.operators import calls as C
from callboard.operators import queues as Q
from callboard.settings import DEFAULT_NUMBERS

def join_queue_volumes(totals: DataFrame, volumes: DataFrame) -> DataFrame:
    """Attach KPIs 3 to 5 to the call totals, 0 when a date has no queue
    rows. Dates with queue rows but no calls are dropped (left join)."""
    j = totals.join(volumes, "call_date", "left")
    return j.select(
        *[c for c in j.columns if c not in ("kpi3_english", "kpi4_french", "kpi5_ai")],
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("kpi3_english", "kpi4_french", "kpi5_ai")
        ],
    )


def join_queue_stats(daily: DataFrame, talk: DataFrame) -> DataFrame:
    """Attach queue-side abandons (0 when unmatched) and talk times."""
    j = daily.join(talk, "call_date", "left")
    return j.withColumn(
        "kpi2_dropped_queue", F.coalesce(F.col("kpi2_dropped_queue"), F.lit(0)).cast("bigint")
    )


def kpi6_pct_dropped() -> F.Column:
    """KPI 6: CDR abandons as a percentage of monitored calls."""
    return pct(F.col("kpi2_dropped_cdr"), F.col("kpi1_total_incoming")).alias("kpi6_pct_dropped")


def kpi7_queue_share(label_col: str, name: str) -> F.Column:
    """KPI 7: one label's queue volume as a percentage of monitored calls
    (the base is calls, so the shares need not add up to 100)."""
    return pct(F.col(label_col), F.col("kpi1_total_incoming")).alias(name)


def kpi8_talk_minutes(seconds_col: str, name: str) -> F.Column:
    """KPI 8: talk seconds in minutes, 0 when missing."""
    return rnd(F.coalesce(F.col(seconds_col), F.lit(0)).cast("double") / F.lit(60.0), 2).alias(name)


def queue_offered() -> F.Column:
    return F.col("kpi3_english") + F.col("kpi4_french") + F.col("kpi5_ai")


def reconciliation_drift() -> F.Column:
    """|calls - queue volume| as a percentage of calls."""
    n = F.col("kpi1_total_incoming")
    return pct(F.abs(n - queue_offered()), n).alias("reconciliation_drift_pct")


def assemble_board(
    totals: DataFrame, volumes: DataFrame, talk: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join the per-date call totals, queue volumes and queue statistics and
    derive the shares, talk minutes and drift. ``keep`` names extra columns
    of ``totals`` to carry through."""
    joined = join_queue_stats(join_queue_volumes(totals, volumes), talk)
    return joined.select(
        "call_date",
        F.col("kpi1_total_incoming").cast("bigint").alias("kpi1_total_incoming"),
        F.col("kpi2_dropped_cdr").cast("bigint").alias("kpi2_dropped_cdr"),
        "kpi2_dropped_queue",
        "kpi3_english",
        "kpi4_french",
        "kpi5_ai",
        kpi6_pct_dropped(),
        kpi7_queue_share("kpi3_english", "kpi7_pct_english"),
        kpi7_queue_share("kpi4_french", "kpi7_pct_french"),
        kpi7_queue_share("kpi5_ai", "kpi7_pct_ai"),
        kpi8_talk_minutes("kpi8_talk_english_sec", "kpi8_avg_min_english"),
        kpi8_talk_minutes("kpi8_talk_french_sec", "kpi8_avg_min_french"),
        kpi8_talk_minutes("kpi8_talk_ai_sec", "kpi8_avg_min_ai"),
        queue_offered().cast("bigint").alias("queue_offered_total"),
        reconciliation_drift(),
        *keep,
    )


def kpi_daily(
    cdrs: DataFrame,
    splits: DataFrame,
    stats: DataFrame,
    numbers: Sequence[str] = DEFAULT_NUMBERS,
) -> DataFrame:
    """The 16-column daily board, one row per date with monitored calls."""
    totals = C.cdr_totals(C.logical_calls(cdrs, numbers))
    volumes = Q.queue_volume_pivot(splits)
    talk = Q.stats_pivot(Q.queue_stats_daily(stats))
    return assemble_board(totals, volumes, talk)


def restrict_to_dates(
    cdrs: DataFrame, splits: DataFrame, stats: DataFrame, dates: Sequence[dt.date]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Filter the three board inputs to ``dates`` on their own date columns.

    The optimizer pushes a filter on the board's ``call_date`` only into the
    call side, so each input is filtered here. A time-range bound on the raw
    timestamp reaches the Parquet scan (row-group skipping); the exact date
    test follows it."""
    days = sorted(set(dates))
    if not days:
        empty = F.lit(False)
        return cdrs.where(empty), splits.where(empty), stats.where(empty)
    lo = F.lit(dt.datetime.combine(days[0], dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(days[-1] + dt.timedelta(days=1), dt.time())).cast(
        "timestamp_ntz"
    )
    lit_days = [F.lit(d) for d in days]

    def by_ts(df: DataFrame, c: str) -> DataFrame:
        ts = F.col(c)
        return df.where((ts >= lo) & (ts < hi)).where(F.to_date(ts).isin(lit_days))

    return (
        by_ts(cdrs, "start_time"),
        by_ts(splits, "interval_ts"),
        stats.where(F.col("date_start").isin(lit_days)),
    )


def kpi_for_date(
    cdrs: DataFrame,
    splits: DataFrame,
    stats: DataFrame,
    dates: Sequence[dt.date],
    numbers: Sequence[str] = DEFAULT_NUMBERS,
) -> DataFrame:
    """Board rows for ``dates``; a date without calls gives no row. Equal to
    the board filtered on the dates, at the cost of reading only them."""
    c, s, t = restrict_to_dates(cdrs, splits, stats, dates)
    return kpi_daily(c, s, t, numbers)


def kpi_monthly_summary(board: DataFrame) -> DataFrame:
    """Monthly sums of the board with abandon share and drift recomputed on
    the monthly totals (not averaged from daily percentages)."""
    m = board.groupBy(F.trunc("call_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        *[
            F.sum(c).cast("bigint").alias(c)
            for c in (
                "kpi1_total_incoming",
                "kpi2_dropped_cdr",
                "kpi2_dropped_queue",
                "kpi3_english",
                "kpi4_french",
                "kpi5_ai",
                "queue_offered_total",
            )
        ],
    )
    n = F.col("kpi1_total_incoming")
    return m.select(
        "*",
        pct(F.col("kpi2_dropped_cdr"), n).alias("pct_dropped"),
        pct(F.abs(n - F.col("queue_offered_total")), n).alias("drift_pct"),
    )


def business_hours_board(
    cdrs: DataFrame,
    splits: DataFrame,
    stats: DataFrame,
    numbers: Sequence[str] = DEFAULT_NUMBERS,
) -> DataFrame:
    """The daily board with ``business_calls``, the calls within business hours."""
    totals = C.logical_calls(cdrs, numbers).groupBy("call_date").agg(
        F.count(F.lit(1)).alias("kpi1_total_incoming"),
        F.count_if(F.col("is_abandoned")).alias("kpi2_dropped_cdr"),
        F.count_if(C.business_hours_flag()).alias("business_calls"),
    )
    volumes = Q.queue_volume_pivot(splits)
    talk = Q.stats_pivot(Q.queue_stats_daily(stats))
    return assemble_board(totals, volumes, talk, keep=["business_calls"])


def after_hours_drift(
    cdrs: DataFrame,
    splits: DataFrame,
    stats: DataFrame,
    numbers: Sequence[str] = DEFAULT_NUMBERS,
) -> DataFrame:
    """Board dates with calls split into business and after hours, and the
    drift of queue volume against business-hours calls alone (queue reports
    only cover business hours, so after-hours calls show up as drift)."""
    board = business_hours_board(cdrs, splits, stats, numbers)
    b = F.col("business_calls")
    return board.select(
        "call_date",
        "kpi1_total_incoming",
        b.alias("business_calls"),
        (F.col("kpi1_total_incoming") - b).alias("after_hours_calls"),
        "queue_offered_total",
        "reconciliation_drift_pct",
        pct(F.abs(b - F.col("queue_offered_total")), b).alias("business_drift_pct"),
    )
