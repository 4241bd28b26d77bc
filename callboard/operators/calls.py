"""Operators over stored call detail records (CDRs).

One CDR is one call. Monitored calls are those dialled to one of the
configured numbers (exact text match on ``to_id``); every KPI on the call
side starts from :func:`logical_calls`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions import day_name, day_of_week, rnd
from callboard.settings import BUSINESS_END, BUSINESS_START, DEFAULT_NUMBERS

def dnis_filter(cdrs: DataFrame, numbers: Sequence[str] = DEFAULT_NUMBERS) -> DataFrame:
    """Calls to the monitored dialled numbers (exact text). An ``IN`` list on
    a plain column, so it reaches the Parquet scan as a pushed filter."""
    return cdrs.where(F.col("to_id").isin(list(numbers)))


def abandoned_flag() -> F.Column:
    """Unanswered with zero duration; a NULL duration is not abandoned."""
    return F.coalesce(F.col("answer_time").isNull() & (F.col("duration") == 0), F.lit(False))


def call_time_parts(ts: str = "start_time") -> list[F.Column]:
    """Hour, date, weekday number (Sunday 0) and English weekday name."""
    return [
        F.hour(ts).cast("int").alias("call_hour"),
        F.to_date(ts).alias("call_date"),
        day_of_week(F.col(ts)).alias("day_of_week"),
        day_name(F.col(ts)).alias("day_name"),
    ]


def logical_calls(cdrs: DataFrame, numbers: Sequence[str] = DEFAULT_NUMBERS) -> DataFrame:
    """Monitored calls with the abandonment flag and time parts; the two
    ingestion columns are left out."""
    return dnis_filter(cdrs, numbers).select(
        "cdr_id",
        "to_id",
        "start_time",
        "answer_time",
        "end_time",
        "duration",
        "caller_name",
        "user_extension",
        abandoned_flag().alias("is_abandoned"),
        *call_time_parts(),
    )


def cdr_totals(calls: DataFrame) -> DataFrame:
    """KPI 1 (monitored calls) and KPI 2 from CDRs (abandoned) per date."""
    return calls.groupBy("call_date").agg(
        F.count(F.lit(1)).alias("kpi1_total_incoming"),
        F.count_if(F.col("is_abandoned")).alias("kpi2_dropped_cdr"),
    )


def kpi10_hourly_duration(calls: DataFrame) -> DataFrame:
    """KPI 10: answered calls per date and hour, mean duration in minutes."""
    return (
        calls.where(F.col("answer_time").isNotNull())
        .groupBy("call_date", "call_hour")
        .agg(
            F.count(F.lit(1)).alias("call_count"),
            rnd(F.avg("duration") / F.lit(60.0), 2).alias("avg_duration_min"),
        )
    )


def business_hours_flag(ts: str = "start_time") -> F.Column:
    """Whether the time of day lies in business hours, inclusive, fractions
    of a second after the last whole second included."""
    tod = F.date_format(F.col(ts), "HH:mm:ss")
    return (tod >= F.lit(BUSINESS_START)) & (tod <= F.lit(BUSINESS_END))


def hourly_call_counts(calls: DataFrame) -> DataFrame:
    """Calls, answers, abandons and answered talk seconds per date and hour."""
    answered = F.col("answer_time").isNotNull()
    return calls.groupBy("call_date", "call_hour").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(answered).alias("answered"),
        F.count_if(F.col("is_abandoned")).alias("abandoned"),
        F.coalesce(F.sum(F.when(answered, F.col("duration").cast("bigint"))), F.lit(0))
        .cast("bigint")
        .alias("talk_seconds"),
    )


def ingest_lateness(cdrs: DataFrame) -> DataFrame:
    """Per call date (all calls): rows, rows ingested two or more days after
    the call date, rows stored under another day's batch, distinct batches
    and the last ingestion time. Spots reloads and late deliveries."""
    call_date = F.to_date("start_time")
    due = F.to_timestamp_ntz(F.date_add(call_date, 2))
    expected_batch = F.concat(F.lit("daily-"), F.date_format(call_date, "yyyy-MM-dd"))
    batch = F.col("ingestion_batch")
    return (
        cdrs.select(
            call_date.alias("call_date"),
            F.coalesce(F.col("ingested_at") >= due, F.lit(False)).alias("late"),
            (batch.isNull() | ~F.coalesce(batch == expected_batch, F.lit(False))).alias(
                "off_batch"
            ),
            batch.alias("batch"),
            F.col("ingested_at"),
        )
        .groupBy("call_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("late").alias("late_rows"),
            F.count_if("off_batch").alias("off_batch_rows"),
            F.countDistinct("batch").alias("batches"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def approx_distinct_callers_daily(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct caller names per day (HyperLogLog++).

    ``rsd`` 0.01 keeps the estimate well inside 5% of the exact count while
    each day's sketch stays a few kilobytes, so the aggregate is map-side
    combined and never ships caller names through a shuffle."""
    return calls.groupBy("call_date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.approx_count_distinct("caller_name", rsd).alias("approx_callers"),
    )


def approx_duration_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of answered call durations per day.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    and merges partial summaries, so a day with a third of all calls costs
    no more memory than any other. Relative rank error is 1/accuracy."""
    qs = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (
        calls.where(F.col("answer_time").isNotNull() & F.col("duration").isNotNull())
        .groupBy("call_date")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("qs"))
        .select(
            "call_date",
            "n",
            F.col("qs")[0].cast("int").alias("p50"),
            F.col("qs")[1].cast("int").alias("p90"),
            F.col("qs")[2].cast("int").alias("p99"),
        )
    )
