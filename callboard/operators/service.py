"""How fast calls were answered, and how busy those who answered them were."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.operators.capacity import ANSWER_SECONDS, SERVICE_LEVEL, call_end
from callboard.settings import DEFAULT_NUMBERS


def seconds_between(start: F.Column, end: F.Column) -> F.Column:
    """Seconds from one wall-clock time to another, with fractions."""
    return (end - start).cast("interval second").cast("decimal(20,6)").cast("double")


def service_level_daily(calls: DataFrame, limit: float = ANSWER_SECONDS, target: float = SERVICE_LEVEL) -> DataFrame:
    """Per date: monitored calls, those answered and those answered within ``limit`` seconds, the waits
    that half and nine tenths of the answered calls don't exceed, how long callers waited before they gave
    up, and the hours whose share of calls answered in time is below ``target``.

    Calls are summed up by hour, and waits by length, before anything is sorted. So a date
    with any number of calls costs no more than its distinct waits."""
    answered = F.col("answer_time").isNotNull()

    def wait(end: str) -> F.Column:
        seconds = seconds_between(F.col("start_time"), F.col(end))
        return F.when(seconds < 0, F.lit(0.0)).otherwise(seconds)

    waits = calls.where(F.col("start_time").isNotNull()).select(
        "call_date", "call_hour", F.when(answered, wait("answer_time")).alias("wait"),
        F.when(F.col("is_abandoned"), wait("end_time")).alias("given_up"))
    hours = waits.groupBy("call_date", "call_hour").agg(
        F.count(F.lit(1)).alias("calls"), F.count("wait").alias("answered"), F.count_if(F.col("wait") <= limit).alias("in_time"),
        F.sum("given_up").alias("given_up"), F.count("given_up").alias("known"))
    days = hours.groupBy("call_date").agg(
        *[F.sum(c).alias(c) for c in ("calls", "answered", "in_time", "given_up", "known")],
        F.count_if(F.col("in_time") / F.col("calls") < target).alias("hours_below"))
    lengths = waits.where(F.col("wait").isNotNull()).groupBy("call_date", "wait").agg(F.count(F.lit(1)).alias("n"))
    up_to = F.sum("n").over(Window.partitionBy("call_date").orderBy("wait"))
    total = F.sum("n").over(Window.partitionBy("call_date"))
    typical = lengths.select("call_date", "wait", up_to.alias("up_to"), total.alias("total")).groupBy("call_date").agg(
        F.min(F.when(2 * F.col("up_to") >= F.col("total"), F.col("wait"))).alias("median_wait"),
        F.min(F.when(10 * F.col("up_to") >= 9 * F.col("total"), F.col("wait"))).alias("p90_wait"))
    return days.join(typical, "call_date", "left").select(
        "call_date", "calls", "answered", "in_time", (F.col("in_time") * 100 / F.col("calls")).alias("service_level_pct"),
        "median_wait", "p90_wait", F.try_divide("given_up", "known").alias("abandoned_wait"), "hours_below")


def agent_workload(cdrs: DataFrame, numbers: Sequence[str] = DEFAULT_NUMBERS) -> DataFrame:
    """Per extension and date on which it answered calls: the calls, those to the monitored numbers, their
    talk time, the seconds of the date with at least one call in progress, and the first and last answer.

    A call past midnight is cut into dates. Within a date, a call adds only the time
    after the latest end of the calls answered before it, so shared time counts once."""
    taken = cdrs.where(F.col("answer_time").isNotNull() & (F.col("user_extension") != "")).withColumn(
        "work_date", F.to_date("answer_time")).withColumn("end", call_end())
    midnight = lambda d: d.cast("timestamp_ntz")
    parts = (
        taken.where(F.col("end") > F.col("answer_time"))
        .select("user_extension", "answer_time", "end",
                F.explode(F.sequence("work_date", F.to_date("end"))).alias("work_date"))
        .groupBy("user_extension", "work_date", F.greatest("answer_time", midnight(F.col("work_date"))).alias("start"))
        .agg(F.max(F.least("end", midnight(F.date_add("work_date", 1)))).alias("end"))
    )
    before = Window.partitionBy("user_extension", "work_date").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    busy = (
        parts.withColumn("start", F.greatest("start", F.max("end").over(before)))
        .where(F.col("end") > F.col("start"))
        .groupBy("user_extension", "work_date").agg(F.sum(seconds_between(F.col("start"), F.col("end"))).alias("busy_seconds"))
    )
    return taken.groupBy("work_date", "user_extension").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("to_id").isin(list(numbers))).alias("monitored_calls"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("talk_seconds"),
        F.min("answer_time").alias("first_answer_at"),
        F.max("answer_time").alias("last_answer_at"),
    ).join(busy, ["work_date", "user_extension"], "left").select(
        "work_date", "user_extension", "calls", "monitored_calls", "talk_seconds",
        F.coalesce("busy_seconds", F.lit(0.0)).alias("busy_seconds"), "first_answer_at", "last_answer_at")
