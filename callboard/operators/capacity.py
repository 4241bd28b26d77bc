"""How many phone lines and agents the calls need."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERVICE_LEVEL = 0.8
ANSWER_SECONDS = 20


def call_end() -> F.Column:
    """The end of a call, or its talk time after the answer (or start)."""
    seconds = F.make_dt_interval(secs=F.coalesce("duration", F.lit(0)))
    return F.coalesce(F.col("end_time"), F.coalesce("answer_time", "start_time") + seconds)


def hour_start(c: str) -> F.Column:
    return F.to_date(c).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(c))


def peak_concurrent_calls(cdrs: DataFrame) -> DataFrame:
    """Per hour in which a call starts: its calls, the most calls in progress
    at once, and when that was first so.

    Starts and ends are summed up per moment first. The running count inside
    an hour then needs one row per moment, however many calls the hour has, and is
    added to what the hours before leave, which is one row per hour."""
    start, end = F.col("start_time"), F.col("end")
    lasts = end > start

    def change(at: F.Column, by: F.Column | int, calls: int = 0) -> F.Column:
        return F.struct(at.alias("at"), F.lit(by).cast("long").alias("change"), F.lit(calls).cast("long").alias("calls"))

    changes = F.array(
        change(hour_start("start_time"), 0), change(start, F.when(lasts, 1).otherwise(0), 1), change(F.when(lasts, end), -1))
    moments = (
        cdrs.where(start.isNotNull())
        .select("start_time", call_end().alias("end"))
        .select(F.inline(changes))
        .where(F.col("at").isNotNull())
        .groupBy("at")
        .agg(F.sum("change").alias("change"), F.sum("calls").alias("calls"))
        .withColumn("hour", hour_start("at"))
    )
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        moments.groupBy("hour")
        .agg(F.sum("change").alias("change"), F.sum("calls").alias("calls"))
        .select("hour", "calls", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("already"))
        .where(F.col("calls") > 0)
    )
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    peaks = (
        moments.select("hour", "at", so_far.alias("more"))
        .groupBy("hour")
        .agg(F.min(F.struct((-F.col("more")).alias("less"), "at")).alias("peak"))
    )
    return hours.join(peaks, "hour").select(
        F.to_date("hour").alias("call_date"),
        F.hour("hour").alias("call_hour"),
        "calls",
        (F.col("already") - F.col("peak.less")).alias("peak_calls"),
        F.col("peak.at").alias("peak_at"),
    )


def agents_needed(load: float, talk_seconds: float, target: float, wait_seconds: float) -> int:
    """The fewest agents that answer ``target`` of the calls within
    ``wait_seconds`` (Erlang C). The share of calls that find all agents busy comes from
    the recursion for the loss formula, which stays within 0 and 1 at any load."""
    blocked, agents = 1.0, 0
    while True:
        agents += 1
        blocked = load * blocked / (agents + load * blocked)
        if agents > load:
            waits = agents * blocked / (agents - load * (1 - blocked))
            if 1 - waits * math.exp(-(agents - load) * wait_seconds / talk_seconds) >= target:
                return agents


def staffing_by_hour(calls: DataFrame, target: float = SERVICE_LEVEL, wait_seconds: float = ANSWER_SECONDS) -> DataFrame:
    """Per weekday and hour: mean calls a day, mean talk time, the load in
    busy agents, and the agents needed for the service level."""

    @F.pandas_udf("int")
    def agents(load: pd.Series, talk: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(a) else agents_needed(a, h, target, wait_seconds) for a, h in zip(load, talk)],
                         dtype="Int32")

    talk = F.when(F.col("answer_time").isNotNull(), F.col("duration"))
    daily = (
        calls.where(F.col("start_time").isNotNull())
        .groupBy("day_of_week", "call_hour", "call_date")
        .agg(F.count(F.lit(1)).alias("calls"), F.sum(talk).alias("talk"), F.count(talk).alias("talks"))
    )
    dates = daily.groupBy("day_of_week").agg(F.countDistinct("call_date").alias("dates"))
    load = F.when(F.col("talk_seconds") > 0, F.col("calls_per_day") * F.col("talk_seconds") / 3600)
    return (
        daily.groupBy("day_of_week", "call_hour")
        .agg(F.sum("calls").alias("calls"), F.sum("talk").alias("talk"), F.sum("talks").alias("talks"))
        .join(dates, "day_of_week")
        .select(
            "day_of_week",
            "call_hour",
            (F.col("calls") / F.col("dates")).alias("calls_per_day"),
            F.when(F.col("talks") > 0, F.col("talk") / F.col("talks")).alias("talk_seconds"),
        )
        .withColumn("load", load)
        .withColumn("agents", agents("load", "talk_seconds"))
    )
