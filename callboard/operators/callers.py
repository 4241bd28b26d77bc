"""Who called again after an abandoned call, and who is still to be called back.

A caller is known by the number that ``cdr_callers`` has for the call. Calls
without one, or whose number has no digit, are by unknown callers, who are
never matched with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calls_with_caller(calls: DataFrame, callers: DataFrame) -> DataFrame:
    """Monitored calls that have a start time, with ``caller`` (NULL if unknown)."""
    known = callers.where(F.col("caller_number").rlike("[0-9]")).select(
        "cdr_id", F.col("caller_number").alias("caller")
    )
    return calls.where(F.col("start_time").isNotNull()).join(known, "cdr_id", "left")


def caller_repeat_calls(calls: DataFrame, callers: DataFrame) -> DataFrame:
    """Per date with abandoned calls: how many there were, and how many of
    their callers called again, or got through, within 24 hours.

    A repeat is on the same date or the next. On the same date any call after
    the first abandoned one counts; on the next, one within a day of the last
    abandoned one. So the first and last times per caller and date decide, and a
    caller's calls are never sorted or joined with each other."""
    start = F.col("start_time")
    answered = F.when(F.col("answer_time").isNotNull(), start)
    abandoned = F.when(F.col("is_abandoned"), start)
    days = calls_with_caller(calls, callers).groupBy("caller", "call_date").agg(
        F.count(abandoned).alias("n"),
        F.min(abandoned).alias("first_abandoned"),
        F.max(abandoned).alias("last_abandoned"),
        F.min(start).alias("first_call"),
        F.max(start).alias("last_call"),
        F.min(answered).alias("first_answer"),
        F.max(answered).alias("last_answer"),
    )
    following = Window.partitionBy("caller").orderBy("call_date")
    is_next = F.lead("call_date").over(following) == F.date_add("call_date", 1)

    def repeated(first: str, last: str) -> F.Column:
        next_first = F.when(is_next, F.lead(first).over(following))
        in_a_day = next_first <= F.col("last_abandoned") + F.expr("INTERVAL 24 HOURS")
        return F.coalesce(F.col(last) > F.col("first_abandoned"), F.lit(False)) | F.coalesce(in_a_day, F.lit(False))

    known = F.col("caller").isNotNull()
    return (
        days.withColumn("repeated", repeated("first_call", "last_call"))
        .withColumn("reached", repeated("first_answer", "last_answer"))
        .where(F.col("n") > 0)
        .groupBy("call_date")
        .agg(
            F.sum("n").alias("abandoned_calls"),
            F.sum(F.when(known, F.lit(0)).otherwise(F.col("n"))).alias("unknown_calls"),
            F.count_if(known).alias("callers"),
            F.count_if(known & F.col("repeated")).alias("repeat_callers"),
            F.count_if(known & F.col("reached")).alias("reached_callers"),
        )
    )


def callback_list(calls: DataFrame, callers: DataFrame) -> DataFrame:
    """Known callers with abandoned calls after which none of their calls was
    answered. The name is that of the latest such call; of several at the same
    time, the one with the smallest ``cdr_id``."""
    known = calls_with_caller(calls, callers).where(F.col("caller").isNotNull())
    last_answer = (
        known.where(F.col("answer_time").isNotNull())
        .groupBy("caller")
        .agg(F.max("start_time").alias("last_answer"))
    )
    still_open = F.col("last_answer").isNull() | (F.col("start_time") >= F.col("last_answer"))
    return (
        known.where("is_abandoned")
        .groupBy("caller", "start_time")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("cdr_id", "caller_name")).alias("call"))
        .join(last_answer, "caller", "left")
        .where(still_open)
        .groupBy(F.col("caller").alias("caller_number"))
        .agg(
            F.sum("n").alias("open_calls"),
            F.min("start_time").alias("first_open_at"),
            F.max("start_time").alias("last_open_at"),
            F.max(F.struct("start_time", "call"))["call"]["caller_name"].alias("caller_name"),
        )
    )


def counting_models(calls: DataFrame, callers: DataFrame, offered: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Per date: calls, contacts and callers, the queue volume (``offered``), how far each count is
    from it, and which is nearest.

    A contact is a series of calls of one caller, each at most the gap after the one before; it counts on the date of its
    first call. Calls of unknown callers are contacts and callers of their own. Calls are
    compared within a caller's date, and dates by their first and last call only."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    rows = calls_with_caller(calls, callers)
    moments = rows.where(F.col("caller").isNotNull()).groupBy("caller", "call_date", "start_time").agg(F.count(F.lit(1)).alias("n"))
    before = F.lag("start_time").over(Window.partitionBy("caller", "call_date").orderBy("start_time"))
    days = moments.withColumn("apart", F.col("start_time") > before + gap).groupBy("caller", "call_date").agg(
        F.sum("n").alias("calls"), F.count_if("apart").alias("more"), F.min("start_time").alias("first"), F.max("start_time").alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("caller").orderBy("call_date"))
    known = days.withColumn("new", F.coalesce(F.col("first") > earlier + gap, F.lit(True))).select(
        "call_date", "calls", (F.col("more") + F.col("new").cast("int")).alias("contacts"), F.lit(1).alias("callers"))
    unknown = rows.where(F.col("caller").isNull()).groupBy("call_date").agg(F.count(F.lit(1)).alias("calls")).select(
        "call_date", "calls", F.col("calls").alias("contacts"), F.col("calls").alias("callers"))
    models = ("calls", "contacts", "callers")
    total = F.coalesce("queue_offered_total", F.lit(0)).cast("bigint")
    counts = known.unionByName(unknown).groupBy("call_date").agg(*[F.sum(m).alias(m) for m in models]).join(
        offered, "call_date", "left").withColumn("queue_offered_total", total)
    off = {m: F.abs(F.col(m) - F.col("queue_offered_total")) for m in models}
    nearest = F.array_min(F.array(*[F.struct(off[m], F.lit(i).alias("i"), F.lit(m).alias("model")) for i, m in enumerate(models)]))
    return counts.select(
        "call_date", *models, "queue_offered_total",
        *[F.try_divide(off[m] * 100.0, F.col(m)).alias(f"{m}_drift_pct") for m in models], nearest["model"].alias("best_model"))
