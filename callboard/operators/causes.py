"""What may explain the drift of a day between calls and queue reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.operators import calls as C
from callboard.operators import kpis as K
from callboard.operators import queues as Q
from callboard.operators import validation as V
from callboard.settings import DEFAULT_DRIFT_THRESHOLD, DEFAULT_NUMBERS, ROUTED_LABELS

REPORTED_HOURS = (8, 16)


def _routed(df: DataFrame) -> DataFrame:
    return df.where(F.col("queue_label").isin(list(ROUTED_LABELS)))


def worst_hours(calls: DataFrame, splits: DataFrame) -> DataFrame:
    """Per date with hourly queue reports, the business hour whose calls and
    reported volume differ most (the earliest on ties), if any differ."""
    called = calls.select("call_date", "call_hour", F.lit(1).alias("gap"), F.lit(0).alias("reports"))
    reported = _routed(splits).where(F.col("period_type") == "hour").select(
        F.to_date("interval_ts").alias("call_date"),
        F.hour("interval_ts").alias("call_hour"),
        (-F.coalesce("volume", F.lit(0))).alias("gap"),
        F.lit(1).alias("reports"),
    )
    hours = (
        called.unionByName(reported)
        .where(F.col("call_hour").between(*REPORTED_HOURS))
        .groupBy("call_date", "call_hour")
        .agg(F.sum("gap").alias("gap"), F.sum("reports").alias("reports"))
    )
    return (
        hours.groupBy("call_date")
        .agg(F.min(F.struct((-F.abs("gap")).alias("size"), "call_hour", "gap")).alias("w"), F.sum("reports").alias("reports"))
        .where((F.col("reports") > 0) & (F.col("w.gap") != 0))
        .select("call_date", F.col("w.call_hour").alias("worst_hour"), F.col("w.gap").alias("worst_hour_gap"))
    )


def drift_causes(
    cdrs: DataFrame,
    splits: DataFrame,
    stats: DataFrame,
    queue_config: DataFrame,
    threshold: float = DEFAULT_DRIFT_THRESHOLD,
    numbers: Sequence[str] = DEFAULT_NUMBERS,
) -> DataFrame:
    """Per day with calls whose verdict isn't clean: calls outside business
    hours, queues that reported nothing, the volume that queue statistics
    report, and the hour with the largest gap."""
    board = K.business_hours_board(cdrs, splits, stats, numbers)
    calls, business = F.col("kpi1_total_incoming"), F.col("business_calls")
    days = V.judge_board(
        board, threshold, keep=["kpi1_total_incoming", "business_calls", "queue_offered_total"]
    ).where(F.col("call_date").isNotNull() & (F.col("drift_status") != "clean"))

    queues = _routed(queue_config).select("queue_id")
    reporting = (
        Q.day_splits(splits)
        .where(F.col("volume").isNotNull())
        .select(F.to_date("interval_ts").alias("call_date"), "queue_id")
        .distinct()
        .join(queues, "queue_id")
        .groupBy("call_date")
        .agg(F.count(F.lit(1)).alias("reporting"))
    )
    offered = (
        _routed(stats)
        .where(F.col("date_start") == F.col("date_end"))
        .groupBy(F.col("date_start").alias("call_date"))
        .agg(F.sum("calls_offered").alias("offered"))
    )
    all_queues = queues.agg(F.count(F.lit(1))).scalar()
    return (
        days.join(reporting, "call_date", "left")
        .join(offered, "call_date", "left")
        .join(worst_hours(C.logical_calls(cdrs, numbers), splits), "call_date", "left")
        .select(
            "call_date",
            "drift_status",
            (calls - F.col("queue_offered_total")).alias("gap"),
            (calls - business).alias("after_hours_calls"),
            (all_queues - F.coalesce("reporting", F.lit(0))).alias("missing_queues"),
            F.coalesce("offered", F.lit(0)).cast("bigint").alias("stats_offered"),
            "worst_hour",
            "worst_hour_gap",
        )
    )
