"""Operators over queue reports: day-grain splits and statistics rows.

Splits carry a ``period_type``; only ``day`` rows make daily totals (hourly
rows of the same day would double count). Statistics rows cover a date
range; only one-day rows feed the board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions import day_name, day_of_week, rnd

def day_splits(splits: DataFrame) -> DataFrame:
    return splits.where(F.col("period_type") == "day")


def queue_daily(splits: DataFrame) -> DataFrame:
    """Day-grain volume per date and label; queues sharing a label merge."""
    return (
        day_splits(splits)
        .groupBy(F.to_date("interval_ts").alias("call_date"), "queue_label")
        .agg(F.sum("volume").alias("calls_offered"))
    )


def _label_sum(label: str, value: str) -> F.Column:
    return F.sum(F.when(F.col("queue_label") == label, F.col(value)))


def queue_pivot(daily: DataFrame) -> DataFrame:
    """KPIs 3 to 5 as columns per date, 0 when a label is absent.

    A conditional aggregate pivots in a single shuffle; ``pivot()`` would
    add a second one."""
    return daily.groupBy("call_date").agg(
        F.coalesce(_label_sum("english", "calls_offered"), F.lit(0)).cast("bigint").alias(
            "kpi3_english"
        ),
        F.coalesce(_label_sum("french", "calls_offered"), F.lit(0)).cast("bigint").alias(
            "kpi4_french"
        ),
        F.coalesce(_label_sum("ai", "calls_offered"), F.lit(0)).cast("bigint").alias("kpi5_ai"),
    )


def queue_volume_pivot(splits: DataFrame) -> DataFrame:
    """KPIs 3 to 5 straight from splits in one aggregation.

    Equal to ``queue_pivot(queue_daily(splits))``: a sum of per-label sums is
    the per-label sum, and NULL volumes add nothing either way."""
    return (
        day_splits(splits)
        .groupBy(F.to_date("interval_ts").alias("call_date"))
        .agg(
            F.coalesce(_label_sum("english", "volume"), F.lit(0)).cast("bigint").alias(
                "kpi3_english"
            ),
            F.coalesce(_label_sum("french", "volume"), F.lit(0)).cast("bigint").alias(
                "kpi4_french"
            ),
            F.coalesce(_label_sum("ai", "volume"), F.lit(0)).cast("bigint").alias("kpi5_ai"),
        )
    )


def queue_stats_daily(stats: DataFrame) -> DataFrame:
    """One-day statistics rows with the columns the board uses."""
    return stats.where(F.col("date_start") == F.col("date_end")).select(
        F.col("date_start").alias("call_date"),
        "queue_id",
        "queue_label",
        "abandoned_calls",
        "average_talk_time",
    )


def _label_max(label: str) -> F.Column:
    return F.max(F.when(F.col("queue_label") == label, F.col("average_talk_time")))


def stats_pivot(stats_daily: DataFrame) -> DataFrame:
    """Queue-side KPI 2 (abandons over all labels) and, per label, the
    largest average talk time of the day (two AI queues give the larger
    average, not a weighted mean)."""
    return stats_daily.groupBy("call_date").agg(
        F.sum("abandoned_calls").cast("bigint").alias("kpi2_dropped_queue"),
        _label_max("english").alias("kpi8_talk_english_sec"),
        _label_max("french").alias("kpi8_talk_french_sec"),
        _label_max("ai").alias("kpi8_talk_ai_sec"),
    )


def daily_totals(splits: DataFrame) -> DataFrame:
    """Day-grain volume per date over all queues and labels (KPI 9 base)."""
    return (
        day_splits(splits)
        .groupBy(F.to_date("interval_ts").alias("call_date"))
        .agg(F.sum("volume").cast("bigint").alias("volume"))
    )


def kpi9_dow_avg(totals: DataFrame) -> DataFrame:
    """KPI 9: per month and weekday, the volume divided by the number of
    dates that have day rows (dates without rows do not count as zero)."""
    d = F.col("call_date")
    return (
        totals.groupBy(
            F.trunc(d, "month").alias("month"),
            day_name(d).alias("weekday_name"),
            day_of_week(d).alias("weekday_num"),
        )
        .agg(
            rnd(
                F.try_divide(
                    F.sum("volume").cast("double"), F.countDistinct("call_date").cast("double")
                ),
                1,
            ).alias("avg_calls")
        )
    )


def relabel_splits(splits: DataFrame, queue_map: DataFrame) -> DataFrame:
    """Relabel splits from a configured queue map (``queue_id`` to
    ``queue_label``); rows of unmapped queues are dropped.

    The map is one row per configured queue, so it is broadcast when small
    and shuffled like any other join side when not."""
    labels = queue_map.select("queue_id", F.col("queue_label").alias("_mapped_label"))
    return splits.join(labels, "queue_id", "inner").select(
        "queue_id",
        F.col("_mapped_label").alias("queue_label"),
        "interval_ts",
        "volume",
        "period_type",
        "ingested_at",
    )


def queue_stats_weekly_check(stats: DataFrame) -> DataFrame:
    """Each multi-day statistics row against the sum of the same queue's
    one-day rows over its range: offered, handled and abandoned calls, and
    how many of its days have a one-day row.

    The range join is written as an equi-join: each multi-day row is
    exploded into its dates (a handful per row) and joined on queue and
    date, so no pair of rows is formed beyond those that match."""
    ranges = stats.where(F.col("date_start") < F.col("date_end")).select(
        "queue_id",
        "queue_label",
        "date_start",
        "date_end",
        F.col("calls_offered").alias("weekly_offered"),
        F.col("calls_handled").alias("weekly_handled"),
        F.col("abandoned_calls").alias("weekly_abandoned"),
    )
    days = ranges.select(
        "queue_id", "date_start", "date_end",
        F.explode(F.sequence("date_start", "date_end")).alias("day"),
    )
    daily = stats.where(F.col("date_start") == F.col("date_end")).select(
        "queue_id",
        F.col("date_start").alias("day"),
        "calls_offered",
        "calls_handled",
        "abandoned_calls",
    )
    sums = (
        days.join(daily, ["queue_id", "day"], "inner")
        .groupBy("queue_id", "date_start", "date_end")
        .agg(
            F.count(F.lit(1)).alias("days_covered"),
            F.sum("calls_offered").cast("bigint").alias("daily_offered"),
            F.sum("calls_handled").cast("bigint").alias("daily_handled"),
            F.sum("abandoned_calls").cast("bigint").alias("daily_abandoned"),
        )
    )
    j = ranges.join(sums, ["queue_id", "date_start", "date_end"], "left")
    span = (F.datediff("date_end", "date_start") + 1).cast("bigint")
    covered = F.coalesce(F.col("days_covered"), F.lit(0)).cast("bigint")
    agree = (
        F.col("weekly_offered").cast("bigint").eqNullSafe(F.col("daily_offered"))
        & F.col("weekly_handled").cast("bigint").eqNullSafe(F.col("daily_handled"))
        & F.col("weekly_abandoned").cast("bigint").eqNullSafe(F.col("daily_abandoned"))
        & (covered == span)
    )
    return j.select(
        "queue_id",
        "queue_label",
        "date_start",
        "date_end",
        span.alias("days_in_range"),
        covered.alias("days_covered"),
        F.col("weekly_offered").cast("bigint").alias("weekly_offered"),
        "daily_offered",
        F.col("weekly_handled").cast("bigint").alias("weekly_handled"),
        "daily_handled",
        F.col("weekly_abandoned").cast("bigint").alias("weekly_abandoned"),
        "daily_abandoned",
        agree.alias("consistent"),
    )
