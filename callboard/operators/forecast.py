"""Daily queue volume forecast per label, for staffing.

Model, fitted per label on the day-grain history (dates without rows are
missing, not zero):

    volume(d) = a + b * t(d) + s(weekday(d)) + e

``a`` and ``b`` are the least-squares line over the day index ``t``
(``regr_intercept`` / ``regr_slope``), ``s`` the mean residual of each
weekday. The forecast covers ``horizon_days`` after the label's last
observed date, with a band of ``z`` residual standard deviations, and is
never below zero.

Every statistic is a built-in aggregate with partial merge, so a label
holding a third of the history costs no more than the others, and future
dates are generated per label with ``explode(sequence(...))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions import day_name, day_of_week, rnd
from callboard.operators.queues import day_splits

EPOCH = "2000-01-01"


def daily_label_volume(splits: DataFrame) -> DataFrame:
    """Day-grain volume per label and date (queues sharing a label merge);
    dates whose volumes are all NULL are left out of the history."""
    return (
        day_splits(splits)
        .where(F.col("queue_label").isNotNull())
        .groupBy("queue_label", F.to_date("interval_ts").alias("call_date"))
        .agg(F.sum("volume").cast("double").alias("volume"))
        .where(F.col("volume").isNotNull())
    )


def _t(d: F.Column) -> F.Column:
    return F.datediff(d, F.lit(EPOCH).cast("date")).cast("double")


def fit(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-label trend line and per-label weekday effects."""
    h = history.withColumn("t", _t(F.col("call_date")))
    line = h.groupBy("queue_label").agg(
        F.coalesce(F.regr_slope("volume", "t"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("volume", "t"), F.avg("volume")).alias("intercept"),
        F.max("call_date").alias("last_date"),
        F.count(F.lit(1)).alias("history_days"),
    )
    resid = (
        h.join(line, "queue_label")
        .withColumn("resid", F.col("volume") - (F.col("intercept") + F.col("slope") * F.col("t")))
        .withColumn("weekday_num", day_of_week(F.col("call_date")))
    )
    season = resid.groupBy("queue_label", "weekday_num").agg(F.avg("resid").alias("season"))
    spread = (
        resid.join(season, ["queue_label", "weekday_num"])
        .groupBy("queue_label")
        .agg(F.coalesce(F.stddev_samp(F.col("resid") - F.col("season")), F.lit(0.0)).alias("sd"))
    )
    return line.join(spread, "queue_label", "left"), season


def volume_forecast(splits: DataFrame, horizon_days: int = 28, z: float = 1.96) -> DataFrame:
    """Forecast rows: label, date, weekday, forecast with its band, and the
    number of history days behind it."""
    line, season = fit(daily_label_volume(splits))
    future = line.select(
        "*",
        F.explode(
            F.sequence(
                F.date_add("last_date", 1), F.date_add("last_date", horizon_days)
            )
        ).alias("forecast_date"),
    ).withColumn("weekday_num", day_of_week(F.col("forecast_date")))
    j = future.join(season, ["queue_label", "weekday_num"], "left")
    point = (
        F.col("intercept")
        + F.col("slope") * _t(F.col("forecast_date"))
        + F.coalesce(F.col("season"), F.lit(0.0))
    )
    band = F.lit(z) * F.coalesce(F.col("sd"), F.lit(0.0))
    return j.select(
        "queue_label",
        "forecast_date",
        day_name(F.col("forecast_date")).alias("weekday_name"),
        rnd(F.greatest(point, F.lit(0.0)), 1).alias("forecast_volume"),
        rnd(F.greatest(point - band, F.lit(0.0)), 1).alias("lower_volume"),
        rnd(F.greatest(point + band, F.lit(0.0)), 1).alias("upper_volume"),
        "history_days",
    )
