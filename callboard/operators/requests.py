"""The API requests a daily run makes, and which landed fetch serves each.

Per date: one whole-day CDR request, and a statistics and a splits request
per routed queue over business hours. A failed statistics or splits fetch
is skipped for that queue and feed alone, so the stored rows stay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callboard.operators.normalize import batch_id
from callboard.settings import BUSINESS_END, BUSINESS_START, ROUTED_LABELS


def routed_queues(queue_config: DataFrame, labels: Sequence[str] = ROUTED_LABELS) -> DataFrame:
    return queue_config.where(F.col("queue_label").isin(list(labels))).select(
        "queue_id", "queue_label"
    )


def ingest_plan(
    spark: SparkSession,
    dates: Sequence[dt.date],
    queue_config: DataFrame,
    labels: Sequence[str] = ROUTED_LABELS,
) -> DataFrame:
    """One row per request. The dates (a calendar-bounded list) are spread
    over each routed queue row with ``explode``, a map-side step, instead of
    crossing two DataFrames."""
    days = sorted(set(dates))
    date_arr = F.array(*[F.lit(d) for d in days]) if days else F.array().cast("array<date>")
    schema = T.StructType([T.StructField("target_date", T.DateType(), True)])
    day_rows = spark.createDataFrame([(d,) for d in days], schema)
    d = F.col("target_date")
    cdr = day_rows.select(
        "target_date",
        F.lit("cdrs").alias("endpoint"),
        F.lit(None).cast("string").alias("queue_id"),
        F.date_format(d, "yyyy-MM-dd").alias("window_start"),
        F.date_format(d, "yyyy-MM-dd").alias("window_end"),
        batch_id(d).alias("batch_id"),
    )
    per_queue = routed_queues(queue_config, labels).select(
        "queue_id", F.explode(date_arr).alias("target_date")
    )
    feeds = per_queue.select(
        "target_date",
        F.explode(F.array(F.lit("stats"), F.lit("splits"))).alias("endpoint"),
        "queue_id",
        F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(f"T{BUSINESS_START}")).alias(
            "window_start"
        ),
        F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(f"T{BUSINESS_END}")).alias("window_end"),
        batch_id(d).alias("batch_id"),
    )
    return cdr.unionByName(feeds)


def skip_failed_fetches(plan: DataFrame, fetches: DataFrame) -> DataFrame:
    """For each statistics and splits request: attempts landed, the latest
    usable fetch, and whether the request is skipped (no usable fetch).

    ``fetches`` is one row per landed fetch with ``endpoint``,
    ``target_date``, ``queue_id`` and ``eligible``."""
    per_request = fetches.groupBy("endpoint", "target_date", "queue_id").agg(
        F.countDistinct("fetch_id").alias("attempts"),
        F.max(F.when(F.col("eligible"), F.col("fetch_id"))).alias("fetch_id"),
    )
    reqs = plan.where(F.col("endpoint").isin("stats", "splits")).select(
        "target_date", "endpoint", "queue_id"
    )
    j = reqs.join(per_request, ["endpoint", "target_date", "queue_id"], "left")
    return j.select(
        "target_date",
        "endpoint",
        "queue_id",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        "fetch_id",
        F.col("fetch_id").isNull().alias("skipped"),
    )


def refetch_plan(
    plan: DataFrame, cdrs: DataFrame, splits: DataFrame, stats: DataFrame, offered: DataFrame, monitored: DataFrame, audit: DataFrame
) -> DataFrame:
    """The requests of ``plan`` whose stored rows are missing or faulty, with the reason, and the landed
    fetch to load instead. Without one, the API must be asked again.

    ``offered`` and ``monitored`` are queue volume and monitored calls per ``target_date``, ``audit`` the landed
    fetches by request."""
    some = F.lit(True).alias("stored")
    key = ["target_date", "queue_id"]
    call_days = cdrs.select(F.to_date("start_time").alias("target_date")).distinct().select("target_date", some)
    volumes = splits.where(F.col("period_type") == "day").groupBy(F.to_date("interval_ts").alias("target_date"), "queue_id").agg(
        F.sum("volume").alias("volume"), some)
    reports = stats.where(F.col("date_start") == F.col("date_end")).groupBy(F.col("date_start").alias("target_date"), "queue_id").agg(
        F.max("calls_offered").alias("report"), some)
    zero = lambda c: F.coalesce(c, F.lit(0))
    of = lambda endpoint: plan.where(F.col("endpoint") == endpoint).select("target_date", "endpoint", "queue_id")
    missing = F.when(F.col("stored").isNull(), "missing")
    found = [
        of("cdrs").join(call_days, "target_date", "left").join(offered, "target_date", "left").join(monitored, "target_date", "left")
        .withColumn("reason", F.coalesce(missing, F.when(zero("offered") > zero("calls"), "short"))),
        of("stats").join(reports, key, "left").join(volumes.drop("stored"), key, "left")
        .withColumn("reason", F.coalesce(missing, F.when((zero("report") == 0) & (F.col("volume") > 0), "empty"))),
        of("splits").join(volumes, key, "left")
        .withColumn("reason", F.coalesce(missing, F.when(F.col("volume").isNull(), "empty"))),
    ]
    columns = ["target_date", "endpoint", "queue_id", "reason"]
    faulty = reduce(DataFrame.unionByName, [f.select(*columns) for f in found]).where(F.col("reason").isNotNull())
    landed = audit.select("target_date", "endpoint", F.col("queue_id").alias("landed_queue"), F.col("chosen_fetch_id").alias("landed_fetch_id"))
    return faulty.join(landed, (faulty.target_date == landed.target_date) & (faulty.endpoint == landed.endpoint)
                       & faulty.queue_id.eqNullSafe(landed.landed_queue), "left").select(
        *[faulty[c] for c in columns], "landed_fetch_id")
