"""Day verdicts: hard invariants, drift against a threshold, no-data days.

A day with a board row passes its invariants when neither the queue volume
nor the CDR abandons exceed the monitored calls; any over-count fails,
however small. Otherwise it is ``review_required`` when its rounded drift is
strictly above the threshold, else ``clean``. A requested day without a
board row fails with a ``fail`` decision.

Dates are a DataFrame with one ``call_date`` column, so a verdict run over
years of days is one join, not a loop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callboard.functions import rnd
from callboard.settings import DEFAULT_DRIFT_THRESHOLD


def date_frame(spark: SparkSession, dates: Iterable[dt.date]) -> DataFrame:
    """Distinct dates as a one-column DataFrame."""
    rows = [(d,) for d in sorted(set(dates))]
    schema = T.StructType([T.StructField("call_date", T.DateType(), True)])
    return spark.createDataFrame(rows, schema)


def date_span(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Every date from ``first`` to ``last`` inclusive, generated by Spark."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("call_date")
    )


def _over_counts(board: DataFrame) -> tuple[F.Column, F.Column]:
    n = F.col("kpi1_total_incoming")
    queue_over = F.col("queue_offered_total") > n
    dropped_over = F.col("kpi2_dropped_cdr") > n
    return queue_over, dropped_over


def _evidence(queue_over: F.Column, dropped_over: F.Column) -> F.Column:
    queue_text = F.format_string(
        "queue_sum(%d+%d+%d=%d) > total_incoming(%d)",
        F.col("kpi3_english"),
        F.col("kpi4_french"),
        F.col("kpi5_ai"),
        F.col("queue_offered_total"),
        F.col("kpi1_total_incoming"),
    )
    dropped_text = F.format_string(
        "dropped(%d) > total_incoming(%d)",
        F.col("kpi2_dropped_cdr"),
        F.col("kpi1_total_incoming"),
    )
    joined = F.concat_ws(
        "; ", F.when(queue_over, queue_text), F.when(dropped_over, dropped_text)
    )
    return F.when(joined != "", joined)


def invariant_check(board: DataFrame) -> DataFrame:
    """Per board row: whether both invariants hold, and what failed."""
    queue_over, dropped_over = _over_counts(board)
    return board.select(
        "call_date",
        (~F.coalesce(queue_over | dropped_over, F.lit(False))).alias("invariant_pass"),
        _evidence(queue_over, dropped_over).alias("evidence"),
    )


def _status(invariant_pass: F.Column, drift: F.Column, threshold: float) -> F.Column:
    return (
        F.when(~invariant_pass, F.lit("failed"))
        .when(drift > F.lit(float(threshold)), F.lit("review_required"))
        .otherwise(F.lit("clean"))
    )


def judge_board(
    board: DataFrame, threshold: float = DEFAULT_DRIFT_THRESHOLD, keep: Sequence[str] = ()
) -> DataFrame:
    """Verdict columns of every board row. ``keep`` names board columns to carry through."""
    queue_over, dropped_over = _over_counts(board)
    ok = ~F.coalesce(queue_over | dropped_over, F.lit(False))
    drift = F.coalesce(F.col("reconciliation_drift_pct"), F.lit(0.0))
    return board.select(
        "call_date",
        F.lit(True).alias("has_data"),
        ok.alias("invariant_pass"),
        drift.alias("drift_pct"),
        _status(ok, drift, threshold).alias("drift_status"),
        _evidence(queue_over, dropped_over).alias("evidence"),
        F.lit(None).cast("string").alias("final_decision"),
        *keep,
    )


def drift_status(board: DataFrame, threshold: float = DEFAULT_DRIFT_THRESHOLD) -> DataFrame:
    """Per board row: drift (0 when NULL) and its clean / review / failed class."""
    return judge_board(board, threshold).select("call_date", "drift_pct", "drift_status")


def missing_kpi_days(dates: DataFrame, board: DataFrame) -> DataFrame:
    """Requested dates without a board row, each failed with a fail decision."""
    return (
        dates.select("call_date")
        .distinct()
        .join(board.select("call_date"), "call_date", "left_anti")
        .select(
            "call_date",
            F.lit(False).alias("invariant_pass"),
            F.lit("failed").alias("drift_status"),
            F.lit("fail").alias("final_decision"),
        )
    )


def validate_days(
    dates: DataFrame, board: DataFrame, threshold: float = DEFAULT_DRIFT_THRESHOLD
) -> DataFrame:
    """One verdict per requested date, with a has-data flag."""
    judged = judge_board(board, threshold)
    req = dates.select("call_date").distinct()
    j = req.join(judged, "call_date", "left")
    has = F.coalesce(F.col("has_data"), F.lit(False))
    return j.select(
        "call_date",
        has.alias("has_data"),
        F.when(has, F.col("invariant_pass")).otherwise(F.lit(False)).alias("invariant_pass"),
        F.when(has, F.col("drift_pct")).alias("drift_pct"),
        F.when(has, F.col("drift_status")).otherwise(F.lit("failed")).alias("drift_status"),
        F.when(has, F.col("evidence")).alias("evidence"),
        F.when(has, F.col("final_decision")).otherwise(F.lit("fail")).alias("final_decision"),
    )


def verdict_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Dates whose fresh status differs from the stored one (or that are not
    stored), flagging days people already signed off."""
    old = stored.select(
        "call_date",
        F.col("drift_status").alias("old_status"),
        F.col("drift_pct").alias("old_drift_pct"),
        (F.col("tech_signoff_at").isNotNull() | F.col("ops_signoff_at").isNotNull()).alias(
            "signed_off"
        ),
        F.lit(True).alias("_stored"),
    )
    new = fresh.select(
        "call_date",
        F.col("drift_status").alias("new_status"),
        F.col("drift_pct").alias("new_drift_pct"),
    )
    j = new.join(old, "call_date", "left")
    changed = F.col("_stored").isNull() | ~F.col("old_status").eqNullSafe(F.col("new_status"))
    return j.where(changed).select(
        "call_date",
        "old_status",
        "new_status",
        "old_drift_pct",
        "new_drift_pct",
        F.coalesce(F.col("signed_off"), F.lit(False)).alias("signed_off"),
    )


def verdict_summary(verdicts: DataFrame) -> DataFrame:
    """Monthly counts of clean, review, failed and no-data days, with the
    mean drift of the days that have data."""
    has = F.col("has_data")
    status = F.col("drift_status")
    return verdicts.groupBy(F.trunc("call_date", "month").alias("month")).agg(
        F.count_if(status == "clean").alias("clean_days"),
        F.count_if(status == "review_required").alias("review_days"),
        F.count_if(has & (status == "failed")).alias("failed_days"),
        F.count_if(~has).alias("no_data_days"),
        rnd(F.avg(F.when(has, F.col("drift_pct"))), 2).alias("mean_drift_pct"),
    )


def signoff_backlog(stored: DataFrame) -> DataFrame:
    """Stored days whose verdict needs review or failed and that still lack
    the technical or the operations sign-off (or both)."""
    tech = F.col("tech_signoff_at").isNull()
    ops = F.col("ops_signoff_at").isNull()
    return stored.where(
        F.col("drift_status").isin("review_required", "failed") & (tech | ops)
    ).select(
        "call_date",
        "drift_status",
        "drift_pct",
        F.when(tech & ops, F.lit("both")).when(tech, F.lit("tech")).otherwise(F.lit("ops")).alias(
            "missing"
        ),
        "tech_approver",
        "ops_approver",
        "final_decision",
    )
