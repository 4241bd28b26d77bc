"""Accepting whole weeks once two parties have signed off their days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.operators.normalize import now_literal


def week_name(date: F.Column) -> F.Column:
    """The ISO week of a date, such as 2025-W08."""
    return F.format_string("%d-W%02d", F.extract(F.lit("YEAROFWEEK"), date), F.weekofyear(date))


def week_approval(days: DataFrame, trust: DataFrame) -> DataFrame:
    """Per week with a judged day, Monday to Sunday: its stored and accepted days, whether all seven are
    accepted, and whether the week lifts the trust block (``releases``). ``last_signoff`` is the latest sign-off in it.

    A day is accepted if it isn't marked as failed and is clean or signed off by both parties. Only the latest approved
    week can lift the block: not if a later week was approved already, or if a later day that isn't accepted breaks an
    invariant."""
    signed = F.col("tech_signoff_at").isNotNull() & F.col("ops_signoff_at").isNotNull()
    not_failed = F.coalesce(F.col("final_decision") != "fail", F.lit(True))
    clean = F.coalesce(F.col("drift_status") == "clean", F.lit(False))
    judged = days.select(
        F.date_trunc("week", "call_date").cast("date").alias("first_date"), (not_failed & (clean | signed)).alias("accepted"),
        "invariant_pass", F.greatest("tech_signoff_at", "ops_signoff_at").alias("signed_at"))
    weeks = judged.groupBy("first_date").agg(
        F.count(F.lit(1)).alias("stored_days"), F.count_if("accepted").alias("accepted_days"), F.max("signed_at").alias("last_signoff"),
        F.count_if(~F.col("accepted") & (~F.col("invariant_pass"))).alias("broken"))
    weeks = weeks.withColumn("approved", F.col("accepted_days") == 7).withColumn("week", week_name(F.col("first_date")))
    latest = weeks.where("approved").agg(F.max("first_date").alias("latest"))
    broken = weeks.where("broken > 0").agg(F.max("first_date").alias("last_broken"))
    row = trust.where("id = 1").agg(F.count(F.lit(1)).alias("rows"), F.max("approved_week").alias("approved_week"))
    releases = (
        (F.col("first_date") == F.col("latest")) & (F.col("rows") > 0)
        & F.coalesce(F.col("approved_week") <= F.col("week"), F.lit(True))
        & F.coalesce(F.col("last_broken") <= F.col("latest"), F.lit(True))
    )
    # Each of the three has exactly one row.
    return weeks.crossJoin(F.broadcast(latest)).crossJoin(F.broadcast(broken)).crossJoin(F.broadcast(row)).select(
        "week", "first_date", "stored_days", "accepted_days", "approved", F.coalesce(releases, F.lit(False)).alias("releases"), "last_signoff")


def trust_release(trust: DataFrame, weeks: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The trust row as the releasing week sets it; unchanged if there is none."""
    release = weeks.where("releases").agg(F.max("week").alias("_week"), F.max("last_signoff").alias("_signoff"))
    hit = F.col("_week").isNotNull() & F.coalesce(F.col("id") == 1, F.lit(False))
    new = {"state": F.lit("trusted"), "approved_week": F.col("_week"), "last_signoff": F.coalesce("_signoff", "last_signoff"),
           "updated_at": now_literal(now)}
    return trust.crossJoin(F.broadcast(release)).select(
        *[F.when(hit, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in trust.columns])
