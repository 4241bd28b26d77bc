"""Filtering captured URLs by dated block and allow lists.

A list changes over time: entries are added and removed on known dates.
Those events become validity intervals, and each capture is judged by the entries that
were active when it was fetched, not by today's list.

An entry names a host, with all hosts under it, or a host with the start of a path.
The distinct hosts of the captures are matched to the entries first, so a host with
a third of all captures is matched once, and each capture then looks only at the intervals of
its own host. Only SQL functions are used.

An allow entry outweighs block entries. Captures without a URL or a fetch time match no entry and are kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without port or user; NULL if it has none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def path_of(url: Column) -> Column:
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    return F.when(path == "", F.lit("/")).otherwise(path)


def validity_intervals(events: DataFrame) -> DataFrame:
    """Intervals ``[valid_from, valid_to)`` from rows ``list_name, host, path, verdict, action,
    changed_at``; ``action`` is ``add`` or ``remove``. An entry not removed is valid for ever.
    Repeated events change nothing; of two at one time, the removal counts first."""
    entry = ["list_name", "host", "path", "verdict"]
    order = Window.partitionBy(*entry).orderBy("changed_at", F.col("action") == "add")
    named = events.select("list_name", F.lower("host").alias("host"), F.coalesce("path", F.lit("/")).alias("path"),
                          "verdict", "action", "changed_at").filter("host is not null and changed_at is not null")
    changes = named.withColumn("last", F.lag("action").over(order)).filter("last is null or last != action")
    return changes.withColumn("valid_to", F.lead("changed_at").over(order)).filter("action = 'add'").select(
        *entry, F.col("changed_at").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """``captures`` (with ``url`` and ``fetched_at``) with ``blocked`` and ``matched``: the entries
    active at the fetch that cover the URL."""
    intervals = validity_intervals(events)
    labels = F.split("_host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    entries = (
        captures.select(host_of(F.col("url")).alias("_host")).filter("_host is not null").distinct()
        .select("_host", F.explode(above).alias("host")).join(intervals, "host")
        .groupBy("_host").agg(F.sort_array(F.collect_list(F.struct(
            "list_name", "host", "path", "verdict", "valid_from", "valid_to"))).alias("_entries"))
    )
    at = F.col("fetched_at")
    active = F.filter("_entries", lambda e: (e["valid_from"] <= at) & (e["valid_to"].isNull() | (at < e["valid_to"]))
                      & F.startswith(F.col("_path"), e["path"]))
    none = F.array().cast(entries.schema["_entries"].dataType)
    judged = (
        captures.withColumns({"_host": host_of(F.col("url")), "_path": path_of(F.col("url"))})
        .join(entries, "_host", "left").withColumn("matched", F.coalesce(active, none))
    )
    has = lambda verdict: F.exists("matched", lambda e: e["verdict"] == verdict)
    return judged.withColumn("blocked", has("block") & ~has("allow")).drop("_host", "_path", "_entries")
