"""Turn unwrapped API records (variants) into stored-table rows.

``first(a, b; d)`` below means: the value of the first key present (a key
holding JSON null is present and gives NULL), else the default ``d``.
Numbers bound for integer columns are rounded half to even. Time text is
read as local wall-clock time with any zone offset ignored; other text
stops the job instead of being stored as NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions import (
    as_int_half_even,
    first_present,
    parse_wallclock,
    variant_is_object,
    variant_text,
)

STAT_MEASURES = (
    "calls_offered",
    "calls_handled",
    "abandoned_calls",
    "average_talk_time",
    "average_handle_time",
)


def _first_or(v: Column, keys: tuple[str, ...], default: Column, conv) -> Column:
    """``first(keys; default)`` with ``conv`` applied to a present value."""
    got = first_present(v, keys)
    return F.when(got.isNotNull(), conv(got)).otherwise(default)


def batch_id(target_date: Column) -> Column:
    return F.concat(F.lit("daily-"), F.date_format(target_date, "yyyy-MM-dd"))


def now_literal(now: dt.datetime | None) -> Column:
    """The run's audit timestamp: the given ``now``, else the query start."""
    if now is None:
        return F.localtimestamp()
    return F.lit(now).cast("timestamp_ntz")


def cdr_normalize(records: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Stored call rows from CDR record variants (object elements only).

    ``to_id`` comes from the ``to`` object's ``id`` when ``to`` is an object
    (``''`` when it has none), else from a top-level ``to_id`` (``''`` when
    absent). Absent ``duration`` is 0 and absent ``caller_name`` is ``''``;
    present JSON nulls stay NULL."""
    r, text = F.col("record_v"), F.col("record_t")
    to_v = F.try_variant_get(text, "$.to", "variant")
    to_is_obj = variant_is_object(to_v)
    empty = F.lit("")
    to_id = F.when(
        to_is_obj, _first_or(to_v, ("id",), empty, variant_text)
    ).otherwise(_first_or(text, ("to_id",), empty, variant_text))

    def when_text(key: str) -> Column:
        return parse_wallclock(variant_text(F.try_variant_get(r, f"$.{key}", "variant")), key)

    return records.where(variant_is_object(r)).select(
        "fetch_id",
        "page_no",
        "pos",
        _first_or(text, ("id",), F.lit(None).cast("string"), variant_text).alias("cdr_id"),
        to_id.alias("to_id"),
        when_text("start_time").alias("start_time"),
        when_text("answer_time").alias("answer_time"),
        when_text("end_time").alias("end_time"),
        _first_or(r, ("duration",), F.lit(0), as_int_half_even).cast("int").alias("duration"),
        _first_or(text, ("caller_name",), empty, variant_text).alias("caller_name"),
        variant_text(F.try_variant_get(text, "$.user", "variant")).alias("user_extension"),
        now_literal(now).alias("ingested_at"),
        batch_id(F.col("target_date")).alias("ingestion_batch"),
        F.col("target_date"),
    )


def queue_stats_normalize(
    chosen: DataFrame, queue_map: DataFrame, now: dt.datetime | None = None
) -> DataFrame:
    """One-day statistics rows from usable statistics objects of configured
    queues. Both dates are the target date whatever the payload says; an
    absent measure is 0 and a JSON null one NULL, so an empty report stores
    an all-zero row."""
    r = F.col("record_v")
    labels = queue_map.select("queue_id", "queue_label")
    measures = {
        m: _first_or(r, (m,), F.lit(0), as_int_half_even).cast("int") for m in STAT_MEASURES
    }
    rate = _first_or(
        r, ("abandoned_rate",), F.lit(0.0), lambda v: F.try_variant_get(v, "$", "double")
    )
    return (
        chosen.where(F.col("usable"))
        .join(labels, "queue_id", "inner")
        .select(
            "fetch_id",
            "queue_id",
            "queue_label",
            F.col("target_date").alias("date_start"),
            F.col("target_date").alias("date_end"),
            measures["calls_offered"].alias("calls_offered"),
            measures["calls_handled"].alias("calls_handled"),
            measures["abandoned_calls"].alias("abandoned_calls"),
            rate.cast("double").alias("abandoned_rate"),
            measures["average_talk_time"].alias("average_talk_time"),
            measures["average_handle_time"].alias("average_handle_time"),
            now_literal(now).alias("ingested_at"),
        )
    )


def queue_splits_normalize(
    records: DataFrame, queue_map: DataFrame, now: dt.datetime | None = None
) -> DataFrame:
    """Day-grain volume rows from split record variants of configured queues:
    ``interval_ts`` is ``first(interval, timestamp; midnight of the target
    date)`` and ``volume`` is ``first(volume, count; 0)``."""
    r = F.col("record_v")
    labels = queue_map.select("queue_id", "queue_label")
    midnight = F.to_timestamp_ntz(F.col("target_date"))
    interval = _first_or(
        r,
        ("interval", "timestamp"),
        midnight,
        lambda v: parse_wallclock(variant_text(v), "interval"),
    )
    return (
        records.where(variant_is_object(r))
        .join(labels, "queue_id", "inner")
        .select(
            "fetch_id",
            "pos",
            "queue_id",
            "queue_label",
            interval.alias("interval_ts"),
            _first_or(r, ("volume", "count"), F.lit(0), as_int_half_even)
            .cast("int")
            .alias("volume"),
            F.lit("day").alias("period_type"),
            now_literal(now).alias("ingested_at"),
            "target_date",
        )
    )


def queue_catalog_normalize(records: DataFrame) -> DataFrame:
    """Queue id and description pairs from catalogue record variants: id is
    ``first(id, queue_id)`` as text (NULL when neither), description is
    ``first(description, name; '')``."""
    r = F.col("record_v")
    return records.where(variant_is_object(r)).select(
        "fetch_id",
        "page_no",
        "pos",
        _first_or(F.col("record_t"), ("id", "queue_id"), F.lit(None).cast("string"), variant_text).alias(
            "queue_id"
        ),
        _first_or(r, ("description", "name"), F.lit(""), variant_text).alias("description"),
    )
