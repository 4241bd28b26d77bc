"""Declared schemas of the six stored tables and of the landing table.

Nothing is inferred: readers apply these, writers check against them, and
``tables_init`` creates tables from them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()
DT = T.DateType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


QUEUE_CONFIG = _struct(
    ("queue_id", S), ("queue_label", S), ("description", S), ("discovered_at", TS)
)

RAW_CDRS = _struct(
    ("cdr_id", S),
    ("to_id", S),
    ("start_time", TS),
    ("answer_time", TS),
    ("end_time", TS),
    ("duration", I),
    ("caller_name", S),
    ("user_extension", S),
    ("ingested_at", TS),
    ("ingestion_batch", S),
)

RAW_QUEUE_STATS = _struct(
    ("queue_id", S),
    ("queue_label", S),
    ("date_start", DT),
    ("date_end", DT),
    ("calls_offered", I),
    ("calls_handled", I),
    ("abandoned_calls", I),
    ("abandoned_rate", D),
    ("average_talk_time", I),
    ("average_handle_time", I),
    ("ingested_at", TS),
)

RAW_QUEUE_SPLITS = _struct(
    ("queue_id", S),
    ("queue_label", S),
    ("interval_ts", TS),
    ("volume", I),
    ("period_type", S),
    ("ingested_at", TS),
)

TRUST_STATE = _struct(
    ("id", I),
    ("state", S),
    ("counting_model", S),
    ("approved_week", S),
    ("last_signoff", TS),
    ("updated_at", TS),
)

VALIDATION_DAYS = _struct(
    ("call_date", DT),
    ("invariant_pass", B),
    ("drift_pct", D),
    ("drift_status", S),
    ("explanation", S),
    ("evidence", S),
    ("tech_approver", S),
    ("ops_approver", S),
    ("tech_signoff_at", TS),
    ("ops_signoff_at", TS),
    ("final_decision", S),
)

API_LANDING = _struct(
    ("endpoint", S),
    ("target_date", DT),
    ("queue_id", S),
    ("fetch_id", L),
    ("page_no", I),
    ("status", I),
    ("body", S),
    ("fetched_at", TS),
)

CDR_CALLERS = _struct(("cdr_id", S), ("caller_number", S))

# The verdicts of a continuous load, one row per loaded date.
DAY_VERDICTS = _struct(
    ("call_date", DT), ("has_data", B), ("invariant_pass", B), ("drift_pct", D), ("drift_status", S), ("evidence", S),
    ("final_decision", S),
)

# What the landing health stream keeps: distinct pages, and their summary.
LANDED_PAGES = _struct(
    ("fetch_id", L), ("page_no", I), ("endpoint", S), ("target_date", DT), ("reason", S), ("copies", L), ("last_fetched_at", TS)
)
LANDING_HEALTH = _struct(
    ("endpoint", S), ("target_date", DT), ("rows", L), ("pages", L), ("duplicate_rows", L), ("bad_pages", L), ("fetches", L),
    ("last_fetched_at", TS),
)

# The six stored tables, in creation order, with their keys.
STORED_TABLES: dict[str, T.StructType] = {
    "raw_cdrs": RAW_CDRS,
    "raw_queue_splits": RAW_QUEUE_SPLITS,
    "raw_queue_stats": RAW_QUEUE_STATS,
    "queue_config": QUEUE_CONFIG,
    "validation_days": VALIDATION_DAYS,
    "trust_state": TRUST_STATE,
}

TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "raw_cdrs": ("cdr_id",),
    "raw_queue_splits": ("queue_id", "interval_ts", "period_type"),
    "raw_queue_stats": ("queue_id", "date_start", "date_end"),
    "queue_config": ("queue_id",),
    "validation_days": ("call_date",),
    "trust_state": ("id",),
}

ALL_TABLES: dict[str, T.StructType] = {
    **STORED_TABLES,
    "api_landing": API_LANDING,
    "cdr_callers": CDR_CALLERS,
    "day_verdicts": DAY_VERDICTS,
    "landed_pages": LANDED_PAGES,
    "landing_health": LANDING_HEALTH,
}
