"""The KPI views: the board and its profiles as SQL views by name.

The views are stored as SQL text over the table folders, so each query sees
the rows that the tables hold at that time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callboard.settings import DEFAULT_NUMBERS
from callboard.sources.tables import table_path

LOGICAL_CALLS = """
SELECT cdr_id, to_id, start_time, answer_time, end_time, duration, caller_name, user_extension,
       coalesce(answer_time IS NULL AND duration = 0, false) AS is_abandoned,
       hour(start_time) AS call_hour, CAST(start_time AS DATE) AS call_date,
       dayofweek(start_time) - 1 AS day_of_week, date_format(start_time, 'EEEE') AS day_name
FROM {raw_cdrs} WHERE to_id IN ({numbers})
"""

KPI_DAILY = """
WITH calls AS (
  SELECT call_date, count(*) AS n, count_if(is_abandoned) AS dropped FROM v_logical_calls GROUP BY call_date
), volumes AS (
  SELECT CAST(interval_ts AS DATE) AS call_date, sum(volume) FILTER (WHERE queue_label = 'english') AS en,
         sum(volume) FILTER (WHERE queue_label = 'french') AS fr, sum(volume) FILTER (WHERE queue_label = 'ai') AS ai
  FROM {raw_queue_splits} WHERE period_type = 'day' GROUP BY 1
), talk AS (
  SELECT date_start AS call_date, sum(abandoned_calls) AS dropped_queue,
         max(average_talk_time) FILTER (WHERE queue_label = 'english') AS talk_en,
         max(average_talk_time) FILTER (WHERE queue_label = 'french') AS talk_fr,
         max(average_talk_time) FILTER (WHERE queue_label = 'ai') AS talk_ai
  FROM {raw_queue_stats} WHERE date_start = date_end GROUP BY 1
), joined AS (
  SELECT calls.*, coalesce(dropped_queue, 0) AS dropped_queue, coalesce(en, 0) AS en, coalesce(fr, 0) AS fr,
         coalesce(ai, 0) AS ai, coalesce(talk_en, 0) AS talk_en, coalesce(talk_fr, 0) AS talk_fr,
         coalesce(talk_ai, 0) AS talk_ai
  FROM calls LEFT JOIN volumes USING (call_date) LEFT JOIN talk USING (call_date)
)
SELECT call_date, n AS kpi1_total_incoming, dropped AS kpi2_dropped_cdr, dropped_queue AS kpi2_dropped_queue,
       en AS kpi3_english, fr AS kpi4_french, ai AS kpi5_ai,
       round(CAST(dropped AS DOUBLE) * 100 / n * 100) / 100 AS kpi6_pct_dropped,
       round(CAST(en AS DOUBLE) * 100 / n * 100) / 100 AS kpi7_pct_english,
       round(CAST(fr AS DOUBLE) * 100 / n * 100) / 100 AS kpi7_pct_french,
       round(CAST(ai AS DOUBLE) * 100 / n * 100) / 100 AS kpi7_pct_ai,
       round(CAST(talk_en AS DOUBLE) / 60 * 100) / 100 AS kpi8_avg_min_english,
       round(CAST(talk_fr AS DOUBLE) / 60 * 100) / 100 AS kpi8_avg_min_french,
       round(CAST(talk_ai AS DOUBLE) / 60 * 100) / 100 AS kpi8_avg_min_ai,
       en + fr + ai AS queue_offered_total,
       round(CAST(abs(n - (en + fr + ai)) AS DOUBLE) * 100 / n * 100) / 100 AS reconciliation_drift_pct
FROM joined ORDER BY call_date NULLS LAST
"""

KPI9 = """
WITH days AS (
  SELECT CAST(interval_ts AS DATE) AS call_date, sum(volume) AS volume
  FROM {raw_queue_splits} WHERE period_type = 'day' GROUP BY 1
)
SELECT CAST(date_trunc('month', call_date) AS DATE) AS month, date_format(call_date, 'EEEE') AS weekday_name,
       dayofweek(call_date) - 1 AS weekday_num,
       round(CAST(sum(volume) AS DOUBLE) / count(DISTINCT call_date) * 10) / 10 AS avg_calls
FROM days GROUP BY 1, 2, 3 ORDER BY month NULLS LAST, weekday_num NULLS LAST
"""

KPI10 = """
SELECT call_date, call_hour, count(*) AS call_count, round(avg(duration) / 60.0D * 100) / 100 AS avg_duration_min
FROM v_logical_calls WHERE answer_time IS NOT NULL
GROUP BY call_date, call_hour ORDER BY call_date NULLS LAST, call_hour NULLS LAST
"""

#: The views in the order they build on each other, with the date column of each.
VIEWS = {
    "v_logical_calls": (LOGICAL_CALLS, "call_date"),
    "v_kpi_daily": (KPI_DAILY, "call_date"),
    "v_kpi9_dow_avg": (KPI9, "month"),
    "v_kpi10_hourly_duration": (KPI10, "call_date"),
}


def kpi_views(spark: SparkSession, tables_dir: str, numbers: Sequence[str] = DEFAULT_NUMBERS) -> DataFrame:
    """Create the four views in this session and describe each in a row."""
    names = {n: f"parquet.`{table_path(tables_dir, n)}`" for n in ("raw_cdrs", "raw_queue_splits", "raw_queue_stats")}
    listed = ", ".join("'" + n.replace("\\", "\\\\").replace("'", "\\'") + "'" for n in numbers)
    parts = []
    for view, (text, date) in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {text.format(numbers=listed, **names)}")
        columns = ",".join(spark.table(view).columns)
        parts.append(f"SELECT '{view}' AS view_name, '{columns}' AS column_names, count(*) AS row_count, "
                     f"min({date}) AS first_date, max({date}) AS last_date FROM {view}")
    return spark.sql(" UNION ALL ".join(parts))
