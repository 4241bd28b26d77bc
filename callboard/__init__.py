"""Call-centre analytics on Spark.

The package turns landed telephony API responses into stored, date-keyed
call and queue tables, computes the daily KPI board and its weekday and
hourly profiles, and reconciles call records with queue reports to decide
whether each day can be trusted.

Layout:

* ``functions`` - column expressions shared by every operator (rounding,
  JSON lookups, time parsing).
* ``sources``   - table schemas, readers and the landed API envelope rules.
* ``operators`` - DataFrame-in, DataFrame-out building blocks (KPIs,
  validation, normalisation, table changes).
* ``plans``     - multi-step jobs that read and write a warehouse
  (daily load, backfill, queue discovery, table creation).
* ``streaming`` - Structured Streaming versions of the load and the boards.
* ``jobs``      - one ``(spark, tables_dir)`` entry point per report or job.
"""

__version__ = "0.1.0"
