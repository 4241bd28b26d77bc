"""Table changes of a load, as pure functions from stored and incoming rows
to new contents.

Call records (``raw_cdrs``)
---------------------------
Loading date ``D`` with batch ``B_D`` (the normalised records of the day's
latest complete CDR fetch) removes the stored rows that start on ``D`` and
the stored rows sharing ``cdr_id`` and start date with an *off-date* batch
record (one that does not start on ``D``, e.g. a call of the previous
evening), then adds every batch record. A date whose result would hold a
NULL or repeated ``cdr_id`` is rejected and changes nothing.

Dates apply in ascending order, so whether a date is accepted can depend on
earlier dates. That dependence only arises through *conflict rows*: rows
already present before ``D`` that carry an id of ``B_D`` and that ``D``
itself does not remove. Dates without conflict rows are decided from their
own batch at once. The others are decided in levels: all dates whose conflict rows hang only on
dates decided before, with one small job per level. The final table and each
date's state right after it loaded are then computed set-based from the
accepted dates, so a backfill of many days writes each table once.

Rows are tracked by origin: stored rows have the origin ``STORED``, a date
before any batch, and batch rows the date of their batch. A row of origin ``o`` and start date ``s`` is removed
by an accepted later date ``D > o`` when ``s = D`` or ``(cdr_id, s)`` is an
off-date record of ``B_D``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.operators.normalize import now_literal
from callboard.sources.schemas import RAW_CDRS

CDR_COLUMNS = [f.name for f in RAW_CDRS.fields]

# Origin of rows that were stored before the load: earlier than any batch date.
STORED = dt.date(1900, 1, 1)
COMPARED = (
    "to_id",
    "start_time",
    "answer_time",
    "end_time",
    "duration",
    "caller_name",
    "user_extension",
)


def _date_lits(dates: Sequence[dt.date]) -> list[Column]:
    return [F.lit(d) for d in sorted(set(dates))]


def _in_dates(c: Column, dates: Sequence[dt.date]) -> Column:
    lits = _date_lits(dates)
    return c.isin(lits) if lits else F.lit(False)


def with_start_date(df: DataFrame) -> DataFrame:
    return df.withColumn("start_date", F.to_date("start_time"))


def off_date_flag() -> Column:
    """A batch record that does not start on its batch date (NULL start too)."""
    return ~F.coalesce(F.col("start_date") == F.col("target_date"), F.lit(False))


def off_date_keys(batch: DataFrame) -> DataFrame:
    """Id, start date and batch date of every off-date record, to be joined
    with :func:`same_call`."""
    return (
        batch.where(off_date_flag() & F.col("cdr_id").isNotNull())
        .select(
            F.col("cdr_id").alias("off_id"),
            F.col("start_date").alias("off_start"),
            F.col("target_date").alias("by_date"),
        )
        .distinct()
    )


def same_call() -> Column:
    """A row shares id and start date with an off-date record; calls without
    a start time share theirs."""
    return (F.col("cdr_id") == F.col("off_id")) & F.col("start_date").eqNullSafe(F.col("off_start"))


def internal_violations(batch: DataFrame) -> DataFrame:
    """Per batch date, ids a batch repeats itself or leaves NULL."""
    return (
        batch.groupBy("target_date", "cdr_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("cdr_id").isNull() | (F.col("occurrences") > 1))
    )


def conflict_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows present before date ``D`` (stored, or from an earlier batch) that
    carry an id of ``B_D`` and that ``D`` itself does not remove.

    Only the stored ``cdr_id`` and start date are read, and only rows whose
    id occurs in some batch are kept, with a join on ``cdr_id``."""
    ids = batch.where(F.col("cdr_id").isNotNull()).select("cdr_id").distinct()
    stored_c = (
        stored.select("cdr_id", F.to_date("start_time").alias("start_date"))
        .join(ids, "cdr_id", "left_semi")
        .withColumn("origin", F.lit(STORED))
    )
    cand = stored_c.unionByName(
        batch.where(F.col("cdr_id").isNotNull()).select(
            "cdr_id", "start_date", F.col("target_date").alias("origin")
        )
    )
    per_date = batch.where(F.col("cdr_id").isNotNull()).select("target_date", "cdr_id").distinct()
    pairs = per_date.join(cand.distinct(), "cdr_id").where(F.col("origin") < F.col("target_date"))
    removed_by_own_date = F.coalesce(F.col("start_date") == F.col("target_date"), F.lit(False))
    return pairs.where(~removed_by_own_date).join(
        off_date_keys(batch), same_call() & (F.col("by_date") == F.col("target_date")), "left_anti"
    )


def _alive_before(rows: DataFrame, off: DataFrame, accepted: Sequence[dt.date]) -> DataFrame:
    """Rows (``cdr_id``, ``start_date``, ``origin``, ``target_date``) still
    present just before ``target_date``, given the accepted dates."""
    acc = _date_lits(accepted)
    if not acc:
        return rows.where(F.col("origin") == F.lit(STORED))
    inserted = (F.col("origin") == F.lit(STORED)) | F.col("origin").isin(acc)
    later = F.col("start_date") > F.col("origin")
    hit_by_date = (
        F.col("start_date").isin(acc) & (F.col("start_date") < F.col("target_date")) & later
    )
    kept = rows.where(inserted & ~F.coalesce(hit_by_date, F.lit(False)))
    off_acc = off.where(F.col("by_date").isin(acc))
    between = (F.col("by_date") < F.col("target_date")) & (F.col("by_date") > F.col("origin"))
    return kept.join(off_acc, same_call() & between, "left_anti")


def resolve_cdr_dates(stored: DataFrame, batch: DataFrame) -> tuple[list[dt.date], list[dt.date]]:
    """Accepted and rejected batch dates under ascending sequential
    application. Returns two calendar-bounded lists of dates."""
    per_date = batch.groupBy("target_date").agg(
        (
            (F.count_if(F.col("cdr_id").isNull()) > 0)
            | (F.count("cdr_id") > F.countDistinct("cdr_id"))
        ).alias("bad")
    ).collect()
    dates = sorted(r[0] for r in per_date)
    bad = {r[0] for r in per_date if r[1]}
    conflicts = conflict_rows(stored, batch)
    dep = {r[0] for r in conflicts.select("target_date").distinct().collect()}
    accepted = [d for d in dates if d not in bad and d not in dep]
    if not dep - bad:
        return sorted(accepted), [d for d in dates if d not in set(accepted)]
    conflicts = conflicts.checkpoint(eager=True)
    off = off_date_keys(batch).checkpoint(eager=True)
    needs = _dates_needed(conflicts, off)
    waiting = dep - bad
    while waiting:
        level = [d for d in waiting if not needs.get(d, set()) & waiting]
        rows = conflicts.where(_in_dates(F.col("target_date"), level))
        refused = {r[0] for r in _alive_before(rows, off, accepted).select("target_date").distinct().collect()}
        accepted += [d for d in level if d not in refused]
        waiting -= set(level)
    accepted = sorted(accepted)
    return accepted, [d for d in dates if d not in set(accepted)]


def _dates_needed(conflicts: DataFrame, off: DataFrame) -> dict[dt.date, set[dt.date]]:
    """For each date with conflict rows, the earlier dates whose acceptance
    decides which of these rows are still there: the ones that add or remove them."""
    added_or_replaced = conflicts.select("target_date", F.explode(F.array("origin", "start_date")).alias("needed"))
    removed = conflicts.join(off, same_call()).select("target_date", F.col("by_date").alias("needed"))
    pairs = added_or_replaced.unionByName(removed).where(F.col("needed") < F.col("target_date")).distinct().collect()
    found: dict[dt.date, set[dt.date]] = {}
    for date, needed in pairs:
        found.setdefault(date, set()).add(needed)
    return found


def batch_key_check(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """For each refused batch date: the ids that the table would hold NULL or
    more than once, had the date been applied after the accepted earlier ones."""
    accepted, refused = resolve_cdr_dates(stored, batch)
    in_refused = _in_dates(F.col("target_date"), refused)
    inside = batch.where(in_refused).groupBy("target_date", "cdr_id").agg(F.count(F.lit(1)).alias("_in"))
    outside = (
        _alive_before(conflict_rows(stored, batch).where(in_refused), off_date_keys(batch), accepted)
        .groupBy("target_date", "cdr_id")
        .agg(F.count(F.lit(1)).alias("_out"))
    )
    j = inside.join(outside, ["target_date", "cdr_id"], "left")
    missing = F.col("cdr_id").isNull()
    return j.select(
        "target_date",
        "cdr_id",
        (F.col("_in") + F.coalesce(F.col("_out"), F.lit(0))).cast("bigint").alias("occurrences"),
        F.when(missing, F.lit("null_id")).otherwise(F.lit("duplicate")).alias("reason"),
    ).where(missing | (F.col("occurrences") > 1))


def _without_removed(rows: DataFrame, acc_batch: DataFrame, accepted: Sequence[dt.date]) -> DataFrame:
    """``rows`` without those that an accepted date after their ``origin`` removes."""
    by_date = _in_dates(F.col("start_date"), accepted) & (F.col("start_date") > F.col("origin"))
    return rows.where(~F.coalesce(by_date, F.lit(False))).join(
        off_date_keys(acc_batch), same_call() & (F.col("by_date") > F.col("origin")), "left_anti"
    )


def cdr_apply(
    stored: DataFrame,
    batch: DataFrame,
    accepted: Sequence[dt.date],
    extra_days: Sequence[dt.date | None] = (),
    read_days=None,
) -> tuple[DataFrame, list[dt.date], bool]:
    """New contents of the day partitions the accepted dates change, plus
    any ``extra_days`` to rewrite (``None`` is the NULL-start partition).

    Returns the rows of those partitions, the changed start dates, and
    whether the NULL-start partition changes. ``read_days(days, with_null)``,
    when given, reads only the stored rows of the changed days (a partition
    filter); otherwise ``stored`` is filtered on the start date."""
    acc_batch = batch.where(_in_dates(F.col("target_date"), accepted))
    starts = {r[0] for r in acc_batch.select("start_date").distinct().collect()}
    changed = sorted(
        {d for d in starts if d is not None}
        | set(accepted)
        | {d for d in extra_days if d is not None}
    )
    null_changes = None in set(extra_days) or None in starts
    in_changed = _in_dates(F.to_date("start_time"), changed)
    if null_changes:
        in_changed = in_changed | F.col("start_time").isNull()
    changed_rows = read_days(changed, null_changes) if read_days else stored.where(in_changed)
    old = with_start_date(changed_rows).withColumn("origin", F.lit(STORED))
    new = acc_batch.select(*CDR_COLUMNS, "start_date", F.col("target_date").alias("origin"))
    rows = old.select(*CDR_COLUMNS, "start_date", "origin").unionByName(new)
    kept = _without_removed(rows, acc_batch, accepted)
    return kept.select(*CDR_COLUMNS), changed, null_changes


def cdr_replace(
    stored: DataFrame,
    batch: DataFrame,
    accepted: Sequence[dt.date],
    extra_days: Sequence[dt.date | None] = (),
) -> DataFrame:
    """The whole new ``raw_cdrs``."""
    return cdr_whole(stored, *cdr_apply(stored, batch, accepted, extra_days))


def cdr_whole(
    stored: DataFrame, part: DataFrame, changed: Sequence[dt.date], null_changes: bool
) -> DataFrame:
    """The whole table from the stored rows and the changed partitions."""
    untouched = ~_in_dates(F.to_date("start_time"), changed)
    untouched = untouched & F.col("start_time").isNotNull() if null_changes else (
        untouched | F.col("start_time").isNull()
    )
    return stored.where(untouched).select(*CDR_COLUMNS).unionByName(part)


def cdr_rows_at_load(stored: DataFrame, batch: DataFrame, accepted: Sequence[dt.date]) -> DataFrame:
    """For every start date ``d``, the call rows starting on ``d`` as they
    stand right after date ``d`` was processed in the ascending sequence.

    * ``d`` accepted: exactly the batch's own-date records.
    * otherwise: stored rows of ``d`` and earlier accepted batches' records
      starting on ``d``, minus those an accepted date before ``d`` removed.
    """
    acc = _date_lits(accepted)
    acc_batch = batch.where(_in_dates(F.col("target_date"), accepted))
    own = acc_batch.where(F.col("start_date") == F.col("target_date")).select(
        *CDR_COLUMNS, "start_date", F.col("target_date").alias("origin")
    )
    not_acc = ~F.col("start_date").isin(acc) if acc else F.lit(True)
    stored_rows = with_start_date(stored).where(F.col("start_date").isNotNull() & not_acc).select(
        *CDR_COLUMNS, "start_date", F.lit(STORED).alias("origin")
    )
    early = acc_batch.where(
        (F.col("start_date") > F.col("target_date")) & not_acc
    ).select(*CDR_COLUMNS, "start_date", F.col("target_date").alias("origin"))
    rest = stored_rows.unionByName(early)
    between = (F.col("by_date") < F.col("start_date")) & (F.col("by_date") > F.col("origin"))
    kept = rest.join(off_date_keys(acc_batch), same_call() & between, "left_anti")
    return own.unionByName(kept).select(*CDR_COLUMNS)


def refetch_diff(stored: DataFrame, batch: DataFrame, fetched: DataFrame) -> DataFrame:
    """Per date of ``fetched``, empty fetches included: batch size, stored rows of the date, ids added (absent
    from the whole stored table), removed, changed, and off-date records."""
    last = (
        batch.groupBy("target_date", "cdr_id")
        .agg(F.max_by(F.struct(*COMPARED), F.struct("page_no", "pos")).alias("_b"))
        .where(F.col("cdr_id").isNotNull())
    )
    sd = with_start_date(stored)
    stored_on = sd.join(
        fetched.withColumnRenamed("target_date", "start_date"), "start_date"
    ).select(
        F.col("start_date").alias("target_date"), "cdr_id", F.struct(*COMPARED).alias("_s")
    )
    ids_anywhere = sd.select("cdr_id").join(last.select("cdr_id").distinct(), "cdr_id", "left_semi").distinct()
    added = last.join(ids_anywhere, "cdr_id", "left_anti").groupBy("target_date").agg(
        F.count(F.lit(1)).alias("added")
    )
    both = last.join(stored_on, ["target_date", "cdr_id"], "full_outer")
    cmp = both.groupBy("target_date").agg(
        F.count_if(F.col("_b").isNull()).alias("removed"),
        F.count_if(
            F.col("_b").isNotNull() & F.col("_s").isNotNull() & ~F.col("_b").eqNullSafe(F.col("_s"))
        ).alias("changed"),
    )
    sizes = batch.groupBy("target_date").agg(
        F.count(F.lit(1)).alias("batch_records"),
        F.count_if(off_date_flag()).alias("off_date"),
    )
    stored_n = stored_on.groupBy("target_date").agg(F.count(F.lit(1)).alias("stored_rows"))
    out = (
        fetched.join(sizes, "target_date", "left")
        .join(stored_n, "target_date", "left")
        .join(added, "target_date", "left")
        .join(cmp, "target_date", "left")
    )
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "target_date",
        z("batch_records"),
        z("stored_rows"),
        z("added"),
        z("removed"),
        z("changed"),
        z("off_date"),
    )


# --- Queue reports -------------------------------------------------------------


def queue_stats_replace(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Each incoming one-day row replaces every stored row of its queue that
    starts on its date, whatever that row's end date (weekly rows too)."""
    keys = incoming.select("queue_id", "date_start").distinct()
    kept = stored.join(keys, ["queue_id", "date_start"], "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))


def split_writes(normalized: DataFrame) -> DataFrame:
    """Incoming split writes keyed (queue_id, interval_ts, 'day'); within a
    fetch the later position wins and later dates win over earlier ones.
    Keeps the batch date as ``written_on`` for point-in-time views."""
    return normalized.where(F.col("interval_ts").isNotNull()).select(
        "queue_id",
        "queue_label",
        "interval_ts",
        "volume",
        "period_type",
        "ingested_at",
        F.col("target_date").alias("written_on"),
        "pos",
    )


def _latest_writes(writes: DataFrame) -> DataFrame:
    order = F.struct("written_on", "pos")
    val = F.struct("queue_label", "volume", "ingested_at")
    return (
        writes.groupBy("queue_id", "interval_ts", "period_type")
        .agg(F.max_by(val, order).alias("_w"))
        .select("queue_id", "_w.queue_label", "interval_ts", "_w.volume", "period_type", "_w.ingested_at")
    )


def queue_splits_upsert(stored: DataFrame, writes: DataFrame) -> DataFrame:
    latest = _latest_writes(writes)
    kept = stored.join(
        latest.select("queue_id", "interval_ts", "period_type"),
        ["queue_id", "interval_ts", "period_type"],
        "left_anti",
    )
    return kept.unionByName(latest.select(*stored.columns))


def splits_at_load(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Splits as they stand right after the date of their interval was
    processed: only writes made on or before that date count."""
    early = writes.where(F.col("written_on") <= F.to_date("interval_ts"))
    return queue_splits_upsert(stored, early)


# --- Verdicts and trust ---------------------------------------------------------

_VERDICT_SET = ("invariant_pass", "drift_pct", "drift_status", "evidence")
_NODATA_SET = ("invariant_pass", "drift_status", "final_decision")


def validation_upsert(stored: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Write verdict columns only: a day with data sets invariant, drift,
    status and evidence (NULL evidence clears old text); a day without data
    sets invariant, status and decision. Every other column keeps its
    stored value, so sign-offs and explanations survive."""
    v = verdicts.select(
        "call_date",
        F.col("has_data").alias("_has"),
        *[F.col(c).alias(f"_new_{c}") for c in ("invariant_pass", "drift_pct", "drift_status", "evidence", "final_decision")],
    )
    j = stored.join(v, "call_date", "full_outer")
    verdicted = F.col("_has").isNotNull()

    def col(c: str) -> Column:
        sets = (_VERDICT_SET if c in _VERDICT_SET else ()), (_NODATA_SET if c in _NODATA_SET else ())
        with_data, no_data = c in sets[0], c in sets[1]
        expr = F.col(c)
        if with_data or no_data:
            cond_data = verdicted & F.col("_has") if with_data else F.lit(False)
            cond_none = verdicted & ~F.col("_has") if no_data else F.lit(False)
            expr = F.when(cond_data | cond_none, F.col(f"_new_{c}")).otherwise(F.col(c))
        return expr.alias(c)

    return j.select(*[col(c) for c in stored.columns])


#: The columns of a judged day that only people fill.
ENTRIES = ("explanation", "tech_approver", "ops_approver", "tech_signoff_at", "ops_signoff_at")


def keep_entries(old: DataFrame, current: DataFrame) -> DataFrame:
    """The judged days of ``old`` with what people have entered in ``current``.
    A day with entries stays even if ``old`` lacks it, then without a verdict."""
    entered = current.where(F.coalesce(*[F.col(c).cast("string") for c in ENTRIES]).isNotNull()).select(
        "call_date", F.struct(*ENTRIES).alias("_entries"))
    return old.join(entered, "call_date", "full_outer").select(*[
        F.when(F.col("_entries").isNotNull(), F.col("_entries")[c]).otherwise(F.col(c)).alias(c) if c in ENTRIES else F.col(c)
        for c in old.columns])


def trust_seed(stored: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Add (1, 'blocked') when no row has id 1; otherwise unchanged."""
    seed = stored.sparkSession.range(1).select(
        F.lit(1).cast("int").alias("id"),
        F.lit("blocked").alias("state"),
        F.lit(None).cast("string").alias("counting_model"),
        F.lit(None).cast("string").alias("approved_week"),
        F.lit(None).cast("timestamp_ntz").alias("last_signoff"),
        now_literal(now).alias("updated_at"),
    )
    missing = seed.join(stored.select("id"), "id", "left_anti")
    return stored.unionByName(missing)


def trust_block(stored: DataFrame, verdicts: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Block id 1 when a verdict with data fails an invariant; never insert
    and never unblock."""
    failing = verdicts.where(F.col("has_data") & ~F.col("invariant_pass"))
    fail = failing.limit(1).count() > 0
    hit = F.lit(fail) & F.coalesce(F.col("id") == 1, F.lit(False))
    return stored.select(
        "id",
        F.when(hit, F.lit("blocked")).otherwise(F.col("state")).alias("state"),
        "counting_model",
        "approved_week",
        "last_signoff",
        F.when(hit, now_literal(now)).otherwise(F.col("updated_at")).alias("updated_at"),
    )


# --- Key checks ------------------------------------------------------------------


def _key_text(df: DataFrame, key: Sequence[str]) -> Column:
    parts = []
    for k in key:
        t = dict(df.dtypes)[k]
        c = F.col(k)
        if t == "date":
            parts.append(F.date_format(c, "yyyy-MM-dd"))
        elif t.startswith("timestamp"):
            parts.append(F.date_format(c, "yyyy-MM-dd HH:mm:ss"))
        else:
            parts.append(c.cast("string"))
    return F.to_json(F.array(*parts))


def key_violations(df: DataFrame, table: str, key: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """NULL and repeated keys of one table, and keys whose row misses a
    required value. One row per offending key value and reason."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    g = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("occurrences"),
        *[F.count_if(F.col(r).isNull()).alias(f"_miss_{r}") for r in required],
    )
    keyed = g.select(
        F.lit(table).alias("table_name"),
        _key_text(df, key).alias("key_text"),
        "occurrences",
        any_null.alias("_null"),
        *[f"_miss_{r}" for r in required],
    )
    main = keyed.where(F.col("_null") | (F.col("occurrences") > 1)).select(
        "table_name",
        "key_text",
        "occurrences",
        F.when(F.col("_null"), F.lit("null_key")).otherwise(F.lit("duplicate")).alias("reason"),
    )
    for r in required:
        main = main.unionByName(
            keyed.where(F.col(f"_miss_{r}") > 0).select(
                "table_name", "key_text", "occurrences", F.lit("null_required").alias("reason")
            )
        )
    return main
