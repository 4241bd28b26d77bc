"""Landed API responses: envelopes, page checks and fetch completeness.

``api_landing`` holds one row per response page (``endpoint``,
``target_date``, ``queue_id``, ``fetch_id``, ``page_no``, ``status``,
``body``, ``fetched_at``). A page may be landed more than once; copies share
``fetch_id`` and ``page_no`` and count once.

Bodies are parsed with ``try_parse_json`` (NULL for invalid JSON and for
objects repeating a key). Every per-page check is a map-side column
expression; only compact page facts (a few numbers per page) are shuffled
to deduplicate pages and to walk fetches, never the bodies themselves.

Envelope rules, per endpoint:

* ``cdrs``: an object; the record list is the first key present among
  ``result``, ``data``, ``results``; a fetch continues while ``more`` is
  JSON true.
* ``stats``: an array gives its first element (``{}`` when empty); an object
  gives its ``data`` value when that key is present, else itself.
* ``splits`` and ``queues``: an array is the list; an object gives the first
  key present among ``data``, ``results`` (JSON null means no records).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions import first_present, is_2xx, json_kind, variant_is_array, variant_is_object

CDR_LIST_KEYS = ("result", "data", "results")
LIST_KEYS = ("data", "results")

PAGE_KEY = ["fetch_id", "page_no"]

#: Keys whose values are stored as text, with a number. ``RESPELLED`` finds those numbers that parsing
#: would spell in another way, such as 1.50, 1e2 or -0.
_TEXT_KEY = r'("(?:id|to_id|queue_id|user|caller_name)"\s*:\s*)'
NUMBER_AS_TEXT = _TEXT_KEY + r"(-?\d[\d.eE+-]*)(?=\s*[,}])"
RESPELLED = _TEXT_KEY + r"-?(?:\d+[.eE]|\d{19}|(?<=-)0)"


def parsed(landing: DataFrame) -> DataFrame:
    """Landing rows with the parsed body (``_v``) and its shape (``_kind``). For a body with ids that
    parsing would respell, ``_t`` is the same with those numbers as text.
    Persist the result when several outputs read it, so bodies are parsed
    once."""
    return _with_parse(landing)


def _with_parse(landing: DataFrame) -> DataFrame:
    if "_v" in landing.columns:
        return landing
    body = F.col("body")
    as_text = F.try_parse_json(F.regexp_replace(body, NUMBER_AS_TEXT, '$1"$2"'))
    return landing.withColumn("_v", F.try_parse_json(body)).withColumn(
        "_kind", F.when(F.col("_v").isNotNull(), json_kind(body))
    ).withColumn("_t", F.when(F.col("_v").isNotNull() & body.rlike(RESPELLED), as_text))


def _cdr_list(v: str = "_v") -> F.Column:
    return F.when(F.col("_kind") == "object", first_present(F.col(v), CDR_LIST_KEYS))


def _plain_list(v: str = "_v") -> F.Column:
    """List value for splits and queues: the body array, or the first present
    list key of an object body (may be a variant null)."""
    return F.when(F.col("_kind") == "array", F.col(v)).when(
        F.col("_kind") == "object", first_present(F.col(v), LIST_KEYS)
    )


def _stats_choice() -> F.Column:
    v = F.col("_v")
    return F.when(
        F.col("_kind") == "array",
        F.coalesce(F.try_variant_get(v, "$[0]", "variant"), F.parse_json(F.lit("{}"))),
    ).when(F.col("_kind") == "object", F.coalesce(F.try_variant_get(v, "$.data", "variant"), v))


def _bad_shape() -> F.Column:
    ep = F.col("endpoint")
    cdr_list = _cdr_list()
    plain = _plain_list()
    cdr_bad = (F.col("_kind") != "object") | (cdr_list.isNotNull() & ~variant_is_array(cdr_list))
    stats_bad = ~variant_is_object(_stats_choice())
    plain_bad = (F.col("_kind") == "scalar") | (
        plain.isNotNull() & ~variant_is_array(plain) & ~F.is_variant_null(plain)
    )
    return (
        F.when(ep == "cdrs", cdr_bad)
        .when(ep == "stats", stats_bad)
        .when(ep.isin("splits", "queues"), plain_bad)
        .otherwise(F.lit(False))
    )


def _reason() -> F.Column:
    return (
        F.when(~F.coalesce(is_2xx(F.col("status")), F.lit(False)), F.lit("http_status"))
        .when(F.col("_v").isNull(), F.lit("unparseable"))
        .when(_bad_shape(), F.lit("bad_shape"))
    )


def page_reason() -> F.Column:
    """Why a parsed landed page cannot be used (``http_status``,
    ``unparseable``, ``bad_shape``), or NULL when it can."""
    return _reason()


def _more_true() -> F.Column:
    more = F.try_variant_get(F.col("_v"), "$.more", "variant")
    return F.coalesce(
        (F.schema_of_variant(more) == "BOOLEAN") & F.try_variant_get(more, "$", "boolean"),
        F.lit(False),
    )


def page_facts(landing: DataFrame) -> DataFrame:
    """One compact row per distinct landed page: its keys, whether it is
    usable and why not, how many copies landed, and for CDR pages the record
    count and ``more``. Copies are identical, so any copy's facts serve."""
    p = _with_parse(landing)
    cdr_list = F.try_variant_get(_cdr_list(), "$", "array<variant>")
    facts = p.select(
        "endpoint",
        "target_date",
        "queue_id",
        "fetch_id",
        "page_no",
        "status",
        "fetched_at",
        _reason().alias("reason"),
        F.when(F.col("endpoint") == "cdrs", F.coalesce(F.size(cdr_list), F.lit(0)))
        .cast("bigint")
        .alias("n_records"),
        F.when(F.col("endpoint") == "cdrs", _more_true()).alias("more"),
        "body",
    )
    facts = facts.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
    keep = ["endpoint", "target_date", "queue_id", "status", "reason", "n_records", "more", "body"]
    return facts.groupBy(*PAGE_KEY).agg(
        *[F.first(c).alias(c) for c in keep],
        F.count(F.lit(1)).alias("copies"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def landing_quarantine(landing: DataFrame) -> DataFrame:
    """Every distinct landed page that cannot be used, with the first reason
    that applies (``http_status``, ``unparseable`` or ``bad_shape``), body
    included so operators can inspect it."""
    p = _with_parse(landing)
    return (
        p.select(
            "fetch_id",
            "page_no",
            "endpoint",
            "target_date",
            "queue_id",
            "status",
            _reason().alias("reason"),
            "body",
            "fetched_at",
        )
        .where(F.col("reason").isNotNull())
        .dropDuplicates(PAGE_KEY)
    )


def quarantine_from_facts(facts: DataFrame) -> DataFrame:
    """The unusable pages of ``page_facts``, with reason and body."""
    return facts.where(F.col("reason").isNotNull()).select(
        "fetch_id",
        "page_no",
        "endpoint",
        "target_date",
        "queue_id",
        "status",
        "reason",
        "body",
        F.col("first_fetched_at").alias("fetched_at"),
    )


def cdr_fetch_complete(facts: DataFrame) -> DataFrame:
    """Walk each CDR fetch's pages 1, 2, ...: it stops incomplete at a
    missing or unusable page, complete at a usable page whose ``more`` is not
    JSON true. ``records`` counts list elements up to the end page of a
    complete fetch.

    The walk is written as joins on ``(fetch_id, page_no)`` and partial
    aggregates, not as a window over a fetch, so a fetch with a very large
    number of pages is spread over many tasks like any other data."""
    pages = facts.where((F.col("endpoint") == "cdrs") & (F.col("page_no") >= 1)).select(
        "fetch_id", "page_no", "target_date", "reason", "more", "n_records"
    )
    good = F.col("reason").isNull()
    stop_good = good & ~F.col("more")
    following = pages.select(
        "fetch_id", (F.col("page_no") - 1).alias("page_no"), F.lit(True).alias("_has_next")
    )
    gaps = (
        pages.join(following, ["fetch_id", "page_no"], "left")
        .where(F.col("_has_next").isNull())
        .groupBy("fetch_id")
        .agg(F.min(F.col("page_no") + 1).alias("_gap"))
    )
    per = pages.groupBy("fetch_id").agg(
        F.first("target_date", ignorenulls=True).alias("target_date"),
        F.min("page_no").alias("_first"),
        F.min(F.when(~good, F.col("page_no"))).alias("_bad"),
        F.min(F.when(stop_good, F.col("page_no"))).alias("_done"),
    ).join(gaps, "fetch_id", "left")
    missing = F.when(F.col("_first") > 1, F.lit(1)).otherwise(F.col("_gap"))
    end = F.least(missing, F.coalesce(F.col("_bad"), missing), F.coalesce(F.col("_done"), missing))
    walked = per.select(
        "fetch_id",
        "target_date",
        end.cast("int").alias("end_page"),
        F.coalesce(F.col("_done") == end, F.lit(False)).alias("complete"),
    )
    upto = (
        pages.join(walked.where("complete").select("fetch_id", "end_page"), "fetch_id")
        .where(F.col("page_no") <= F.col("end_page"))
        .groupBy("fetch_id")
        .agg(F.sum("n_records").cast("bigint").alias("records"))
    )
    return walked.join(upto, "fetch_id", "left").select(
        "fetch_id",
        "target_date",
        "end_page",
        "complete",
        F.when(F.col("complete"), F.coalesce(F.col("records"), F.lit(0).cast("bigint"))).alias(
            "records"
        ),
    )


def chosen_cdr_fetch(fetches: DataFrame) -> DataFrame:
    """Per target date, the latest complete CDR fetch and its record count."""
    return (
        fetches.where("complete")
        .groupBy("target_date")
        .agg(F.max_by("records", "fetch_id").alias("records"), F.max("fetch_id").alias("fetch_id"))
    )


def _records_of(pages: DataFrame, list_of: Callable[[str], F.Column]) -> DataFrame:
    """One row per list element: ``record_v``, and ``record_t``, where ids keep the spelling of their number."""
    def elements(v: str) -> F.Column:
        return F.try_variant_get(list_of(v), "$", "array<variant>")

    return pages.select("*", F.posexplode(elements("_v")).alias("pos", "record_v")).withColumn(
        "pos", F.col("pos").cast("int")
    ).withColumn("record_t", F.coalesce(F.get(elements("_t"), F.col("pos")), F.col("record_v")))


def usable_pages(landing: DataFrame) -> DataFrame:
    """Landed rows that are not set aside."""
    return _with_parse(landing).where(_reason().isNull())


def distinct_pages(landing: DataFrame) -> DataFrame:
    """Landed rows with page copies removed."""
    return landing.dropDuplicates(PAGE_KEY)


def cdr_page_records(landing: DataFrame) -> DataFrame:
    """One row per list element of every usable-status, object-bodied CDR
    page (all fetches, repeats kept): keys plus the element as a variant."""
    pages = _with_parse(
        distinct_pages(landing.where(F.col("endpoint") == "cdrs")).where(is_2xx(F.col("status")))
    ).where(F.col("_kind") == "object")
    return _records_of(pages, _cdr_list).select(
        "target_date", "fetch_id", "page_no", "pos", "record_v", "record_t"
    )


def plain_list_records(landing: DataFrame, endpoint: str) -> DataFrame:
    """List elements of the splits or queues pages with a 2xx status."""
    pages = _with_parse(
        distinct_pages(landing.where(F.col("endpoint") == endpoint)).where(
            is_2xx(F.col("status"))
        )
    )
    return _records_of(pages, _plain_list).select(
        "target_date", "queue_id", "fetch_id", "page_no", "pos", "record_v", "record_t"
    )


def stats_records(landing: DataFrame) -> DataFrame:
    """Per stats fetch the chosen statistics value and whether it is usable."""
    p = _with_parse(distinct_pages(landing.where(F.col("endpoint") == "stats")))
    choice = _stats_choice()
    usable = (
        F.coalesce(is_2xx(F.col("status")), F.lit(False))
        & F.col("_v").isNotNull()
        & variant_is_object(choice)
    )
    return p.select(
        "fetch_id",
        "target_date",
        "queue_id",
        usable.alias("usable"),
        F.when(usable, choice).alias("record_v"),
    )


def fetch_choice(facts: DataFrame) -> DataFrame:
    """Per fetch: its endpoint, date and queue, and whether a load may use
    it (CDRs: complete; other endpoints: no unusable page)."""
    cdr = cdr_fetch_complete(facts).select("fetch_id", F.col("complete").alias("eligible"))
    per = facts.groupBy("fetch_id").agg(
        F.first("endpoint").alias("endpoint"),
        F.first("target_date").alias("target_date"),
        F.first("queue_id").alias("queue_id"),
        (F.count_if(F.col("reason").isNotNull()) == 0).alias("_clean"),
    )
    return per.join(cdr, "fetch_id", "left").select(
        "fetch_id",
        "endpoint",
        "target_date",
        "queue_id",
        F.when(F.col("endpoint") == "cdrs", F.coalesce(F.col("eligible"), F.lit(False)))
        .otherwise(F.col("_clean"))
        .alias("eligible"),
    )


def landing_fetch_audit(facts: DataFrame) -> DataFrame:
    """Per endpoint, date and queue (NULL a value): fetch attempts, distinct
    pages, duplicate copies, unusable pages, the latest fetch and the one a
    load would use."""
    eligible = fetch_choice(facts).select("fetch_id", "eligible")
    j = facts.join(eligible, "fetch_id", "left")
    return j.groupBy("endpoint", "target_date", "queue_id").agg(
        F.countDistinct("fetch_id").alias("fetches"),
        F.count(F.lit(1)).alias("pages"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_pages"),
        F.max("fetch_id").alias("latest_fetch_id"),
        F.max(F.when(F.col("eligible"), F.col("fetch_id"))).alias("chosen_fetch_id"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )
