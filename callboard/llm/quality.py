"""Quality rules: text statistics of each document and lines that too many
documents of one host share.

A document fails at once if it is very short or mostly repeats itself. For
the others, lines are normalised (lower case, without white space and
punctuation around them) and hashed, and the distinct texts holding each line are counted per host. A line
in more than ``max_documents`` texts is boilerplate: it is removed from every
document but the first that has it, and a document that keeps too little of
its text is rejected. Exact copies count as one text, so copying alone
doesn't make a line boilerplate.

Only SQL functions are used. Shuffled rows carry hashes and counts, never
text. A line shared by any number of documents is counted by partial
aggregates. NULL text is an empty document, a NULL host is a host of its own,
and repeated rows get equal verdicts.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.llm.columns import WHITE, let, row_key, words
from callboard.llm.store import cut

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_DOCUMENTS = 20
MIN_KEPT_SHARE = 0.5


def _long(c: Column) -> Column:
    return c.cast("long")


def repeated_words(tokens: Column) -> Column:
    """Number of words inside any window of five words that the text holds
    at least twice, the first time included."""

    def windows(h: Column) -> Column:
        return F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]),
        )

    def twice(s: Column) -> Column:
        same = lambda i, x: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        return F.array_sort(F.transform(
            F.filter(s, lambda x, i: same(i - 1, x) | same(i + 1, x)), lambda x: x["at"]
        ))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda p, i: F.least(
                F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda a, b: a + b,
        )

    def count(w: Column) -> Column:
        by_hash = F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        some = F.size(F.array_distinct(w)) < F.size(w)
        return F.when(some, let(by_hash, lambda s: let(twice(s), covered))).otherwise(F.lit(0))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: let(windows(h), count))


def line_key(host: Column, line: Column) -> Column:
    """Key of a normalised line on its host; NULL if nothing is left of it."""
    plain = F.lower(F.trim(line, F.lit(WHITE + string.punctuation)))
    return F.when(plain != "", F.xxhash64(host, plain))


def text_facts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per document its row key, text key, statistics and line keys."""
    text = F.coalesce(F.col("text"), F.lit(""))
    without_symbols = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SYMBOLS, text)
    lines = F.split(text, "\n")
    with_word = F.filter(lines, lambda x: F.trim(x, F.lit(WHITE)) != "")
    return (
        docs.select("doc_id", F.col(host).alias("host"), "text", words(F.col("text")).alias("w"))
        .select(
            "doc_id",
            row_key(F.col("doc_id"), F.col("host"), F.col("text")).alias("row_key"),
            F.xxhash64(text).alias("text_key"),
            _long(F.size("w")).alias("n_words"),
            _long(F.length(F.array_join("w", ""))).alias("word_chars"),
            _long(F.length(text) - F.length(without_symbols)).alias("n_symbols"),
            _long(let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
            _long(repeated_words(F.col("w"))).alias("n_repeat_words"),
            F.transform(lines, lambda x: F.struct(
                line_key(F.col("host"), x).alias("key"), F.length(x).alias("chars"))).alias("lines"),
        )
    )


def frequent_lines(facts: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Line keys in more than ``max_documents`` distinct texts of a host,
    with the text of the smallest ``doc_id`` that has them."""
    return (
        facts.select("doc_id", "text_key", F.explode(F.array_distinct(F.col("lines.key"))).alias("key"))
        .filter(F.col("key").isNotNull())
        .groupBy("key", "text_key").agg(F.min("doc_id").alias("doc_id"))
        .groupBy("key").agg(F.count(F.lit(1)).alias("n_documents"),
                            F.min(F.struct("doc_id", "text_key"))["text_key"].alias("first_text"))
        .filter(F.col("n_documents") > max_documents)
    )


def judge(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS,
          min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """One row per document: statistics, ``base_failed``, the characters and
    0-based numbers of its removed lines, and ``kept``."""
    facts = cut(text_facts(docs, host))
    removed = (
        facts.select("row_key", "text_key", F.posexplode("lines").alias("line_no", "line"))
        .select("row_key", "text_key", "line_no", F.col("line.key").alias("key"), F.col("line.chars").alias("chars"))
        .join(frequent_lines(facts, max_documents), "key")
        .filter(F.col("text_key") != F.col("first_text"))
        .groupBy("row_key", "line_no").agg(F.min("chars").alias("chars"))
        .groupBy("row_key").agg(F.sum("chars").alias("removed_chars"),
                                F.sort_array(F.collect_list("line_no")).alias("removed_lines"))
    )
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda a, x: a + x["chars"])
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    removed_chars = F.coalesce("removed_chars", F.lit(0).cast("long"))
    return facts.join(removed, "row_key", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (chars - removed_chars >= min_kept_share * chars)).alias("kept"),
        removed_chars.alias("removed_chars"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        "row_key",
    )


def apply_rules(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that pass, with their columns, without removed lines."""
    verdicts = (
        judge(docs, host, **limits).filter("kept")
        .select(F.col("row_key").alias("_key"), F.col("removed_lines").alias("_removed"))
        .dropDuplicates(["_key"])
    )
    left = F.array_join(
        F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains(F.col("_removed"), i)), "\n")
    text = F.when(F.size("_removed") > 0, left).otherwise(F.col("text"))
    out = (
        docs.withColumn("_key", row_key(F.col("doc_id"), F.col(host), F.col("text")))
        .join(verdicts, "_key").withColumn("text", text)
    )
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
