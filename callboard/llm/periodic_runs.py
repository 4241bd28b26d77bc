"""Periodic runs: stretches of words that repeat with one period, as a stuck
generator or a broken template writes them.

A run is a longest stretch of consecutive words in which words ``period`` apart are
equal, for its smallest such period. It counts if it has at least ``min_words`` words and
``min_repeats`` periods. The words of such a run equal those one period later over a
guaranteed length. So k-grams of at most that length are indexed, and each one is paired with its next
occurrence: within a run with a period of up to k words, that is exactly one period
later. A pair is a seed on the diagonal of its lag; it is extended to the first
differing word. A table with the furthest word compared per lag skips the other seeds
of the same run. Short k-grams serve the short periods, and each round doubles k for periods up to
twice as long, keeping only k-grams that occur again.

Spark deals out the documents. A task takes a few megabytes of text at once, or one longer
text, so no text is cut. NULL and empty texts have no runs, and repeated rows get equal results.
Columns other than ``doc_id`` and ``text`` are not read, so their names can't clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.llm.tokens import slices

MIN_WORDS = 6
MIN_REPEATS = 4

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def grams(name: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the stretches made of those named at ``i`` and ``i + shift``.

    Returns the new names (-1 for a stretch that occurs once), and the places of stretches that
    occur again with the distance to the next occurrence, in order of place."""
    at = np.flatnonzero(name[:-shift] >= 0)
    at = at[name[at + shift] >= 0]
    if not len(at):
        return np.full(len(name), -1), at, at
    pair = name[at] * (name.max(initial=0) + 1) + name[at + shift]
    order = np.argsort(pair, kind="stable")
    at, pair = at[order], pair[order]
    again = pair[1:] == pair[:-1]
    named = np.full(len(name), -1)
    repeated = np.append(again, False) | np.append(False, again)
    named[at[repeated]] = np.cumsum(np.append(True, ~again))[repeated]
    places, gaps = at[:-1][again], np.diff(at)[again]
    order = np.argsort(places)
    return named, places[order], gaps[order]


def first_difference(words: np.ndarray, at: int, lag: int) -> int:
    """The first place from ``at`` whose word differs from the one ``lag`` later."""
    size = 64
    while True:
        later = words[at + lag:at + lag + size]
        differ = words[at:at + len(later)] != later
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, 2 * size


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows of start, length and period, by start, then period.

    ``words`` holds word numbers; several texts may follow each other if each ends with a
    number that occurs nowhere else, the last one too. ``min_repeats`` is at least 3."""
    size = min(max(min_words, min_repeats * p) - p for p in range(1, min_words + 1))
    name, width, shortest, found, compared = words.astype(np.int64), 1, 1, [], {}
    while (name >= 0).any() and shortest * min_repeats <= len(words):
        longer = min(2 * width, size)
        name, places, gaps = grams(name, longer - width)
        width = longer
        if width < size:
            continue
        seeds = (gaps >= shortest) & (gaps <= width)
        for at, lag in zip(places[seeds].tolist(), gaps[seeds].tolist()):
            if compared.get(lag, -1) < at:
                compared[lag] = end = first_difference(words, at + width, lag)
                if end + lag - at >= max(min_words, min_repeats * lag):
                    found.append((at, end + lag - at, lag))
        shortest, size = width + 1, 2 * width
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def _runs_of(texts: pa.Array, min_words: int, min_repeats: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repeats."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    words = split.flatten()
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    text_no = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())[filled]
    coded = words.filter(pa.array(filled)).dictionary_encode()
    n = np.bincount(text_no, minlength=len(texts))
    place = np.arange(len(text_no)) + text_no  # each text is followed by a separator
    line = np.empty(len(text_no) + len(texts), np.int64)
    ends = np.cumsum(n + 1) - 1
    line[place], line[ends] = coded.indices.to_numpy(), len(coded.dictionary) + np.arange(len(texts))

    start, length, period = find_runs(line, min_words, min_repeats).T
    owner = np.searchsorted(ends, start)
    first = np.append(0, ends[:-1] + 1)
    runs = pa.StructArray.from_arrays(
        [pa.array(start - first[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    run_ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts))))
    repeats = np.zeros(len(line) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, start + length, -1)
    kept = np.cumsum(repeats)[place] == 0
    kept_ends = np.append(0, np.cumsum(np.bincount(text_no[kept], minlength=len(texts))))
    kept_words = pc.take(coded.dictionary, coded.indices.filter(pa.array(kept)))
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_ends, pa.int32()), kept_words), " ")
    return pa.ListArray.from_arrays(pa.array(run_ends, pa.int32()), runs), collapsed


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """One row per document: ``doc_id``; ``runs``, by start, then period; and ``collapsed``, its
    words joined by one space, where each run keeps only its first period.

    Words are separated by ASCII white space and numbered from 0."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                runs, collapsed = _runs_of(rows["text"], min_words, min_repeats)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], runs.cast(RUNS), collapsed], names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_digests(runs: DataFrame) -> DataFrame:
    """Number of runs, the longest one (the first, then the shortest period, on ties), and checksums of
    all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    return runs.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("-(1000 * longest.length div longest.period)").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
