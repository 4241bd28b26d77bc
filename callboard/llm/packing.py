"""Packing documents into training sequences with a controlled mixture.

Each source is a queue of documents. In every round each queue is credited
its share of one sequence, and a document is served in the first round whose
accumulated credit covers it: deficit round-robin. What a queue
has not used stays to its credit in later rounds, over all partitions of
the data. At any point of the output a source is therefore at most one
document away from its target share. When a queue is empty, the others go on.

The round of a document follows from the ids ahead of it in its queue alone, so no
task has to see a whole queue, however large one source is. Documents
are laid end to end in the order served and cut where a sequence is full;
only the last sequence is padded.

NULL and empty texts are an end id. A NULL source is a queue of its own, and
repeated rows are packed each time."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.llm.columns import row_key
from callboard.llm.store import cut, written
from callboard.llm.tokens import encoded

SEQUENCE_TOKENS = 2048


def amounts_ahead(rows: DataFrame, amount: str, order: list[str], within: list[str] = ()) -> DataFrame:
    """``rows`` with ``ahead``: the sum of ``amount`` over the rows before each
    in ``order``, in its group ``within``. Rows are dealt out by ranges of the order, so a
    group of any size is spread over many tasks."""
    order = [*within, *order]
    dealt = cut(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("_range", *within).agg(F.sum(amount).alias("_sum"))
    offsets = sums.select("_range", *within, F.coalesce(
        F.sum("_sum").over(before(Window.partitionBy(*within).orderBy("_range"))), F.lit(0)).alias("_before"))
    inside = F.coalesce(F.sum(amount).over(before(Window.partitionBy("_range", *within).orderBy(*order))), F.lit(0))
    return dealt.withColumn("_inside", inside).join(offsets, ["_range", *within]).withColumn(
        "ahead", F.col("_before") + F.col("_inside")).drop("_range", "_before", "_inside")


def serving_order(lengths: DataFrame, shares: dict[str, float] | None, sequence_tokens: int) -> DataFrame:
    """``lengths`` (``source, part, part_start, n_tokens``) with ``position``: the ids served
    before each document. Target shares default to those of the data."""
    rows = amounts_ahead(lengths.withColumn("queue", row_key(F.col("source"))),
                         "n_tokens", ["part", "part_start"], ["queue"])
    if shares is None:
        totals = lengths.groupBy(row_key(F.col("source")).alias("queue")).agg(F.sum("n_tokens").alias("n"))
        everything = lengths.agg(F.sum("n_tokens").alias("all"))
        rows = rows.join(totals.join(F.broadcast(everything)).select("queue", (F.col("n") / F.col("all")).alias("share")), "queue")
    else:
        table = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
        rows = rows.withColumn("share", table[F.col("source")])
    served = F.ceil((F.col("ahead") + F.col("n_tokens")) / (F.col("share") * sequence_tokens))
    rows = rows.select("part", "part_start", "n_tokens", "queue", served.alias("round"))
    return amounts_ahead(rows, "n_tokens", ["round", "queue", "part", "part_start"]).select(
        "part", "part_start", F.col("ahead").alias("position"))


def _pieces(sequence_tokens: int):
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[] for _ in names]
            for doc, n, at, raw in zip(*(batch[c].to_pylist() for c in ("doc_id", "n_tokens", "position", "ids"))):
                ids = np.frombuffer(raw, "<u2" if len(raw) == 2 * n else "<u4").astype("<u4")
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, sequence_tokens)
                    stop = min(n, start + sequence_tokens - offset)
                    part = ids[start:stop].tobytes()
                    for column, value in zip(rows, (doc, start, stop - start, zlib.crc32(part), n, sequence, offset, part)):
                        column.append(value)
                    start = stop
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, rows)], names=names)
    return run


def packed_pieces(docs: DataFrame, tokenizer: str, end_id: int, shares: dict[str, float] | None = None,
                  sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all documents: where each starts in its document and in
    its sequence, its length and checksum, and its ids as little-endian 32-bit integers."""
    tokens = written(encoded(docs.select("doc_id", "source", "text"), tokenizer, end_id, packed=True),
                     "tokens", compression="zstd")
    order = serving_order(tokens.select("source", "part", "part_start", "n_tokens"), shares, sequence_tokens)
    return tokens.drop("source").join(order, ["part", "part_start"]).mapInArrow(
        _pieces(sequence_tokens), "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
        "doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")
