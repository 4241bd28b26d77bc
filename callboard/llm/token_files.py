"""Token ids in Parquet files from which single columns and pages can be read.

Documents are sorted by ``doc_id`` over all files. Each row has the ids as a list
column, which Parquet stores as dictionary codes, and small columns that say
where they stand. Row groups and pages have a set size, and Parquet's page index gives
the range of ``doc_id`` in every page, so a reader that wants lengths, or a few
documents, reads only those pages.

NULL and empty texts have just the end id. Rows that repeat a ``doc_id`` stand
next to each other, ordered by their text."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.llm.tokens import encoded

LAYOUT = {
    "compression": "zstd",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(2 << 20),
}


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) in order of ``doc_id``."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded(ordered, tokenizer, end_id).write.options(**LAYOUT).parquet(folder)


def part_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """``part, ahead``: the ids in all files before each one. Reads two small columns."""
    totals = spark.read.parquet(folder).groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["ids"]
        raw, ends = np.asarray(lists.values).astype("<u4").data.cast("B"), np.asarray(lists.offsets) * 4
        sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in batch.schema.names if c != "ids"), pa.array(sums, pa.int64())],
            names=[*(c for c in batch.schema.names if c != "ids"), "ids_crc32"])


def read_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, from the files: its first id's place in the whole, its
    number of ids and their checksum."""
    rows = spark.read.parquet(folder).mapInArrow(
        _checksums, "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(part_offsets(spark, folder), "part").select(
        "doc_id", (F.col("ahead") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")
