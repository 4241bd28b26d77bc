"""Entry points ``(spark, tables_dir)`` of the corpus operators.

``tables_dir`` holds ``documents``, ``pages`` and ``benchmark`` as ``<name>.parquet``. Jobs that write
files put them into a new folder under ``spark.checkpoint.dir`` and read them back.
The tokenizer's folder comes from ``TOKENIZER_DIR`` unless given."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from callboard.llm import (decontamination, line_dedup, main_text, packing, quality, sharding, simhash, surrogates,
                           token_files, warc)
from callboard.session import fresh_folder

TOKENIZER = "byte_bpe_50k.json"
SHARDS = 24


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines to remove from each document, as they repeat an earlier one."""
    return line_dedup.repeated_lines(table(spark, tables_dir, "documents")).drop("row_key")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    return quality.judge(table(spark, tables_dir, "documents")).drop("row_key")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    docs = table(spark, tables_dir, "documents")
    return packing.packed_pieces(docs, tokenizer_path(tokenizer), end_id=1).drop("ids")


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document, with shards of nearly equal size."""
    return sharding.balanced_shards(table(spark, tables_dir, "documents"), SHARDS, fresh_folder(spark, "shard-map"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """The documents with surrogates for personal data. The key comes from
    ``SURROGATE_KEY`` unless given; without one, a new key is drawn for this run."""
    key = key or os.environ.get("SURROGATE_KEY", "").encode() or os.urandom(32)
    return surrogates.pseudonymised(table(spark, tables_dir, "documents"), key)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Length and checksum of each document's ids, read from the token files."""
    folder = fresh_folder(spark, "token-files")
    token_files.write_tokens(table(spark, tables_dir, "documents"), folder, tokenizer_path(tokenizer), end_id=2)
    return token_files.read_digests(spark, folder)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the WARC archive of the pages holds, read through its index."""
    folder = fresh_folder(spark, "warc")
    warc.write_archive(table(spark, tables_dir, "pages"), folder)
    return warc.read_archive(spark, folder)


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_text(table(spark, tables_dir, "pages"))
