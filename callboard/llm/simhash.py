"""Near-duplicate documents by SimHash and Golay-code fuzzy hashing.

A fingerprint has 64 bits; two documents are linked if theirs differ in at
most four. To find all such pairs without comparing everything, the
fingerprint is cut into three segments of at most 23 bits. The binary Golay
code has 4096 codewords, and every 23-bit word is within three bits of
exactly one of them. Segments that differ in one bit, or in two, are found
through the codewords nearest to the segment and to its one-bit neighbours
(one to six in number).

Four wrong bits over three segments leave two segments that have either at
most one wrong bit each, or none and two. The first case is found by the pair of codewords of two segments,
the second by one whole segment with a codeword of the next. Every pair within four
bits therefore shares a key, and each candidate is verified by its bit
distance.

Equal fingerprints are one node, so thousands of copies cost no more than
one. Empty and NULL texts have fingerprint zero, which links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callboard.llm.columns import row_key
from callboard.llm.linking import components_by_keys, shared_keys
from callboard.llm.store import cut

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: First bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the (23, 12) Golay code.
GENERATOR = 0b110001110101
#: Shingles whose bits are counted at once, to bound memory on long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, as a signed 64-bit integer."""
    tokens = (text or "").encode().lower().split()  # of bytes: A-Z and ASCII white space only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    last = (ends - 1)[min(shingle_words, len(tokens)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, last)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        part = hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


@lru_cache(1)
def nearest_codeword() -> np.ndarray:
    """For every 23-bit word the number of its nearest Golay codeword."""
    def remainder(words: np.ndarray) -> np.ndarray:
        left = words.copy()
        for bit in range(22, 10, -1):
            left ^= (left >> bit & 1) * np.uint32(GENERATOR << (bit - 11))
        return left

    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], np.uint32)
    fix = np.zeros(1 << 11, np.uint32)
    fix[remainder(errors)] = errors
    words = np.arange(1 << 23, dtype=np.uint32)
    return ((words ^ fix[remainder(words)]) >> 11).astype(np.uint16)


def fuzzy_keys(prints: np.ndarray) -> list[np.ndarray]:
    """The distinct keys of each fingerprint. Two fingerprints within four
    bits share at least one."""
    values = prints.view(np.uint64)
    near = nearest_codeword()
    flips = np.array([0, *(1 << b for b in range(23))], np.uint32)
    parts = [(values >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.uint32) for at, n in SEGMENTS]
    codes = [near[p[:, None] ^ flips[: n + 1]].astype(np.int64) for p, (_, n) in zip(parts, SEGMENTS)]
    keys = []
    for i in range(3):
        j = (i + 1) % 3
        kind = np.int64(i) << 40
        keys.append(kind | codes[i][:, :1] << 12 | codes[j])
        keys.append(kind | codes[i] << 12 | codes[j][:, :1])
        keys.append(np.int64(i + 3) << 40 | parts[i].astype(np.int64)[:, None] << 12 | codes[j])
    return [np.unique(row) for row in np.hstack(keys)]


def _fingerprints(shingle_words: int):
    @F.pandas_udf(T.LongType())
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in part], dtype="int64")
    return of


@F.pandas_udf(T.ArrayType(T.LongType()))
def _fuzzy_keys(prints: pd.Series) -> pd.Series:
    return pd.Series(fuzzy_keys(prints.to_numpy(np.int64)))


def within_bits(x: Column, y: Column) -> Column:
    return F.bit_count(x["node"].bitwiseXOR(y["node"])) <= MAX_BITS


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document its ``fingerprint`` as 16 hex digits and ``component_id``,
    the smallest ``doc_id`` that a chain of links reaches."""
    return _grouped(docs, shingle_words).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def _grouped(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, row_key, fingerprint`` and the ``first`` row of the component: the one
    with the smallest ``doc_id``, and of rows that share it the one with the smallest key."""
    key = row_key(F.col("doc_id"), F.col("text"))
    prints = cut(docs.select("doc_id", key.alias("row_key"), _fingerprints(shingle_words)("text").alias("node")))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    nodes = cut(prints.groupBy("node").agg(F.min(row).alias("first")))
    keys = nodes.select("node", F.explode(_fuzzy_keys("node")).alias("key"))
    shared = shared_keys(keys).withColumn("mark", F.lit(None).cast("long"))
    groups = components_by_keys(shared, within_bits, close=lambda pairs: pairs)
    linked = nodes.join(groups, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    firsts = linked.groupBy("component").agg(F.min("first").alias("first"))
    return prints.join(linked.select("node", "component").join(firsts, "component").select("node", "first"), "node").select(
        "doc_id", "row_key", F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "first")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component: the one with the smallest ``doc_id``. Rows without
    a ``doc_id`` come last, and unrelated rows that share one all stay."""
    keep = _grouped(docs).select(F.col("first.row_key").alias("_key")).distinct()
    keyed = docs.withColumn("_key", row_key(F.col("doc_id"), F.col("text")))
    return keyed.join(keep, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)
