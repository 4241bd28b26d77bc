"""Sharding over fixed virtual slots.

Records are hashed by key into a fixed number of slots. The bytes of each
slot are summed, and a slot-to-shard map says which shard holds each slot.
Rebalancing edits that map: it moves single slots from the fullest to the
emptiest shard until no move helps, so most rows stay where they are. Every
edit is stored as a new version of the map.

The map has as many rows as there are slots, whatever the size of the data,
so it is edited on the driver and joined by broadcast. Rows of one key share a
slot. NULL keys are a key of their own; a NULL text has no bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.llm.store import cut

SLOTS = 8192
ROW_BYTES = 8


def slot_of(*key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def rebalance(slot_map: list[int], sizes: list[int], shards: int) -> list[int]:
    """The map after moving slots so that shard sizes are nearly equal.

    Each step takes the fullest and the emptiest shard and moves the slot
    that best halves their difference. It ends when no slot of the fullest
    shard is smaller than that difference."""
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, shard in enumerate(slot_map):
        held[shard][slot] = sizes[slot]
    total = [sum(h.values()) for h in held]
    while True:
        full, empty = (max(range(shards), key=total.__getitem__), min(range(shards), key=total.__getitem__))
        gap = total[full] - total[empty]
        movable = [(abs(gap - 2 * size), slot) for slot, size in held[full].items() if 0 < size < gap]
        if not movable:
            break
        slot = min(movable)[1]
        size = held[full].pop(slot)
        held[empty][slot] = size
        total[full] -= size
        total[empty] += size
    out = list(slot_map)
    for shard, slots in enumerate(held):
        for slot in slots:
            out[slot] = shard
    return out


def slot_sizes(rows: DataFrame) -> DataFrame:
    """Rows and bytes of each slot, from columns ``virtual_slot`` and ``size``."""
    return rows.groupBy("virtual_slot").agg(
        F.count(F.lit(1)).alias("slot_rows"), F.sum("size").alias("slot_bytes"))


def slot_table(spark: SparkSession, **columns: list[int]) -> DataFrame:
    """A table with one row per slot: ``virtual_slot`` and the given columns."""
    listed = [F.split(F.lit(",".join(map(str, v))), ",").cast("array<bigint>").alias(k) for k, v in columns.items()]
    rows = spark.range(1).select(F.posexplode(F.arrays_zip(*listed)).alias("virtual_slot", "of"))
    return rows.select("virtual_slot", *[F.col(f"of.{k}").alias(k) for k in columns])


def balanced_shards(docs: DataFrame, shards: int, folder: str, slots: int = SLOTS) -> DataFrame:
    """Every document with its shard and its place there, gapless from 0.

    ``folder`` gets the map: version 1 deals slots round-robin, version 2 is
    balanced by bytes."""
    spark = docs.sparkSession
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = cut(docs.select(
        "doc_id",
        (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        slot_of(F.col("doc_id"), slots=slots).alias("virtual_slot"),
    ))
    per_slot = {r[0]: (r[1], r[2]) for r in slot_sizes(rows).collect()}
    counts, sizes = ([per_slot.get(s, (0, 0))[k] for s in range(slots)] for k in (0, 1))
    first = [s % shards for s in range(slots)]
    placed = rebalance(first, sizes, shards)

    ahead, before = [0] * shards, []
    for slot, shard in enumerate(placed):
        before.append(ahead[shard])
        ahead[shard] += counts[slot]
    slot_table(spark, shard=first).write.parquet(f"{folder}/version=1")
    slot_table(spark, shard=placed, rows_before=before).write.parquet(f"{folder}/version=2")
    current = spark.read.parquet(f"{folder}/version=2")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (
        rows.withColumn("place", place).join(F.broadcast(current), "virtual_slot")
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                (F.col("rows_before") + F.col("place") - 1).alias("slot"),
                F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
    )
