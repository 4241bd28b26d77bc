"""Repair of conversations whose turns do not alternate as a chat format asks.

A repaired conversation is empty, or it starts with an optional system turn, and then user and
assistant take turns, the assistant last. Blank and repeated turns are deleted. Any other turn may
be kept, given to the other role, or deleted, and empty turns may be inserted. The cheapest sequence of edits
wins, and of equally cheap ones the one whose letters come first in ASCII order.

Every sequence of edits is one whole number. Its high digits are the cost. Below them each turn has two fixed
places: one for the letter of an edit, preceded by one for an insertion if there is one. Unused places are
zero, so a sequence that ends sooner comes first. The smallest number over the paths from turn to turn decides
cost and letters at once, and the letters are read off its digits.

Turns are ordered by number, NULL first, and by role and text where numbers are equal. NULL roles and texts
count as empty. Spark deals out and sorts the turns by conversation. A task reads them as a stream and
holds one conversation at a time, which must therefore fit into its memory. Columns other than
``conv_id``, ``turn``, ``role`` and ``text`` are not read. A table without rows gives none."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.llm.columns import WHITE

#: Letters of the edits by their digit, and what each edit costs.
LETTERS = " DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

#: Which initials may follow which one, and the role that fits next. "" is the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
FITTING = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = ("user", "assistant")

#: Results handed back to Spark at once.
CONVERSATIONS_AT_ONCE = 200

RESULT = pa.schema([
    *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    ("audit", pa.string()),
    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
])


def fault(role: str, text: str, seen: set) -> str | None:
    """The first fault of a turn: blank, duplicate (role and text were ``seen``), truncated."""
    words = text.strip(WHITE)
    if not words:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return None if words[-1] in ".!?" else "truncated"


def cheapest_edits(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Cost and letters of the edits of a conversation."""
    places = 2 * len(initials) + 1

    def edit(kind: int, place: int) -> int:
        return (COST[kind] << 3 * places) + (kind << 3 * (places - 1 - place))

    best = {"": 0}
    for i, (initial, wrong) in enumerate(zip(initials, faults)):
        ahead = [(last, weight, 2 * i) for last, weight in best.items()]
        ahead += [(FITTING[last], weight + edit(INSERT, 2 * i), 2 * i + 1) for last, weight in best.items()]
        paths = [(last, weight + edit(DELETE, place)) for last, weight, place in ahead]
        if wrong not in ("blank", "duplicate"):
            extra = (TRUNCATED_COST if wrong else 0) << 3 * places
            paths += [(FITTING[last], weight + extra + edit(REROLE, place)) for last, weight, place in ahead]
            paths += [(initial, weight + extra + edit(KEEP, place))
                      for last, weight, place in ahead if initial and initial in NEXT[last]]
        best = {}
        for last, weight in paths:
            best[last] = min(weight, best.get(last, weight))
    ends = [best[""]] + [best[x] for x in "a" if x in best]
    ends += [weight + edit(INSERT, places - 1) for last, weight in best.items() if last == "u"]
    weight = min(ends)
    digits = oct(weight & ((1 << 3 * places) - 1))[2:].zfill(places)
    return weight >> 3 * places, "".join(LETTERS[int(d)] for d in digits if d != "0")


def edited(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns after the edits."""
    left = len(audit) - audit.count("D")
    place, rows, out = -(left % 2), iter(turns), []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter != "D":
            out.append({"role": role if letter == "K" else ROLES[place % 2], "text": text})
            place += 1
    return out


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults, edits and repaired turns of one conversation, given its turns in order."""
    seen: set = set()
    faults = []
    for _, role, text in turns:
        faults.append(fault(role, text, seen))
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]
    numbers = {n for n, *_ in turns if n is not None}
    cost, audit = cheapest_edits(initials, faults)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
        "cost": cost, "audit": audit, "repaired": edited([t[1:] for t in turns], audit),
    }


def repaired(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: missing turn numbers (``gaps``), ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` neighbours, and the ``cost``, letters (``audit``) and
    result (``repaired``) of the edits: D delete, I insert, K keep, R change the role."""
    id_type = turns.schema["conv_id"].dataType
    rows = (
        turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                     *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in islice(batches, 1):
            schema = pa.schema([first.schema.field("conv_id"), *RESULT])
            stream = (row for b in chain([first], batches) for row in zip(*[c.to_pylist() for c in b.columns]))
            results = ({"conv_id": conv_id, **repair([row[1:] for row in group])}
                       for conv_id, group in groupby(stream, itemgetter(0)))
            while some := list(islice(results, CONVERSATIONS_AT_ONCE)):
                yield pa.RecordBatch.from_pylist(some, schema)

    return rows.mapInArrow(
        run, f"conv_id {id_type.simpleString()}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
             "illegal bigint, cost bigint, audit string, repaired array<struct<role: string, text: string>>")


def repair_digests(conversations: DataFrame) -> DataFrame:
    """The repaired conversations with a checksum instead of their turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return conversations.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
