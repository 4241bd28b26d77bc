"""Taking the stored tables back to what they were before a date was loaded.

Each load keeps the days that it replaced and the inputs that it applied. So the
newest loads are undone by putting the old days back. If the oldest of them also loaded
earlier dates, its kept inputs are applied again for those dates alone. Neither needs the landed responses or
the tables as they were first given."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.operators import merge as M
from callboard.plans import load as P
from callboard.sources import changes as CH
from callboard.sources.tables import Warehouse


def loads_in_effect(changes: list[CH.Change]) -> list[CH.Change]:
    """The loads that were not undone since, the oldest first."""
    loads: list[CH.Change] = []
    for change in changes:
        loads = [c for c in loads if c.name not in change.note.get("undone", ())]
        if "load" in change.note:
            loads.append(change)
    return loads


def _kept_inputs(wh: Warehouse, load: dict, end: dt.date) -> P.Inputs:
    """What a load applied for its dates before ``end``."""
    def rows(name: str, date: str) -> DataFrame:
        return wh.spark.read.parquet(f"{wh.root}/{load['inputs']}/{name}").where(F.col(date) < F.lit(end))

    early = lambda dates: [d for d in map(dt.date.fromisoformat, dates) if d < end]
    return P.Inputs(
        early(load["dates"]), early(load["accepted"]), rows("batch", "target_date"), rows("stats_rows", "date_start"),
        M.split_writes(rows("split_rows", "target_date")), load["inputs"],
    )


def take_back(wh: Warehouse, undo_from: dt.date) -> bool:
    """Undo the loads from the first one that loaded a date on or after ``undo_from``.

    What people have entered since then stays: the trust row as they set it, and their
    explanations and sign-offs, also of days whose verdict is undone. Returns whether there was
    anything to undo. All tables go back together."""
    CH.settle(wh.spark, wh.root)
    changes = CH.history(wh.folders)
    loads = loads_in_effect(changes)
    late = [max(c.note["load"]["dates"], default="") >= str(undo_from) for c in loads]
    undone = loads[late.index(True):] if any(late) else []
    if not undone:
        return False
    old: dict[str, str | None] = {}
    for change in reversed(undone):
        old |= change.note["load"]["before"]
    old = {place: source for place, source in old.items() if place.rpartition("/")[0] not in old}
    gone = [source for source in old.values() if source and not wh.folders.exists(source)]
    if gone:
        raise FileNotFoundError(f"the old rows in {gone[0]} were deleted, so the load of {undo_from} cannot be undone")
    entered = {place for c in changes if c.name > undone[0].name and not c.note for place in c.moves}
    verdicts = wh.read("validation_days")
    with wh.changing(undone=[c.name for c in undone]) as change:
        change.moves |= old
        if "trust_state.parquet" in entered:
            change.moves.pop("trust_state.parquet", None)
        load = undone[0].note["load"]
        inputs = _kept_inputs(wh, load, undo_from)
        if inputs.dates:
            P.apply_load(wh, inputs, load["numbers"], load["threshold"], dt.datetime.fromisoformat(load["now"]), load["point_in_time"])
        if "validation_days.parquet" in entered:
            wh.write("validation_days", M.keep_entries(wh.read("validation_days"), verdicts))
    return True
