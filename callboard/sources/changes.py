"""Changes to stored tables that are either made as a whole or not at all.

A change first writes its new folders under ``<root>/_staging/<change>``. Then one small file, the
plan, is put beside them. It lists which folder goes where, and from then on the change counts.
The folders are moved into place, what they replace is moved to ``<root>/_replaced/<change>``, and the
plan follows it as the last step.

If the job stops before the plan is there, the tables hold their old rows and the staged folders are
ignored. If it stops later, whoever reads or writes the tables next finds the plan and makes
the remaining moves, each of which can be repeated. One job at a time may change the tables of a root.

What was replaced stays, so that tables can be taken back. Old folders of ``_replaced`` may be deleted by
hand once nobody wants to go back to them."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

PLAN = "plan.json"


class Folders:
    """The few file operations that Spark's readers and writers lack, through
    the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.jvm = spark.sparkContext._jvm
        self.root = root.rstrip("/")
        self.fs = self.path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}".rstrip("/"))

    def exists(self, name: str) -> bool:
        return self.fs.exists(self.path(name))

    def names(self, name: str) -> list[str]:
        """The names in a folder, sorted; none if it is a file or missing."""
        folder = self.path(name)
        if not self.fs.exists(folder) or not self.fs.getFileStatus(folder).isDirectory():
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(folder))

    def remove_own(self, name: str) -> None:
        """Delete a folder that this run has made."""
        self.fs.delete(self.path(name), True)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to a place where nothing is yet."""
        place = self.path(target)
        self.fs.mkdirs(place.getParent())
        if not self.fs.rename(self.path(source), place):
            raise OSError(f"cannot move {self.root}/{source} to {target}")

    def read(self, name: str) -> str:
        stream = self.fs.open(self.path(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Write a small file that is either there with all its text or not at all."""
        draft = f"{name}.{uuid.uuid4().hex}"
        stream = self.fs.create(self.path(draft))
        stream.write(bytearray(text.encode()))
        stream.close()
        self.move(draft, name)


@dataclass
class Change:
    """Folders to put in place: ``moves`` maps a place below the root to the folder that goes there, or to
    None if the place is to be left empty. ``note`` says what the change was for."""

    name: str
    moves: dict[str, str | None] = field(default_factory=dict)
    note: dict = field(default_factory=dict)

    @property
    def staging(self) -> str:
        return f"_staging/{self.name}"


def new_change(folders: Folders, note: dict | None = None) -> Change:
    """A change that comes after all earlier ones."""
    last = max((int(n[:8]) for n in folders.names("_replaced")), default=0)
    return Change(f"{last + 1:08d}-{uuid.uuid4().hex[:8]}", note=note or {})


def publish(folders: Folders, change: Change) -> None:
    """Make the change count, and put its folders in place."""
    folders.write(f"{change.staging}/{PLAN}", json.dumps({"moves": change.moves, "note": change.note}))
    _settle(folders, change.name)
    folders.remove_own(change.staging)


def _settle(folders: Folders, name: str) -> None:
    """Make those moves of a planned change that are still to be made."""
    staging, replaced = f"_staging/{name}", f"_replaced/{name}"
    for place, source in json.loads(folders.read(f"{staging}/{PLAN}"))["moves"].items():
        waiting = source is not None and folders.exists(source)
        if folders.exists(place) and not folders.exists(f"{replaced}/{place}") and (waiting or source is None):
            folders.move(place, f"{replaced}/{place}")
        if waiting:
            folders.move(source, place)
    folders.move(f"{staging}/{PLAN}", f"{replaced}/{PLAN}")


def settle(spark: SparkSession, root: str) -> None:
    """Finish a change that an interrupted job left half made."""
    folders = Folders(spark, root)
    for name in folders.names("_staging"):
        if folders.exists(f"_staging/{name}/{PLAN}"):
            _settle(folders, name)


def history(folders: Folders) -> list[Change]:
    """All changes that were made, the oldest first."""
    names = [n for n in folders.names("_replaced") if folders.exists(f"_replaced/{n}/{PLAN}")]
    return [Change(n, **json.loads(folders.read(f"_replaced/{n}/{PLAN}"))) for n in names]
