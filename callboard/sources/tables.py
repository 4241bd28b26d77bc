"""Reading and writing stored tables.

A table named ``t`` lives at ``<root>/t.parquet``: a single Parquet file or
a folder of them. The call and queue tables written by this package are folders
partitioned by ``call_date`` (see ``DAY_COLUMNS``), so a load rewrites only the days it changes.

A :class:`Warehouse` writes into ``root`` and reads a table from ``root``
when it is there, else from an optional read-only ``seed`` folder. With
``seed`` unset (or equal to ``root``) the tables are updated in place. Several tables can
be changed together, and an interrupted write leaves all of them as they were
(see ``callboard.sources.changes``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callboard.sources import changes as CH
from callboard.sources.schemas import ALL_TABLES

PARTITION_COLUMN = "call_date"

#: The column whose date a row's partition is, for the call and queue tables and for all tables kept by day.
PARTITION_DATES = {"raw_cdrs": "start_time", "raw_queue_stats": "date_start", "raw_queue_splits": "interval_ts"}
DAY_COLUMNS = PARTITION_DATES | {"landed_pages": "target_date"}

# Rows are regrouped by day before they are written, which gives few files per day.
# Spark splits a day that holds a large part of all rows over several tasks. Files are capped in rows.
MAX_RECORDS_PER_FILE = 5_000_000

#: The folder of rows without a date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
DAY_FOLDER = f"{PARTITION_COLUMN}="


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def declared(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the declared columns of table ``name``, in their order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ALL_TABLES[name].fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema, in
    declared column order. Raises ``AnalysisException`` when absent."""
    CH.settle(spark, root)
    return declared(spark.read.schema(ALL_TABLES[name]).parquet(table_path(root, name)), name)


def on_days(date: Column, days: Iterable[dt.date | None]) -> Column:
    """Whether a date is one of ``days``, where None stands for a missing date."""
    days = set(days)
    found = date.isin([F.lit(d) for d in sorted(days - {None})]) if days - {None} else F.lit(False)
    return F.coalesce(found, F.lit(False)) | date.isNull() if None in days else found


def off_days(date: Column, days: Iterable[dt.date | None]) -> Column:
    """Whether a date is none of ``days``. A missing date is off them unless None is among them."""
    return ~F.coalesce(on_days(date, days), F.lit(False))


def read_days(spark: SparkSession, root: str, name: str, days: Iterable[dt.date | None]) -> DataFrame:
    """Stored rows of the given days (None: without a date). On a table
    partitioned by ``call_date`` the filter is a partition filter, so only those day folders are read; on
    plain files a range of the date column reaches the scan first."""
    CH.settle(spark, root)
    df = spark.read.schema(ALL_TABLES[name]).parquet(table_path(root, name))
    days = set(days)
    if PARTITION_COLUMN in df.columns:
        return declared(df.where(on_days(F.col(PARTITION_COLUMN), days)), name)
    column = DAY_COLUMNS[name]
    found = on_days(F.to_date(column), days)
    if days and None not in days:
        kind = ALL_TABLES[name][column].dataType
        first, end = (F.lit(d).cast(kind) for d in (min(days), max(days) + dt.timedelta(days=1)))
        found = (F.col(column) >= first) & (F.col(column) < end) & found
    return declared(df.where(found), name)


def file_layout(spark: SparkSession, root: str, name: str) -> T.StructType:
    """The columns that the files of a table have, without its partition column."""
    CH.settle(spark, root)
    fields = spark.read.parquet(table_path(root, name)).schema.fields
    return T.StructType([f for f in fields if f.name != PARTITION_COLUMN or name not in DAY_COLUMNS])


def try_read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        return read_table(spark, root, name)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def at_once(*steps: Callable[[], object]) -> list:
    """Run steps that don't depend on each other at the same time, and return their results.
    Small Spark jobs spend most of their time waiting, so this shortens a load."""
    with ThreadPoolExecutor() as pool:
        return [f.result() for f in [pool.submit(step) for step in steps]]


class Warehouse:
    """Stored tables of one deployment, read with declared schemas."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed and seed.rstrip("/") != self.root else None
        self.folders = CH.Folders(spark, self.root)
        self.change: CH.Change | None = None

    def home(self, name: str) -> str:
        """The folder that holds the table: ``root``, or else ``seed``."""
        return self.root if self.seed is None or self.folders.exists(f"{name}.parquet") else self.seed

    def _pending(self, name: str) -> dict[dt.date | str | None, str | None]:
        """The new folders of a table in the current change, by day, or under ``"all"``."""
        place = f"{name}.parquet"
        moves = self.change.moves if self.change else {}
        days = {p.rpartition("=")[2]: s for p, s in moves.items() if p.startswith(f"{place}/")}
        found = {None if d == NO_DATE else dt.date.fromisoformat(d): s for d, s in days.items()}
        return {"all": moves[place]} if place in moves else found

    def _staged(self, name: str, sources: Iterable[str | None]) -> DataFrame:
        paths = [f"{self.root}/{s}" for s in sources if s is not None]
        schema = ALL_TABLES[name]
        return declared(self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema), name)

    def read(self, name: str) -> DataFrame:
        """The rows of a table. Within a change, these are its new rows."""
        new = self._pending(name)
        if "all" in new:
            return self._staged(name, new.values())
        CH.settle(self.spark, self.root)
        rows = read_table(self.spark, self.home(name), name)
        if new:
            rows = rows.where(off_days(F.to_date(DAY_COLUMNS[name]), new)).unionByName(self._staged(name, new.values()))
        return rows

    def read_days(self, name: str, days: Iterable[dt.date | None]) -> DataFrame:
        """Rows of the given days (None: without a date), reading only those days."""
        new = self._pending(name)
        if "all" in new:
            return self._staged(name, new.values()).where(on_days(F.to_date(DAY_COLUMNS[name]), days))
        CH.settle(self.spark, self.root)
        rows = read_days(self.spark, self.home(name), name, set(days) - set(new))
        if set(days) & set(new):
            rows = rows.unionByName(self._staged(name, [new[d] for d in set(days) & set(new)]))
        return rows

    @contextmanager
    def changing(self, **note) -> Iterator[CH.Change]:
        """Writes within this context take effect together at its end, or
        not at all if it fails. ``note`` is kept with the change."""
        if self.change:
            self.change.note |= note
            yield self.change
            return
        CH.settle(self.spark, self.root)
        change = self.change = CH.new_change(self.folders, note)
        try:
            yield change
        except BaseException:
            self.folders.remove_own(change.staging)
            raise
        finally:
            self.change = None
        if change.moves:
            CH.publish(self.folders, change)

    def replaced_by(self, change: CH.Change, held: dict[str, str | None]) -> dict[str, str | None]:
        """For each place that a change fills anew, the folder that will hold its old rows, or
        None. ``held`` are the folders that the change was to put there before."""
        return {
            place: held[place] if place in held
            else f"_replaced/{change.name}/{place}" if self.folders.exists(place) else None
            for place, source in change.moves.items() if place not in held or held[place] != source
        }

    def _write_by_day(self, rows: DataFrame, name: str, folder: str) -> None:
        (
            rows.withColumn(PARTITION_COLUMN, F.to_date(DAY_COLUMNS[name])).hint("rebalance", PARTITION_COLUMN)
            .write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(PARTITION_COLUMN)
            .parquet(f"{self.root}/{folder}")
        )

    def _new_folder(self, name: str) -> str:
        return f"{self.change.staging}/{uuid.uuid4().hex[:8]}-{name}"

    def write(self, name: str, df: DataFrame, as_given: bool = False) -> str:
        """Replace table ``name`` with ``df``, which may read it. The table gets its declared
        columns, or with ``as_given`` those of ``df``. Returns the new folder, below the root."""
        place = f"{name}.parquet"
        rows = df if as_given else declared(df, name)
        with self.changing() as change:
            folder = self._new_folder(name)
            if name in DAY_COLUMNS:
                self._write_by_day(rows, name, folder)
            if not any(DAY_FOLDER in n for n in self.folders.names(folder)):  # a table without rows is a plain file
                folder = self._new_folder(name)
                rows.write.parquet(f"{self.root}/{folder}")
            for day in [p for p in list(change.moves) if p.startswith(f"{place}/")]:
                del change.moves[day]
            change.moves[place] = folder
        return folder

    def write_days(self, name: str, df: DataFrame, days: Iterable[dt.date | None]) -> None:
        """Replace the rows of ``days`` (None: without a date) with ``df``, which
        holds all their new rows and no others. Other days keep their files. The warehouse must have
        the table by day already, see ``adopt``."""
        if not self.is_by_day(name) or "all" in self._pending(name):  # it has no rows yet, or all are new
            others = self.read(name).where(off_days(F.to_date(DAY_COLUMNS[name]), days))
            self.write(name, others.unionByName(declared(df, name)))
            return
        with self.changing() as change:
            folder = self._new_folder(name)
            self._write_by_day(declared(df, name), name, folder)
            written = {n for n in self.folders.names(folder) if n.startswith(DAY_FOLDER)}
            wanted = {f"{DAY_FOLDER}{NO_DATE if d is None else d}" for d in days}
            if written - wanted:
                raise ValueError(f"{name} has rows of other days than those to replace: {sorted(written - wanted)}")
            for day in wanted:
                change.moves[f"{name}.parquet/{day}"] = f"{folder}/{day}" if day in written else None

    def is_by_day(self, name: str) -> bool:
        """Whether the warehouse has the table as a folder for each day."""
        return any(n.startswith(DAY_FOLDER) for n in self.folders.names(f"{name}.parquet"))

    def create(self, *names: str) -> None:
        """Make sure that the tables are there, without rows if they are new."""
        for name in names:
            if not self.folders.exists(f"{name}.parquet"):
                self.write(name, self.spark.createDataFrame([], ALL_TABLES[name]))

    def adopt(self, *names: str) -> None:
        """Give the warehouse its own copy of those tables that it lacks or has not by day yet.
        Their rows stay the same. Call it before the change that writes them."""
        lacking = [n for n in names if not (
            self.is_by_day(n) if n in DAY_COLUMNS else self.folders.exists(f"{n}.parquet"))]
        if lacking:
            with self.changing():
                at_once(*[partial(self._copy, name) for name in lacking])

    def _copy(self, name: str) -> None:
        self.write(name, self.read(name))
