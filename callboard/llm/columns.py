"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ASCII white space that separates words: space, tab to carriage return.
WHITE = " \t\n\x0b\x0c\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often
    ``body`` names it (also inside lambdas, which would repeat it)."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The white-space separated words of a text; none for NULL."""
    inner = F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, WHITE_RUN))


def row_key(*columns: Column) -> Column:
    """A 64-bit key of a whole row that is never NULL; equal rows share it."""
    return F.xxhash64(*columns, *[c.isNull() for c in columns])
