"""Intermediate results, kept in the shared folder of ``spark.checkpoint.dir``
so that losing an executor loses none of them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from callboard.session import checkpoint_root, fresh_folder


def cut(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read from the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """The same rows as a Parquet table in a new shared folder, for wide rows
    of which later steps read single columns."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
