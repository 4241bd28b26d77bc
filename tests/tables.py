"""Write small hand-made tables as Parquet files, in the stored layout
(``<root>/<name>.parquet``), so tests run the jobs on real folders."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from callboard.sources.schemas import ALL_TABLES

_ARROW = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_schema(name: str) -> pa.Schema:
    return pa.schema(
        [pa.field(f.name, _ARROW[f.dataType.simpleString()]) for f in ALL_TABLES[name].fields]
    )


def write_tables(**tables: list[dict]) -> str:
    """A new folder holding every table; tables not given are empty."""
    root = tempfile.mkdtemp(prefix="callboard-tables-")
    for name in ALL_TABLES:
        rows = tables.get(name, [])
        schema = arrow_schema(name)
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(root, f"{name}.parquet"))
    return root
