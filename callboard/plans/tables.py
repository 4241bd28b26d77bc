"""Creating the stored tables and discovering queues."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callboard.operators import catalog as CAT
from callboard.operators import merge as M
from callboard.operators import normalize as N
from callboard.sources import landing as L
from callboard.sources.schemas import STORED_TABLES
from callboard.sources.tables import (
    PARTITION_DATES,
    Warehouse,
    file_layout,
    table_path,
    try_read_table,
)

LAYOUT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("ordinal", T.IntegerType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("data_type", T.StringType(), True),
    ]
)


def tables_init(
    spark: SparkSession,
    warehouse: str,
    layouts: dict[str, T.StructType] | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Create each of the six stored tables that ``warehouse`` lacks, empty,
    with the given column layout (default: the declared schemas); leave
    existing tables and their rows alone; seed the trust row. Returns one
    row per table and column with its Spark SQL type name."""
    layouts = layouts or STORED_TABLES
    wh = Warehouse(spark, warehouse)
    with wh.changing():
        for name, schema in layouts.items():
            if try_read_table(spark, warehouse, name) is None:
                rows = spark.createDataFrame([], schema)
                if name == "trust_state":
                    seed = M.trust_seed(spark.createDataFrame([], STORED_TABLES[name]), now)
                    rows = rows.unionByName(seed, allowMissingColumns=True).select(*rows.columns)
                wh.write(name, rows, as_given=True)
    trust = wh.read("trust_state")
    if trust.where(F.col("id") == 1).limit(1).count() == 0:
        wh.write("trust_state", M.trust_seed(trust, now))
    rows = []
    for name in layouts:
        for i, f in enumerate(file_layout(spark, warehouse, name).fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, LAYOUT_SCHEMA)


class RowsDiffer(ValueError):
    """A rewritten table does not hold exactly the rows of the old one."""


def _contents(df: DataFrame) -> tuple:
    """Row count and sum of row hashes: equal for equal rows in any order."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def tables_compact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rewrite the call and queue tables into a folder per date with few files
    each, and count what each partition holds.

    Rows are regrouped by date before the write; large dates are split over several
    tasks. Each new table is compared with the old one before it replaces it. Rows without
    a date have a partition of their own. Loads keep this form."""
    with wh.changing():
        for name in PARTITION_DATES:
            root = wh.home(name)
            old = spark.read.parquet(table_path(root, name)).select(*file_layout(spark, root, name).names)
            new = spark.read.schema(old.schema).parquet(f"{wh.root}/{wh.write(name, old, as_given=True)}")
            if _contents(new.select(*old.columns)) != _contents(old):
                raise RowsDiffer(f"the new copy of {name} does not hold the rows of the old one")
    counts = [
        spark.read.parquet(table_path(wh.root, name)).groupBy(
            F.lit(name).alias("table_name"), F.to_date(PARTITION_DATES[name]).alias("partition_date")
        ).agg(F.count(F.lit(1)).alias("row_count"), F.max("ingested_at").alias("last_ingested_at"))
        for name in PARTITION_DATES
    ]
    return reduce(DataFrame.unionByName, counts)


def queue_bootstrap(
    spark: SparkSession,
    wh: Warehouse,
    now: dt.datetime | None = None,
    whole_word: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Discover queues from landed catalogue responses, label them from
    their descriptions and upsert them into ``queue_config`` (written as a
    new snapshot). Returns the new table and the records without an id."""
    now = now or dt.datetime.now()
    landing = wh.read("api_landing").where(F.col("endpoint") == "queues")
    normalized = N.queue_catalog_normalize(L.plain_list_records(landing, "queues"))
    catalog = CAT.latest_catalog(normalized, whole_word)
    no_id = normalized.where(F.col("queue_id").isNull())
    new = CAT.queue_config_upsert(wh.read("queue_config"), catalog, now)
    wh.write("queue_config", new)
    return wh.read("queue_config"), no_id
