"""Spark session settings and the shared scratch location.

Jobs that materialise intermediate results write them under the session's
``spark.checkpoint.dir``: a shared, fault-tolerant folder that every
executor can read, so a lost executor never loses staged data. On a local
session with no checkpoint folder set, a fresh local folder is made and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str):
    """A session with adaptive execution and the settings the jobs assume."""
    b = SparkSession.builder.master(master).appName("callboard")
    for k, v in {**SESSION_DEFAULTS, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                 **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. On a local session where none is set,
    a new local folder is made and set; on a cluster one must be configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="callboard-ckpt-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise ValueError(
        "set spark.checkpoint.dir to a shared folder; jobs stage data there"
    )


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/callboard-{purpose}-{uuid.uuid4().hex}"
