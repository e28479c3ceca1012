"""Spark session set-up and shared scratch space."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on. UTC makes hourly windows whole UTC hours;
# AQE coalesces small shuffle partitions, splits skewed join partitions and
# turns joins with a small measured side into broadcast joins at run time.
# Streaming state (running counts hold a whole vocabulary) lives in RocksDB on
# local disk instead of the executors' heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wordmill", **conf: str) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a local session uses a folder under the SQL
    warehouse. On a cluster that folder could be the driver's own disk, which
    executors don't see, so there the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    try:
        root = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        root = None
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new scratch folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read instead of a
    recomputation, and everything derived from the result sees the same rows.
    """
    path = new_scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
