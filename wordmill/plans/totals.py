"""A stored table of corpus word totals, kept up to date by merging finished runs.

The store is a folder of versions. Version ``v=N`` holds

* ``totals``: ``word, cnt`` (only positive totals), and
* ``applied``: ``output_path, run_id, submitted_at``, the run whose output
  currently counts for each output path,

and is live once its ``_COMMITTED`` marker exists; readers take the newest
live version, so a merge cut short leaves the previous version in force.
Shards of runs that did not succeed are copied, as they are, to
``set_aside`` (one folder per run, replaced on a repeat).

A merge takes the succeeded word-frequency runs on offer, keeps for each
output path the newest of them and the run already applied (by
``submitted_at``, then ``run_id``), and for each path whose run changes
adds the new run's word totals and subtracts the old run's. The shard table
is scanned once or twice; only the changed runs' shards are summed. Offering
a run again changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.operators.shards import run_word_totals
from wordmill.sources import fs

_VERSION = re.compile(r"v=(\d+)$")
_APPLIED_SCHEMA = "output_path string, run_id bigint, submitted_at timestamp"


def committed_versions(spark: SparkSession, store: str) -> list[int]:
    """Committed version numbers of the store, oldest first."""
    found = []
    for name in fs.list_names(spark, store):
        m = _VERSION.search(name)
        if m and fs.exists(spark, f"{store}/{name}/_COMMITTED"):
            found.append(int(m.group(1)))
    return sorted(found)


def next_version(spark: SparkSession, store: str) -> int:
    """A version number that no folder has, so that what a merge cut short left behind stays untouched."""
    taken = [int(m.group(1)) for m in map(_VERSION.search, fs.list_names(spark, store)) if m]
    return max(taken, default=0) + 1


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """The live word totals: ``word, cnt``."""
    versions = committed_versions(spark, store)
    if not versions:
        return spark.createDataFrame([], "word string, cnt bigint")
    return spark.read.parquet(f"{store}/v={versions[-1]}/totals")


def _read_applied(spark: SparkSession, store: str) -> DataFrame:
    versions = committed_versions(spark, store)
    if not versions:
        return spark.createDataFrame([], _APPLIED_SCHEMA)
    return spark.read.parquet(f"{store}/v={versions[-1]}/applied")


def merge_runs(spark: SparkSession, store: str, runs: DataFrame, shards: DataFrame) -> bool:
    """Merge the finished runs in ``runs`` into the store. Returns whether a new version was written."""
    failed = runs.where(F.col("status") != "SUCCEEDED").select("run_id")
    # One file per run and task, however many tasks read the shards.
    aside = shards.join(failed, "run_id", "left_semi").repartition("run_id", "shard")
    aside.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(
        f"{store}/set_aside"
    )

    offered = runs.where((F.col("job") == "word_frequency") & (F.col("status") == "SUCCEEDED")).select(
        "output_path", "run_id", "submitted_at"
    )
    applied = _read_applied(spark, store)
    newest = Window.partitionBy("output_path").orderBy(F.col("submitted_at").desc(), F.col("run_id").desc())
    chosen = (
        offered.unionByName(applied)
        .withColumn("_n", F.row_number().over(newest))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    old = applied.select("output_path", F.col("run_id").alias("old_run"))
    changes = (
        chosen.join(old, "output_path", "left")
        .where(F.col("old_run").isNull() | (F.col("old_run") != F.col("run_id")))
        .select("run_id", "old_run")
    )
    signs = changes.select(F.col("run_id"), F.lit(1).alias("sign")).unionByName(
        changes.where(F.col("old_run").isNotNull()).select(F.col("old_run").alias("run_id"), F.lit(-1).alias("sign"))
    )
    if signs.isEmpty():
        return False
    per_run = run_word_totals(shards.join(signs.select("run_id"), "run_id", "left_semi"))
    delta = (
        per_run.join(signs, "run_id")
        .groupBy("word")
        .agg(F.sum(F.col("cnt") * F.col("sign")).alias("delta"))
    )
    totals = (
        read_totals(spark, store)
        .join(delta, "word", "full_outer")
        .select("word", (F.coalesce("cnt", F.lit(0)) + F.coalesce("delta", F.lit(0))).cast("long").alias("cnt"))
        .where(F.col("cnt") > 0)
    )
    target = f"{store}/v={next_version(spark, store)}"
    totals.write.parquet(f"{target}/totals")
    chosen.write.parquet(f"{target}/applied")
    fs.touch(spark, f"{target}/_COMMITTED")
    return True
