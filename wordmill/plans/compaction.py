"""A stored table of landed lines, compacted from one small folder per landing into few files.

The table is a folder with two parts:

* ``landed``: the files that landings add, in one folder per batch, and
* ``compact``: versions ``v=N``, each with the ``lines`` of the landed files it
  replaces and the list of those files (``replaced``).

A version is live once its ``_COMMITTED`` marker exists. A reader takes the
live versions and the landed files that none of them replaces, so it sees a
batch either as it landed or compacted. A run cut short leaves a version that
nobody reads, and the next run does its work again. Only new landings are
rewritten, whatever the size of the table. Run one compaction at a time.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.plans.totals import committed_versions, next_version
from wordmill.sources import fs
from wordmill.streaming.landing import LINE_SCHEMA

REPLACED_SCHEMA = "path string, length bigint, replaced_at timestamp"


def _parts(spark: SparkSession, table: str, part: str) -> list[str]:
    return [f"{table}/compact/v={v}/{part}" for v in committed_versions(spark, f"{table}/compact")]


def _lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], LINE_SCHEMA)


def _replaced(spark: SparkSession, table: str) -> DataFrame:
    lists = _parts(spark, table, "replaced")
    return spark.read.schema(REPLACED_SCHEMA).parquet(*lists) if lists else spark.createDataFrame([], REPLACED_SCHEMA)


def _landed_files(spark: SparkSession, table: str) -> DataFrame:
    """``path, length`` of every landed file; their contents are not read."""
    if not fs.exists(spark, f"{table}/landed"):
        return spark.createDataFrame([], "path string, length bigint")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return files.load(f"{table}/landed").select("path", "length")


def read_landed_lines(spark: SparkSession, table: str) -> DataFrame:
    """All lines of the table. Copies of a line remain only among landings not compacted yet."""
    waiting = _landed_files(spark, table).join(_replaced(spark, table), "path", "left_anti").select("path").collect()
    return _lines(spark, _parts(spark, table, "lines") + [r.path for r in waiting])


def compact_landed_lines(spark: SparkSession, table: str, file_bytes: int = 256 << 20) -> bool:
    """Merge the landings since the last run into files of about ``file_bytes``. Returns whether there were any.

    Copies of a line (equal in every column) are kept once, also when the other
    copy was compacted by an earlier run. Files are ordered by landing time, so
    looking for such copies reads only files of the same landing times.
    """
    waiting = _landed_files(spark, table).join(_replaced(spark, table), "path", "left_anti").collect()
    if not waiting:
        return False
    landed = _lines(spark, [r.path for r in waiting])
    fresh = landed.distinct()
    earlier = _parts(spark, table, "lines")
    if earlier:
        first, last = landed.agg(F.min("landed_at"), F.max("landed_at")).first()
        known = _lines(spark, earlier).where(F.col("landed_at").between(F.lit(first), F.lit(last)))
        fresh = fresh.join(known.select("line_id", "landed_at"), ["line_id", "landed_at"], "left_anti").select(*landed.columns)
    target = f"{table}/compact/v={next_version(spark, f'{table}/compact')}"
    files = math.ceil(sum(r.length for r in waiting) / file_bytes)
    fresh.repartitionByRange(files, "landed_at", "file_id", "byte_offset").write.option("compression", "zstd").parquet(f"{target}/lines")
    listed = spark.createDataFrame([(r.path, r.length) for r in waiting], "path string, length bigint")
    listed.withColumn("replaced_at", F.current_timestamp()).coalesce(1).write.parquet(f"{target}/replaced")
    fs.touch(spark, f"{target}/_COMMITTED")
    return True


def removable_files(spark: SparkSession, table: str, grace: str = "7 days") -> DataFrame:
    """Landed files that were replaced more than ``grace`` ago, for the storage's clean-up to remove.

    The grace period lets readers finish that started before the compaction.
    """
    old = _replaced(spark, table).where(F.col("replaced_at") < F.current_timestamp() - F.expr(f"INTERVAL {grace}"))
    return _landed_files(spark, table).join(old.select("path", "replaced_at"), "path")
