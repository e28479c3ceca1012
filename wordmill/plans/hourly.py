"""Stored hourly word counts, completed by the lines that landed too late for them.

The store is a folder of versions. Version ``v=N`` holds

* ``counts``: ``window_start, word, cnt, late_cnt``, and
* ``lines``: the ``line_id`` of every late line that this version added,

and is live once its ``_COMMITTED`` marker exists; readers take the newest
live version, so a merge cut short leaves the previous version in force and
can be repeated. A line already added by a live version is never added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import words_of
from wordmill.plans.totals import committed_versions, next_version
from wordmill.sources import fs


def hourly_word_counts(lines: DataFrame) -> DataFrame:
    """``window_start, word, cnt`` per UTC hour of capture; copies of a line count once, uncaptured lines don't."""
    captured = lines.where(F.col("fetched_at").isNotNull()).select("line_id", "fetched_at", "text").distinct()
    hour = F.window("fetched_at", "1 hour")["start"].alias("window_start")
    return captured.select(hour, F.explode(words_of("text")).alias("word")).groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("cnt"))


def _commit(spark: SparkSession, store: str, counts: DataFrame, line_ids: DataFrame) -> None:
    target = f"{store}/v={next_version(spark, store)}"
    counts.write.parquet(f"{target}/counts")
    line_ids.write.parquet(f"{target}/lines")
    fs.touch(spark, f"{target}/_COMMITTED")


def create_hourly_counts(spark: SparkSession, store: str, counts: DataFrame) -> None:
    """Start a store from the hourly counts of on-time lines."""
    if committed_versions(spark, store):
        raise FileExistsError(f"{store} already holds hourly counts")
    _commit(spark, store, counts.withColumn("late_cnt", F.lit(0).cast("long")), spark.createDataFrame([], "line_id bigint"))


def read_hourly_counts(spark: SparkSession, store: str) -> DataFrame:
    """The live counts: ``window_start, word, cnt, late_cnt``, with ``cnt`` including the late lines' words."""
    return spark.read.parquet(f"{store}/v={committed_versions(spark, store)[-1]}/counts")


def merge_late_lines(spark: SparkSession, store: str, quarantine: DataFrame) -> bool:
    """Add the quarantined lines that the store lacks. Returns whether a new version was written.

    Only the quarantine's text is read; the stored counts are updated by key.
    Hours that only late lines reach are added.
    """
    versions = committed_versions(spark, store)
    known = spark.read.schema("line_id bigint").parquet(*[f"{store}/v={v}/lines" for v in versions])
    fresh = quarantine.where(F.col("fetched_at").isNotNull()).join(known, "line_id", "left_anti")
    if fresh.isEmpty():
        return False
    late = hourly_word_counts(fresh).withColumnRenamed("cnt", "added")
    added = F.coalesce("added", F.lit(0))
    counts = (
        read_hourly_counts(spark, store)
        .join(late, ["window_start", "word"], "full_outer")
        .select("window_start", "word", (F.coalesce("cnt", F.lit(0)) + added).alias("cnt"), (F.coalesce("late_cnt", F.lit(0)) + added).alias("late_cnt"))
    )
    _commit(spark, store, counts, fresh.select("line_id").distinct())
    return True
