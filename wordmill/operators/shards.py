"""Operators over the partial word counts that map tasks leave behind.

A shard row is ``run_id, shard, word, cnt``: one word's count in one task of
one run. A task output delivered twice repeats its rows exactly, so rows
equal in (run_id, shard, word) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.operators.counts import merge_counts


def run_word_totals(shards: DataFrame) -> DataFrame:
    """Each run's final word counts, rebuilt from its tasks: ``run_id, word, cnt``.

    Re-delivered rows are full copies, so a ``distinct`` over the four
    columns removes them; it collapses copies map-side, before its shuffle,
    however many copies one row has. The sum per (run_id, word) then starts
    with a partial aggregate as well, so a word present in every task of a
    run reaches its final task as one row per upstream task.
    """
    return (
        shards.select("run_id", "shard", "word", "cnt")
        .distinct()
        .groupBy("run_id", "word")
        .agg(F.sum("cnt").alias("cnt"))
    )


def merge_shard_counts(shards: DataFrame) -> DataFrame:
    """One total per word over every task of every run: ``word, cnt``.

    Totals per (run, word) come first; the sum per word then starts with a
    map-side partial aggregate, so a word present in every run (``the``)
    reaches its final task as one row per upstream task.
    """
    return merge_counts(run_word_totals(shards).select("word", "cnt"))


def run_cpu_by_cluster_size(runs: DataFrame) -> DataFrame:
    """Mean CPU of successful runs per job and cluster size.

    ``avg`` skips nulls; a run missing either CPU figure has a null total.
    """
    ok = runs.where(F.col("status") == "SUCCEEDED")
    return ok.groupBy("job", "nodes").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("map_cpu_ms").alias("avg_map_cpu_ms"),
        F.avg("reduce_cpu_ms").alias("avg_reduce_cpu_ms"),
        F.avg(F.col("map_cpu_ms") + F.col("reduce_cpu_ms")).alias("avg_total_cpu_ms"),
    )
