"""Queries over the counting jobs' run log (``count_runs``) and map-task outputs (``count_shards``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators import shards
from wordmill.operators.ranking import top_k_per_group
from wordmill.plans.totals import merge_runs, read_totals
from wordmill.session import new_scratch_dir
from wordmill.sources.tables import read_table

RUNS = "count_runs"
SHARDS = "count_shards"


def run_cpu_by_cluster_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CPU of successful runs per job and cluster size."""
    runs = read_table(spark, tables_dir, RUNS, "job", "nodes", "status", "map_cpu_ms", "reduce_cpu_ms")
    return shards.run_cpu_by_cluster_size(runs)


def run_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's word counts, rebuilt from its map tasks' partial counts."""
    return shards.run_word_totals(read_table(spark, tables_dir, SHARDS, "run_id", "shard", "word", "cnt"))


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One total per word over all map-task outputs of all runs."""
    return shards.merge_shard_counts(read_table(spark, tables_dir, SHARDS, "run_id", "shard", "word", "cnt"))


def upsert_word_totals(spark: SparkSession, tables_dir: str, steps: int = 3) -> DataFrame:
    """Keep stored word totals current by merging the run log's runs as they finish.

    The runs are offered to the store in ``steps`` groups in order of
    submission, each merged into the stored table, and the last group is
    offered a second time, which changes nothing. Returns the stored totals.
    """
    store = new_scratch_dir(spark, "word-totals")
    runs = read_table(spark, tables_dir, RUNS, "run_id", "job", "output_path", "status", "submitted_at")
    shard_rows = read_table(spark, tables_dir, SHARDS, "run_id", "shard", "word", "cnt")
    # Step boundaries are approximate quantiles of the submission time: a
    # handful of values, computed without ordering the whole log in one task.
    epoch = F.unix_micros("submitted_at").cast("double")
    cuts = runs.select(epoch.alias("t")).approxQuantile("t", [i / steps for i in range(1, steps)], 0.001)
    step = sum((F.when(epoch > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    staged = runs.withColumn("step", step)
    for n in range(steps):
        merge_runs(spark, store, staged.where(F.col("step") == n).drop("step"), shard_rows)
    merge_runs(spark, store, staged.where(F.col("step") == steps - 1).drop("step"), shard_rows)
    return read_totals(spark, store)


def stale_count_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files behind each stored count, and how many of them landed after its latest successful run.

    A run reads the files directly in its input folder, leaving out hidden ones.
    """
    runs = read_table(spark, tables_dir, "count_runs", "run_id", "job", "input_path", "output_path", "submitted_at", "status")
    newest = [F.col("submitted_at").desc(), F.col("run_id").desc()]
    latest = top_k_per_group(runs.where("status = 'SUCCEEDED'"), "output_path", 1, newest)
    folder, name = F.regexp_extract("path", r"(?s)^(.*/)", 1), F.regexp_extract("path", r"([^/]*)$", 1)
    files = read_table(spark, tables_dir, "crawl_files", "path", "landed_at").where(~name.startswith("_") & ~name.startswith("."))
    read = latest.join(files.select(folder.alias("input_path"), "landed_at"), "input_path", "left")
    return read.groupBy("output_path", "job", "run_id").agg(
        F.count("landed_at").alias("files"), F.count(F.when(F.col("landed_at") > F.col("submitted_at"), 1)).alias("missed_files")
    )
