"""Readers for the Parquet tables a word-statistics deployment keeps.

Tables live in one folder as ``<folder>/<name>.parquet``. Readers select only
the columns a job needs, so the Parquet scan reads nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name``, keeping only ``columns`` when any are given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the scan yields too few tasks.

    A Parquet file with a single row group is read by a single task, which
    would then clean and split all of its text alone. When the scan already
    has at least as many partitions as the cluster has cores, as any large,
    well-split input does, the DataFrame is returned unchanged, so raw text
    is never shuffled for nothing.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    # Two tasks per core even out rows of very different lengths.
    return df.repartition(2 * cores)
