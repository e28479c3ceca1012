"""Ranking and ordered operators: top-k lists and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.session import stored


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``, with ``rank`` 1..k and no gaps.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one merge
    of at most ``k`` rows per task, so nothing but the winners is moved.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows of every ``group`` by ``order``, with ``rank`` 1..k.

    Spark turns ``row_number() <= k`` into a window group limit that keeps
    only each task's top ``k`` per group before the shuffle, so a group
    holding a large share of the rows still moves at most ``k`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def by_count_then_word(cnt: str = "cnt", word: str = "word") -> list[Column]:
    """Descending count, ties by the word's UTF-8 bytes ascending.

    Spark compares strings by their UTF-8 bytes, so a plain ascending sort
    on the word column is the byte order.
    """
    return [F.col(cnt).desc(), F.col(word).asc()]


def running_totals(
    df: DataFrame,
    order: list[str],
    value: str,
    total: str,
    position: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the running sum of ``value`` in ``order`` (and optionally the 1-based row position).

    The rows are range-partitioned on ``order`` so that each task sums one
    contiguous slice; each slice's grand total (one row per slice) is then
    turned into an offset and broadcast back. No task ever holds more than
    its slice, unlike a window without a partition clause, which would put
    every row in one task. ``order`` must identify each row.

    The rows are stored with their slice number: planned twice, a range
    partitioning draws its bounds twice, and sums and offsets would then
    belong to different slices.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()), "ranged")
    within = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local_sum", F.sum(value).over(within)).withColumn(
        "_local_pos", F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    )
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_slice")
        .agg(F.sum(value).alias("_slice_sum"), F.count(F.lit(1)).alias("_slice_rows"))
        .select(
            "_slice",
            F.coalesce(F.sum("_slice_sum").over(before), F.lit(0)).alias("_sum_before"),
            F.coalesce(F.sum("_slice_rows").over(before), F.lit(0)).alias("_rows_before"),
        )
    )
    # offsets has one row per slice: its size is bounded by the partition count.
    out = local.join(F.broadcast(offsets), "_slice").withColumn(
        total, (F.col("_local_sum") + F.col("_sum_before")).cast("long")
    )
    if position:
        out = out.withColumn(position, (F.col("_local_pos") + F.col("_rows_before")).cast("long"))
    return out.drop("_slice", "_local_sum", "_local_pos", "_sum_before", "_rows_before")
