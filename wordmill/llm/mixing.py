"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.llm.common import numbered, renamed_back
from wordmill.session import stored

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text):
    """Number of white-space-separated words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order (null last) get the weights in turn and share
    the whole size by them. No target exceeds ``max_copies`` times its source;
    what that frees is shared by the others in proportion to their weights.
    In order of cap per weight, the capped sources come first, so running sums
    over the source table give the level at which sharing stops.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    capped = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    capped = capped.withColumn("cap", F.col("source_size") * F.lit(max_copies))
    order = [F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(onward)
    # The first source whose cap lies above the level ends the capping; all later ones share at that level.
    levelled = capped.withColumn("level", F.when(F.col("cap") >= level * F.col("weight"), level))
    stop = F.first("level", ignorenulls=True).over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    target = F.when(stop.isNull(), F.col("cap").cast("double")).otherwise(stop * F.col("weight"))
    return levelled.withColumn("target", target).drop("weight", "cap", "level")


def mix(docs: DataFrame, size, source_col: str = "source", id_col: str = "doc_id", seed: int = 7, **targets) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every row of ``docs``.

    Every document of a source has the same expected copies, target over size.
    In order of size, their running sum plus one random offset per source
    crosses an integer once for each copy to take, so small and large documents
    are taken in proportion and a source's words land near its target.

    The rows are range-partitioned and sorted once and written with their
    position. A row's place in its source then follows from a small table of
    (slice, source) counts, however large the source is. Rows without words, a
    null source and repeated rows count like others; an empty table gives an
    empty result. Columns the result adds replace columns of the same name.
    """
    spark = docs.sparkSession
    rows = docs.drop(*[c for c in ("size", "source_size", "target", "copies") if c in docs.columns and c not in (source_col, id_col)])
    rows, names = numbered(rows.withColumn("size", size))
    source_col, id_col = names[source_col], names[id_col]
    order = [F.col(source_col), F.col(names["size"]), F.xxhash64(id_col), F.col(id_col)]
    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    laid = stored(rows.repartitionByRange(slices, *order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "mix")
    slice_of = F.shiftright("_at", 33)
    runs = laid.groupBy(slice_of.alias("_slice"), F.col(source_col).alias("source")).agg(
        F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_rows"), F.sum(names["size"]).alias("_size")
    )
    runs = stored(runs, "mix-runs")
    sizes = source_targets(runs.groupBy("source").agg(F.sum("_size").alias("source_size")), **targets)
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = runs.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    placed = placed.withColumnRenamed("source", "_source").join(sizes, F.col("_source").eqNullSafe(F.col("source"))).drop("source", "_rows", "_size")
    found = laid.withColumn("_slice", slice_of).alias("d").join(
        placed.withColumnRenamed("_slice", "_run"), (F.col("_slice") == F.col("_run")) & F.col(f"d.{source_col}").eqNullSafe(F.col("_source"))
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.col("_source"), F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    # A billionth keeps whole rates, such as the cap, from losing a crossing to rounding.
    crossed = lambda n: F.floor(n * rate + offset + F.lit(1e-9))
    nth = F.col("_at") - F.col("_start") + F.col("_before")
    found = found.withColumn("copies", crossed(nth + 1) - crossed(nth))
    return found.select(*renamed_back(names, "d."), "source_size", "target", "copies")
