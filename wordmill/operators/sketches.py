"""Approximate operators with bounded memory per task.

* Distinct words: HyperLogLog sketches. Spark's ``hll_sketch_agg`` builds a
  mergeable sketch per group; sketches of small groups (files) are unioned
  into larger ones (segments) without touching the words again.
* Heavy hitters: Misra-Gries summaries, one per task, summed by word.
* Quantiles of word length: Spark's ``percentile_approx`` (Greenwald-Khanna
  summaries merged across tasks).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import utf16_length, words_of
from wordmill.session import stored

# log2 of the number of HLL registers: 2**14 registers give a relative
# standard error of about 0.8%.
HLL_LG_K = 14


def word_sketches(lines: DataFrame, group: str) -> DataFrame:
    """One HyperLogLog sketch of the distinct words per ``group``: ``group, sketch``.

    Copies of a line add nothing to a set of distinct words, so the lines do
    not need de-duplication.
    """
    return (
        lines.select(group, F.explode(words_of("text")).alias("word"))
        .groupBy(group)
        .agg(F.hll_sketch_agg("word", HLL_LG_K).alias("sketch"))
    )


def estimate_distinct(sketches: DataFrame, group: str | None = None) -> DataFrame:
    """Union sketches per ``group`` (or all of them) and estimate: ``distinct_words`` (double)."""
    est = F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("distinct_words")
    if group is None:
        return sketches.agg(est)
    return sketches.groupBy(group).agg(est)


def approx_distinct_words(lines: DataFrame) -> DataFrame:
    """Estimated number of distinct words, one row."""
    return lines.select(F.explode(words_of("text")).alias("word")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", HLL_LG_K)).cast("double").alias("distinct_words")
    )


def _misra_gries(capacity: int):
    """Per-task Misra-Gries summary over Arrow batches of words.

    The summary keeps at most ``capacity`` counters. Each batch is counted
    exactly, added in, and, when more than ``capacity`` counters remain,
    every counter is lowered by the (capacity+1)-th largest value and those
    at or below zero are dropped. A word's counter then undercounts it by at
    most n / (capacity + 1), n being the task's word occurrences. The task
    also emits one row with a null word holding n. All counting runs in
    Arrow's vectorized kernels; no Python object is made per word.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = pa.table({"word": pa.array([], pa.string()), "cnt": pa.array([], pa.int64())})
        total = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            total += batch.num_rows
            counted = pc.value_counts(batch.column(0))
            part = pa.table({"word": counted.field("values"), "cnt": counted.field("counts").cast(pa.int64())})
            summary = (
                pa.concat_tables([summary, part])
                .group_by("word")
                .aggregate([("cnt", "sum")])
                .rename_columns(["word", "cnt"])
            )
            if summary.num_rows > capacity:
                cut = pc.select_k_unstable(summary, k=capacity + 1, sort_keys=[("cnt", "descending")])
                floor = summary["cnt"].take(cut)[capacity].as_py()
                kept = summary.filter(pc.greater(summary["cnt"], floor))
                summary = kept.set_column(1, "cnt", pc.subtract(kept["cnt"], floor))
        summary = pa.concat_tables(
            [summary, pa.table({"word": pa.array([None], pa.string()), "cnt": pa.array([total], pa.int64())})]
        )
        yield from summary.to_batches()

    return summarise


def heavy_hitters(words: DataFrame, share: float = 0.005, capacity: int = 4000) -> DataFrame:
    """Words making up at least ``share`` of all occurrences, with estimated counts.

    ``words`` has one row per word occurrence in column ``word``. Each task
    reduces its words to a Misra-Gries summary of ``capacity`` counters;
    summaries are summed by word. Summed, every estimate is at most the true
    count and at least the true count minus N / (capacity + 1), N being all
    occurrences. Reporting estimates of at least ``share`` * N minus that
    bound finds every word with a true share of at least ``share``; with the
    default capacity the bound is 0.025% of N, so no word under half of
    ``share`` can be reported. Memory per task is bounded by ``capacity``
    plus one batch. The summaries are stored, as both the total and the
    estimates come from them.
    """
    summaries = stored(words.select("word").mapInArrow(_misra_gries(capacity), "word string, cnt long"), "summaries")
    merged = summaries.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    n = merged.where(F.col("word").isNull()).select(F.sum("cnt")).scalar()
    threshold = n * F.lit(share) - n / F.lit(capacity + 1)
    return merged.where(F.col("word").isNotNull() & (F.col("cnt") >= threshold)).select(
        "word", F.col("cnt").cast("long").alias("cnt")
    )


def length_quantiles(words: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of UTF-16 word length: ``q, word_length``.

    The rank error is at most N / ``accuracy`` (0.01% of N by default).
    """
    qs = [float(q) for q in quantiles]
    agg = words.agg(
        F.percentile_approx(utf16_length("word"), qs, accuracy).alias("lengths")
    )
    return agg.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("lengths"))).alias("i", "z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.lengths").cast("int").alias("word_length"))
