"""Aggregating operators: histograms and word frequencies.

All counts are 64-bit. Every aggregation here is a single-key count or sum,
which Spark splits into a map-side partial aggregate and a final aggregate,
so hot keys (the four buckets, the two initial classes, ``the``) shrink to
one row per task before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import (
    first_char,
    initial_class,
    length_bucket,
    partition_of_bucket,
    utf16_length,
)
from wordmill.operators.words import tokenize_words


def _words(df: DataFrame, col: str, by: tuple[str, ...] = ()) -> DataFrame:
    return tokenize_words(df.select(*by, col), col)


def count_by_length(df: DataFrame, col: str = "text", by: tuple[str, ...] = ()) -> DataFrame:
    """Word occurrences per length bucket: ``bucket, cnt``; at most four rows.

    With ``by``, counts per value of those columns as well: ``*by, bucket, cnt``.
    """
    return (
        _words(df, col, by)
        .select(*by, length_bucket(utf16_length("word")).alias("bucket"))
        .groupBy(*by, "bucket")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def count_by_initial(df: DataFrame, col: str = "text", by: tuple[str, ...] = ()) -> DataFrame:
    """Vowel- and consonant-initial word occurrences: ``initial_class, cnt``.

    Words whose first character is in neither alphabet are not counted.
    With ``by``, counts per value of those columns as well.
    """
    return (
        _words(df, col, by)
        .select(*by, initial_class("word").alias("initial_class"))
        .where(F.col("initial_class").isNotNull())
        .groupBy(*by, "initial_class")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def count_by_initial_letter(df: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences per first letter a-z: ``initial, initial_class, cnt``.

    The per-letter breakdown of ``count_by_initial``: the same words are
    kept, so the sums per class are that operator's counts.
    """
    return (
        _words(df, col)
        .select(first_char("word").alias("initial"), initial_class("word").alias("initial_class"))
        .where(F.col("initial_class").isNotNull())
        .groupBy("initial", "initial_class")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def length_by_initial(df: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences per length bucket and initial class; dropped words are in no row."""
    return (
        _words(df, col)
        .select(
            length_bucket(utf16_length("word")).alias("bucket"),
            initial_class("word").alias("initial_class"),
        )
        .where(F.col("initial_class").isNotNull())
        .groupBy("bucket", "initial_class")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def word_count(df: DataFrame, col: str = "text") -> DataFrame:
    """Exact frequency of every distinct word: ``word, cnt``."""
    return _words(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def count_by_length_partitioned(df: DataFrame, col: str = "text") -> DataFrame:
    """Length-bucket counts tagged with their output file: ``partition_id, bucket, cnt``.

    The tag is added after aggregation, so it costs nothing per word.
    """
    return count_by_length(df, col).select(
        partition_of_bucket("bucket").alias("partition_id"), "bucket", "cnt"
    )


def merge_counts(*counts: DataFrame, key: str = "word") -> DataFrame:
    """Sum partial count tables (``key, cnt``) into one total per key.

    Associative and commutative: merging any split of the rows, then merging
    the parts, gives the same result.
    """
    if not counts:
        raise ValueError("merge_counts needs at least one table")
    union = reduce(
        lambda a, b: a.unionByName(b),
        [c.select(key, F.col("cnt").cast("long").alias("cnt")) for c in counts],
    )
    return union.groupBy(key).agg(F.sum("cnt").alias("cnt"))


def word_length_spectrum(word_counts: DataFrame) -> DataFrame:
    """Occurrences and distinct words for every exact UTF-16 word length."""
    return (
        word_counts.select(utf16_length("word").alias("word_length"), "cnt")
        .groupBy("word_length")
        .agg(F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("distinct_words"))
    )


def frequency_spectrum(word_counts: DataFrame) -> DataFrame:
    """How many distinct words occur exactly k times: ``occurrences, words``."""
    return (
        word_counts.groupBy(F.col("cnt").alias("occurrences"))
        .agg(F.count(F.lit(1)).alias("words"))
    )


def vocabulary_summary(word_counts: DataFrame) -> DataFrame:
    """One row: word occurrences, distinct words and words seen exactly once."""
    return word_counts.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("words"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.count(F.when(F.col("cnt") == 1, True)).alias("hapax"),
    )


def dropped_initial_chars(word_counts: DataFrame) -> DataFrame:
    """First characters outside a-z, with the occurrences and distinct words they drop."""
    c = first_char("word")
    return (
        word_counts.where(~((c >= "a") & (c <= "z")))
        .groupBy(c.alias("first_char"))
        .agg(F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("distinct_words"))
    )
