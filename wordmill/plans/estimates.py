"""Approximate and model-based statistics of the crawl's words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.operators import sketches
from wordmill.operators.words import tokenize_words
from wordmill.operators.zipf import zipf_fit
from wordmill.plans.corpus import FILES, corpus_word_counts, distinct_lines_table, spread_lines_table
from wordmill.sources.tables import read_table


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words."""
    return sketches.approx_distinct_words(spread_lines_table(spark, tables_dir, "text"))


def approx_distinct_words_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct words of each segment.

    One sketch is built per file straight from the lines; only the small
    per-file sketch table is joined with the file listing and unioned per
    segment.
    """
    per_file = sketches.word_sketches(spread_lines_table(spark, tables_dir, "file_id", "text"), "file_id")
    listing = read_table(spark, tables_dir, FILES, "file_id", "segment_id")
    return sketches.estimate_distinct(per_file.join(listing, "file_id"), "segment_id")


def approx_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Words making up at least ``share`` of all occurrences, with estimated counts."""
    return sketches.heavy_hitters(tokenize_words(distinct_lines_table(spark, tables_dir, "text")), share)


def approx_word_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9, 0.99 and 0.999 quantiles of word length."""
    return sketches.length_quantiles(tokenize_words(distinct_lines_table(spark, tables_dir, "text")))


def zipf_exponent_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum-likelihood Zipf exponent of the word-frequency distribution."""
    return zipf_fit(corpus_word_counts(spark, tables_dir))
