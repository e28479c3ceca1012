"""Judgements on the crawl's word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.operators import inference
from wordmill.plans import corpus


def significant_share_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose share of the text changed between the two crawls, with 5% false discoveries."""
    counts = corpus.crawl_word_count_delta(spark, tables_dir).drop("delta")
    return inference.significant_changes(counts, "cnt_2026_09", "cnt_2026_10")


def unseen_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New words the crawl would bring with two, four and eight times as much further text."""
    return inference.unseen_words(corpus.corpus_word_counts(spark, tables_dir))
