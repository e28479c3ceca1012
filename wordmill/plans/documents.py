"""Word statistics over a document table (``doc_id, text, lang``), one row per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators import counts
from wordmill.operators.language import predict_language, train_language_model
from wordmill.sources.tables import read_table, spread

DOCUMENTS = "documents"


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, DOCUMENTS, *columns))


def documents_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per length bucket over all documents."""
    return counts.count_by_length(_documents(spark, tables_dir, "text"))


def documents_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact frequency of every distinct word over all documents."""
    return counts.word_count(_documents(spark, tables_dir, "text"))


def documents_length_histogram_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per language and length bucket; a null language is its own group."""
    return counts.count_by_length(_documents(spark, tables_dir, "lang", "text"), by=("lang",))


def language_from_word_profile(spark: SparkSession, tables_dir: str, holdout_every: int = 5) -> DataFrame:
    """Learn language word profiles and predict the language of held-out documents.

    Documents whose ``doc_id`` is a multiple of ``holdout_every`` are held
    out and scored, whatever their label; labelled others are the training
    set. Returns ``doc_id, lang`` with the predicted language.
    """
    docs = _documents(spark, tables_dir, "doc_id", "lang", "text")
    held_out = (F.col("doc_id") % holdout_every) == 0
    train = docs.where(~held_out & F.col("lang").isNotNull())
    model = train_language_model(train)
    scored = predict_language(model, docs.where(held_out).select("doc_id", "text"))
    return scored.select("doc_id", F.col("predicted").alias("lang"))
