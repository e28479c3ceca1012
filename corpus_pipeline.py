"""From raw documents to a training mixture, one stage after another.

Every stage reads what the one before it kept, written as Parquet in between, so
a lost executor costs at most the running stage. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm import decontaminate, language, mixing, secrets, simhash
from wordmill.session import stored
from wordmill.sources.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language: null, or without a single letter."""
    model = language.learn(docs)
    if not model.langs:
        return docs
    return docs.where(language.language_column(F.col("text"), model)["lang"] != "und")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials by a mark, and bring ``n_chars`` up to date."""
    text = secrets.redacted_column(F.col("text"), secrets.learn_format(docs))
    out = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row for each copy of a document that the mixture takes, numbered by ``copy``."""
    mixed = mixing.mix(docs, mixing.count_words(F.col("text"))).where("copies > 0")
    kept = [c for c in docs.columns if c != "copy"]
    return mixed.select(*kept, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("language_id", keep_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
