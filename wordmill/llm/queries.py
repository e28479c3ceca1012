"""Each operator applied to its whole table, with a row per document, vector or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm import decontaminate, embeddings, html_text, language, language_model, mixing, repeats, secrets, simhash, toxicity, warc
from wordmill.session import new_scratch_dir
from wordmill.sources.tables import read_table


def joined(spans, pattern: str = "%s:%d:%d"):
    return F.array_join(F.transform(spans, lambda s: F.format_string(pattern, s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per pattern, and all spans as ``kind:start:end``."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = docs.select("doc_id", secrets.secrets_column(F.col("text"), secrets.learn_format(docs)).alias("s"))
    count = lambda kind: F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("s", lambda x: x["kind"] != "format")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"), joined("s").alias("spans"), count("format")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.learn(docs.where(~held_out))
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language.language_column(F.col("text"), model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"), F.size("l.spans").alias("n_spans"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mixture of the sources takes."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "source", "text")
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("words"))
    mixed = mixing.mix(sized, F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and the items found."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = decontaminate.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html")
    found = pages.select("page_id", "url", html_text.main_text_column(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return embeddings.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list the archives' records."""
    path = new_scratch_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages", "page_id", "url", "html"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that lie in passages occurring more than once, and a digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document under a model learned from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = lambda: F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    found = language_model.score(docs, ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_table(spark, tables_dir, "labels", "doc_id", "toxic")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = toxicity.learn(docs.where(~held_out).join(labels, "doc_id"))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_column(F.col("text"), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
