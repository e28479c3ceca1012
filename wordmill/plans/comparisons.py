"""Reports that set parts of the crawl against each other: segments, languages, and neighbouring words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import words_of
from wordmill.operators import ranking
from wordmill.plans import corpus
from wordmill.session import stored
from wordmill.sources.tables import read_table


def segment_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New words that each segment adds to its crawl's vocabulary, with files in landing order.

    A word belongs to the first file of the crawl that holds it. Files get their
    place in landing order first, so that finding a word's first file is a
    minimum over one number.
    """
    listing = read_table(spark, tables_dir, corpus.FILES, "file_id", "segment_id", "landed_at").withColumn("_one", F.lit(1))
    segments = read_table(spark, tables_dir, corpus.SEGMENTS, "segment_id", "crawl")
    ordered = ranking.running_totals(listing, ["landed_at", "file_id"], "_one", "seq")
    placed = ordered.join(segments, "segment_id").select("file_id", "crawl", "seq")
    first = corpus.file_word_counts(spark, tables_dir).join(placed, "file_id").groupBy("crawl", "word").agg(F.min("seq").alias("seq"))
    per_file = first.groupBy("seq").agg(F.count(F.lit(1)).alias("n"))
    new = per_file.join(ordered.select("seq", "segment_id"), "seq").groupBy("segment_id").agg(F.sum("n").alias("new_words"))
    return segments.join(new, "segment_id", "left").select("segment_id", "crawl", F.coalesce("new_words", F.lit(0)).alias("new_words"))


def word_count_per_lang_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies per language of the files; files of unknown language share a null."""
    labels = read_table(spark, tables_dir, "file_languages", "file_id", F.lower("lang").alias("lang"))
    counted = corpus.file_word_counts(spark, tables_dir).join(labels, "file_id", "left")
    return counted.groupBy("lang", "word").agg(F.sum("cnt").alias("cnt"))


def word_pair_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring words of a line: how often, how often after that word, and how much more than by chance."""
    lines = corpus.distinct_lines_table(spark, tables_dir, "text").select(words_of("text").alias("w")).where(F.size("w") > 1)
    pair = F.transform(F.slice("w", 2, F.size("w")), lambda nxt, i: F.struct(F.get("w", i).alias("word"), nxt.alias("next_word")))
    pairs = stored(lines.select(F.inline(pair)).groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("cnt")), "pairs")
    before = pairs.groupBy("word").agg(F.sum("cnt").alias("before"))
    after = pairs.groupBy("next_word").agg(F.sum("cnt").alias("after"))
    total = pairs.select(F.sum("cnt")).scalar()
    cnt = F.col("cnt").cast("double")
    return pairs.join(before, "word").join(after, "next_word").select(
        "word", "next_word", "cnt", (cnt / F.col("before")).alias("share"), (cnt / F.col("before") * (total / F.col("after"))).alias("lift")
    )


def segment_keywords(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` words most typical of each segment, by log-likelihood ratio against all other segments."""
    files = read_table(spark, tables_dir, corpus.FILES, "file_id", "segment_id")
    counted = corpus.file_word_counts(spark, tables_dir).join(files, "file_id").groupBy("segment_id", "word").agg(F.sum("cnt").alias("cnt"))
    counted = stored(counted, "segment-words")
    sizes = counted.groupBy("segment_id").agg(F.sum("cnt").alias("n"))
    totals = counted.groupBy("word").agg(F.sum("cnt").alias("t"))
    every = counted.select(F.sum("cnt")).scalar()
    a, n, t = (F.col(c).cast("double") for c in ("cnt", "n", "t"))
    b, m = t - a, every - n
    gain = lambda x, size: F.when(x > 0, x * F.ln(x * every / (size * t))).otherwise(0.0)
    # In whole numbers, a / n > b / m has no rounding.
    typical = (F.col("cnt").cast("decimal(38,0)") * (every - F.col("n"))) > ((F.col("t") - F.col("cnt")).cast("decimal(38,0)") * F.col("n"))
    scored = counted.join(sizes, "segment_id").join(totals, "word").where((m > 0) & typical).withColumn("score", 2 * (gain(a, n) + gain(b, m)))
    top = ranking.top_k_per_group(scored, "segment_id", k, [F.col("score").desc(), F.col("word").asc()])
    return top.select("segment_id", "rank", "word", "cnt", "score")
