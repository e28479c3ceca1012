"""Word statistics over the crawl's line table.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing
is collected. The line table (``text_lines``) may hold copies of a line, as
when a file was loaded twice; rows sharing a ``line_id`` are full copies and
count once everywhere except in the row-level operators, which keep every
input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import utf16_length
from wordmill.operators import counts, files, ranking, topics, words
from wordmill.session import new_scratch_dir, stored
from wordmill.sources import tsv
from wordmill.sources.tables import read_table, spread

LINES = "text_lines"
FILES = "crawl_files"
SEGMENTS = "segments"


def lines_table(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The line table with ``columns``, as stored."""
    return read_table(spark, tables_dir, LINES, *columns)


def spread_lines_table(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The line table spread over the cores, for work done per row before any shuffle."""
    return spread(lines_table(spark, tables_dir, *columns))


def distinct_lines_table(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """One row per line_id with ``columns``.

    The de-duplicating shuffle also spreads the lines over the cluster, so
    the words are split after it, in parallel, whatever the input layout.
    """
    return words.distinct_lines(lines_table(spark, tables_dir, "line_id", *columns), "line_id", columns)


def corpus_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.word_count(distinct_lines_table(spark, tables_dir, "text"))


def file_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.word_count_per_file(distinct_lines_table(spark, tables_dir, "file_id", "text"))


# Row-level operators: every input row, copies included.


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text of every line: ``line_id, text``."""
    return words.normalize_text(spread_lines_table(spark, tables_dir, "line_id", "text"))


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence of every line: ``line_id, word``."""
    return words.tokenize_words(spread_lines_table(spark, tables_dir, "line_id", "text"))


def classify_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word occurrence with its UTF-16 length and bucket."""
    return words.classify_length(tokenize_words(spark, tables_dir))


def classify_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vowel- or consonant-initial word occurrence with its class."""
    return words.classify_initial(tokenize_words(spark, tables_dir))


# Corpus counts: each line once.


def count_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per length bucket."""
    return counts.count_by_length(distinct_lines_table(spark, tables_dir, "text"))


def count_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vowel- and consonant-initial word occurrences."""
    return counts.count_by_initial(distinct_lines_table(spark, tables_dir, "text"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact frequency of every distinct word."""
    return corpus_word_counts(spark, tables_dir)


def count_by_length_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length-bucket counts with the output partition of each bucket."""
    return counts.count_by_length_partitioned(distinct_lines_table(spark, tables_dir, "text"))


def length_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per length bucket and initial class."""
    return counts.length_by_initial(distinct_lines_table(spark, tables_dir, "text"))


def vocabulary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences, distinct words and hapax legomena in one row."""
    return counts.vocabulary_summary(corpus_word_counts(spark, tables_dir))


def word_length_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and distinct words per exact word length."""
    return counts.word_length_spectrum(corpus_word_counts(spark, tables_dir))


def frequency_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct words occurring exactly k times, per k."""
    return counts.frequency_spectrum(corpus_word_counts(spark, tables_dir))


def dropped_initial_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First characters that keep words out of the initial-letter counts."""
    return counts.dropped_initial_chars(corpus_word_counts(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words with their rank."""
    top = ranking.top_k(corpus_word_counts(spark, tables_dir), k, ranking.by_count_then_word())
    return top.select("rank", "word", "cnt")


def longest_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k longest distinct words (UTF-16 length), ties by UTF-8 bytes."""
    sized = corpus_word_counts(spark, tables_dir).withColumn("word_length", utf16_length("word"))
    top = ranking.top_k(sized, k, [F.col("word_length").desc(), F.col("word").asc()])
    return top.select("rank", "word", "word_length", "cnt")


# Per-file and per-segment reports.


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word within each file."""
    return file_word_counts(spark, tables_dir)


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files holding each word, and its total occurrences."""
    return files.document_frequency(file_word_counts(spark, tables_dir))


def crawl_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics of the crawl's files: every file's share of each topic, with the topic's main words."""
    counts = file_word_counts(spark, tables_dir).select("file_id", "word", "cnt")
    # Files without any word are listed too.
    listed = read_table(spark, tables_dir, FILES, "file_id").select("file_id", F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("cnt"))
    return topics.learn_topics(stored(counts.union(listed), "file-words"), "file_id")


def word_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of every word in every file."""
    return files.word_tfidf(file_word_counts(spark, tables_dir))


def file_line_word_byte_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, words and bytes of every listed file."""
    lines = spread_lines_table(spark, tables_dir, "line_id", "file_id", "text")
    listing = read_table(spark, tables_dir, FILES, "file_id", "path")
    return files.file_line_word_byte_counts(lines, listing, distinct_key="line_id")


def undecodable_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with lines holding U+FFFD, and their share of such lines."""
    lines = spread_lines_table(spark, tables_dir, "line_id", "file_id", "text")
    listing = read_table(spark, tables_dir, FILES, "file_id", "path")
    return files.undecodable_lines_by_file(lines, listing, distinct_key="line_id")


def _segment_of_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FILES, "file_id", "segment_id")


def _segment_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``segment_id, word, cnt``: per-file counts rolled up to segments."""
    return (
        file_word_counts(spark, tables_dir)
        .join(_segment_of_file(spark, tables_dir), "file_id")
        .groupBy("segment_id", "word")
        .agg(F.sum("cnt").alias("cnt"))
    )


def segment_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment: lines, words, distinct words, bucket and class counts."""
    line_ids = lines_table(spark, tables_dir, "line_id", "file_id").distinct()
    seg_lines = (
        line_ids.groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .join(_segment_of_file(spark, tables_dir), "file_id")
        .groupBy("segment_id")
        .agg(F.sum("lines").alias("lines"))
    )
    return files.group_word_stats(_segment_words(spark, tables_dir), seg_lines, "segment_id")


def top_words_per_segment(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words of each segment."""
    top = ranking.top_k_per_group(
        _segment_words(spark, tables_dir), "segment_id", k, ranking.by_count_then_word()
    )
    return top.select("segment_id", "rank", "word", "cnt")


def _crawl_of_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segment_of_file(spark, tables_dir).join(
        read_table(spark, tables_dir, SEGMENTS, "segment_id", "crawl"), "segment_id"
    ).select("file_id", "crawl")


def crawl_word_count_delta(
    spark: SparkSession, tables_dir: str, earlier: str = "CRAWL-2026-09", later: str = "CRAWL-2026-10"
) -> DataFrame:
    """Word counts in two crawls side by side, and the change from the earlier to the later.

    Columns are named after the crawls' last two name parts
    (``cnt_2026_09``, ``cnt_2026_10``); a word absent from a crawl counts 0.
    """
    a = "cnt_" + "_".join(earlier.split("-")[-2:])
    b = "cnt_" + "_".join(later.split("-")[-2:])
    per_crawl = (
        file_word_counts(spark, tables_dir)
        .join(_crawl_of_file(spark, tables_dir), "file_id")
        .groupBy("word")
        .agg(
            F.sum(F.when(F.col("crawl") == earlier, F.col("cnt")).otherwise(0)).alias(a),
            F.sum(F.when(F.col("crawl") == later, F.col("cnt")).otherwise(0)).alias(b),
        )
        .where((F.col(a) > 0) | (F.col(b) > 0))
    )
    return per_crawl.withColumn("delta", F.col(b) - F.col(a))


def count_by_initial_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per first letter a-z, with the letter's class."""
    return counts.count_by_initial_letter(distinct_lines_table(spark, tables_dir, "text"))


def length_histogram_by_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per crawl and length bucket: ``crawl, bucket, cnt``.

    Counted per file first, then rolled up through the file listing, so the
    raw lines are never joined with the listing.
    """
    per_file = length_histogram_by_file(spark, tables_dir)
    return (
        per_file.join(_crawl_of_file(spark, tables_dir), "file_id")
        .groupBy("crawl", "bucket")
        .agg(F.sum("cnt").alias("cnt"))
    )


def length_histogram_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per file and length bucket: ``file_id, bucket, cnt``, for spotting junk-heavy files."""
    return counts.count_by_length(distinct_lines_table(spark, tables_dir, "file_id", "text"), by=("file_id",))


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and cumulative distinct words after each file, in landing order.

    Files are numbered in (landed_at, file_id) order first, with a
    distributed running count over the file listing. Each word is then
    credited to the lowest-numbered file holding it: a ``min`` over a
    number, which aggregates by hashing with a map-side partial step, where
    a minimum over (landed_at, file_id) pairs would need two sorts of every
    (file, word) pair. A file's new words are the words credited to it; the
    cumulative vocabulary is their running total.
    """
    listing = read_table(spark, tables_dir, FILES, "file_id", "landed_at").withColumn("_one", F.lit(1))
    ordered = ranking.running_totals(listing, ["landed_at", "file_id"], "_one", "seq").select("file_id", "seq")
    new_per_file = (
        file_word_counts(spark, tables_dir)
        .select("file_id", "word")
        .join(ordered, "file_id")
        .groupBy("word")
        .agg(F.min("seq").alias("seq"))
        .groupBy("seq")
        .agg(F.count(F.lit(1)).alias("new_words"))
    )
    per_file = ordered.join(new_per_file, "seq", "left").select(
        "file_id", "seq", F.coalesce("new_words", F.lit(0)).cast("long").alias("new_words")
    )
    grown = ranking.running_totals(per_file, ["seq"], "new_words", "distinct_words")
    return grown.select("file_id", "seq", "new_words", "distinct_words")


def wet_body_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies of WET record bodies, leaving out WARC header lines."""
    body = _wet_lines(spark, tables_dir).where(~F.col("in_header"))
    return counts.word_count(body.select("text"))


def site_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, words and distinct words of every web site in the WET files."""
    return files.site_word_stats(_wet_lines(spark, tables_dir))


def _wet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line of the WET files once, with its header flag."""
    wet_files = read_table(spark, tables_dir, FILES, "file_id", "path").where(
        F.col("path").endswith(".warc.wet.gz")
    )
    lines = lines_table(spark, tables_dir, "line_id", "file_id", "byte_offset", "text").join(
        wet_files.select("file_id"), "file_id", "left_semi"
    )
    return files.header_flags(lines, distinct=True)


# Count files written and read back.


def word_counts_tsv_roundtrip(spark: SparkSession, tables_dir: str, num_files: int = 4) -> DataFrame:
    """Write the corpus word counts as ``num_files`` sorted TSV files in a new folder; read them back."""
    out = new_scratch_dir(spark, "word-counts")
    tsv.write_counts_tsv(corpus_word_counts(spark, tables_dir), "word", out, num_files=num_files)
    return tsv.read_counts_tsv(spark, out, "word")


def length_counts_partitioned_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the routed length histogram into two numbered files; read it back with the file number."""
    out = new_scratch_dir(spark, "length-counts")
    routed = counts.count_by_length_partitioned(distinct_lines_table(spark, tables_dir, "text"))
    tsv.write_counts_partitioned(routed, "bucket", out, num_partitions=2)
    return tsv.read_counts_tsv(spark, out, "bucket", with_file_number=True)
