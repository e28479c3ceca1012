"""Per-file and per-segment operators over a table of text lines.

Input lines carry ``file_id`` and ``text`` (and, where needed,
``byte_offset``). Word-level work is first aggregated to one row per file and
word, which is far smaller than the text, and only that is joined with the
file listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.text import (
    BUCKETS,
    CONSONANT,
    VOWEL,
    initial_class,
    length_bucket,
    utf16_length,
    words_of,
)
from wordmill.session import checkpoint_root

# Size of the byte ranges a file is cut into for ordered scans over its
# lines; one range is one unit of work, whatever the size of the file.
FILE_RANGE_BYTES = 64 * 1024 * 1024


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """Occurrences of every word within each file: ``file_id, word, cnt``."""
    return (
        lines.select("file_id", F.explode(words_of("text")).alias("word"))
        .groupBy("file_id", "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def _per_line(lines: DataFrame, distinct_key: str | None, *cols) -> DataFrame:
    """Reduce each line to a few columns, then drop copies of a line if asked.

    Dropping copies after the reduction shuffles a handful of numbers per
    line instead of its text.
    """
    if distinct_key:
        return lines.select(distinct_key, *cols).distinct()
    return lines.select(*cols)


def file_line_word_byte_counts(
    lines: DataFrame, files: DataFrame, distinct_key: str | None = None
) -> DataFrame:
    """Lines, word occurrences and bytes (UTF-8 plus one LF per line) of every listed file.

    Each line is reduced to three numbers before anything is shuffled, and
    files without lines get zeros. With ``distinct_key``, rows sharing that
    key are copies of one line and count once.
    """
    per_file = (
        _per_line(
            lines,
            distinct_key,
            "file_id",
            F.size(words_of("text")).alias("n_words"),
            (F.octet_length("text") + 1).alias("n_bytes"),
        )
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("n_words").alias("words"),
            F.sum("n_bytes").alias("bytes"),
        )
    )
    return files.select("file_id", "path").join(per_file, "file_id", "left").select(
        "file_id",
        "path",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("lines", "words", "bytes")],
    )


def undecodable_lines_by_file(
    lines: DataFrame, files: DataFrame, distinct_key: str | None = None
) -> DataFrame:
    """Files with lines holding U+FFFD: ``file_id, path, bad_lines, lines, bad_share``.

    With ``distinct_key``, rows sharing that key are copies of one line and
    count once.
    """
    per_file = (
        _per_line(lines, distinct_key, "file_id", F.instr("text", "\ufffd").alias("pos"))
        .groupBy("file_id")
        .agg(
            F.count(F.when(F.col("pos") > 0, True)).alias("bad_lines"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.col("bad_lines") > 0)
    )
    return per_file.join(files.select("file_id", "path"), "file_id", "left").select(
        "file_id",
        "path",
        "bad_lines",
        "lines",
        (F.col("bad_lines") / F.col("lines")).alias("bad_share"),
    )


def group_word_stats(group_words: DataFrame, group_lines: DataFrame, group: str) -> DataFrame:
    """One row per group: lines, words, distinct words, bucket and initial-class counts.

    ``group_words`` holds ``group, word, cnt`` (one row per group and word);
    ``group_lines`` holds ``group, lines``. Labels are computed once per
    distinct word, not once per occurrence.
    """
    labelled = group_words.select(
        group,
        "cnt",
        length_bucket(utf16_length("word")).alias("bucket"),
        initial_class("word").alias("cls"),
    )
    sums = [F.sum(F.when(F.col("bucket") == b, F.col("cnt")).otherwise(0)).alias(b.replace("-", "_")) for b in BUCKETS]
    sums += [F.sum(F.when(F.col("cls") == c, F.col("cnt")).otherwise(0)).alias(c) for c in (VOWEL, CONSONANT)]
    stats = labelled.groupBy(group).agg(
        F.sum("cnt").alias("words"), F.count(F.lit(1)).alias("distinct_words"), *sums
    )
    cols = ["words", "distinct_words", "short", "medium", "long", "extra_long", VOWEL, CONSONANT]
    return group_lines.join(stats, group, "left").select(
        group,
        F.col("lines").cast("long").alias("lines"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols],
    )


def document_frequency(file_words: DataFrame) -> DataFrame:
    """Files holding each word and its total occurrences: ``word, files, cnt``."""
    return file_words.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("cnt").alias("cnt")
    )


def word_tfidf(file_words: DataFrame) -> DataFrame:
    """TF-IDF of every word in every file, from ``file_id, word, cnt``.

    tf is the word's share of its file's occurrences, idf is ln(N / files)
    with N the number of files holding any word. The per-file totals and
    per-word file counts are aggregated separately and joined back by key;
    N is a scalar subquery. Joins on ``word`` meet hot words (``the`` is in
    every file); adaptive execution splits such skewed join partitions.
    """
    # file_words feeds three aggregations and the final join; written once
    # to the checkpoint folder, the text behind it is split and shuffled once.
    checkpoint_root(file_words.sparkSession)
    file_words = file_words.checkpoint(eager=True)
    totals = file_words.groupBy("file_id").agg(F.sum("cnt").alias("total"))
    df_words = file_words.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    n_files = totals.select(F.count(F.lit(1))).scalar()
    return (
        file_words.join(totals, "file_id")
        .join(df_words, "word")
        .select(
            "file_id",
            "word",
            (F.col("cnt") / F.col("total")).alias("tf"),
            F.log(n_files / F.col("files")).alias("idf"),
        )
        .withColumn("tfidf", F.col("tf") * F.col("idf"))
    )


def header_flags(
    lines: DataFrame,
    header_start: str = "WARC/1.0",
    range_bytes: int = FILE_RANGE_BYTES,
    distinct: bool = False,
) -> DataFrame:
    """Flag the record-header lines of WET files: adds boolean ``in_header``.

    Also adds ``start_at``, the offset of the last start line at or before each line.

    A header block runs from a line equal to ``header_start`` through the
    next empty line, inclusive. Lines need ``file_id``, ``byte_offset`` and
    ``text``, with each line once, or, with ``distinct``, rows that are full
    copies of each other, which are then dropped.

    A line is in a header when the last start line at or before it comes
    after the last empty line strictly before it. Both "last" values are
    running maxima in byte order. Rather than one window over a whole file
    (a single task for a huge file), each file is cut into byte ranges: a
    window runs within each range, and the maxima carried in from earlier
    ranges come from a small per-range summary.
    """
    rng = F.floor(F.col("byte_offset") / F.lit(range_bytes)).cast("long")
    marked = (
        lines.withColumn("_range", rng)
        .withColumn("_start", F.when(F.col("text") == header_start, F.col("byte_offset")))
        .withColumn("_empty", F.when(F.col("text") == "", F.col("byte_offset")))
    )
    # Per-range maxima, aggregated map-side straight from the rows: copies of
    # a line cannot change a maximum, so this side never shuffles text.
    earlier = Window.partitionBy("file_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        marked.groupBy("file_id", "_range")
        .agg(F.max("_start").alias("_rs"), F.max("_empty").alias("_re"))
        .select(
            "file_id",
            "_range",
            F.max("_rs").over(earlier).alias("_carry_start"),
            F.max("_re").over(earlier).alias("_carry_empty"),
        )
    )
    if distinct:
        # A plain distinct drops copies map-side before its shuffle, so even
        # a line copied into a third of all rows reaches the next stage as
        # one row per task. Partitioning by (file, range) first would save
        # the second shuffle but send every copy of such a line to one task.
        marked = marked.distinct()
    upto = Window.partitionBy("file_id", "_range").orderBy("byte_offset").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("file_id", "_range").orderBy("byte_offset").rowsBetween(Window.unboundedPreceding, -1)
    local = marked.withColumn("_last_start", F.max("_start").over(upto)).withColumn(
        "_last_empty", F.max("_empty").over(before)
    )
    joined = local.join(carry, ["file_id", "_range"], "left")
    last_start = F.greatest("_last_start", "_carry_start")
    last_empty = F.greatest("_last_empty", "_carry_empty")
    in_header = last_start.isNotNull() & (last_empty.isNull() | (last_start > last_empty))
    return joined.withColumn("in_header", in_header).withColumn("start_at", last_start).drop(
        "_range", "_start", "_empty", "_last_start", "_last_empty", "_carry_start", "_carry_empty"
    )


def site_word_stats(flagged: DataFrame) -> DataFrame:
    """``host, pages, words, distinct_words`` of WET records, from lines with ``header_flags``.

    A page's host stands in its header's ``WARC-Target-URI`` and is null without
    one. A start line inside a header doesn't begin a new page, so start lines are
    numbered by page first, on one small row for each of them.
    """
    uri = F.when(F.col("text").startswith("WARC-Target-URI:"), F.regexp_extract("text", "://([^/]*)", 1))
    host = F.min(F.when(uri != "", F.struct("byte_offset", F.lower(uri).alias("host"))))["host"]
    starts = flagged.where("in_header").groupBy("file_id", "start_at").agg(host.alias("host"), F.max(F.col("text") == "").alias("ended"))
    in_file = Window.partitionBy("file_id").orderBy("start_at")
    begins = F.coalesce(F.lag("ended").over(in_file), F.lit(True))
    starts = starts.withColumn("begins", begins).withColumn("page", F.sum(F.col("begins").cast("long")).over(in_file))
    # The first host of a page holds for all of its start lines.
    of_page = F.first("host", ignorenulls=True).over(Window.partitionBy("file_id", "page").orderBy("start_at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    starts = starts.select("file_id", "start_at", "begins", of_page.alias("host"))
    body = flagged.where(~F.col("in_header") & F.col("start_at").isNotNull())
    words = body.select("file_id", "start_at", F.explode(words_of("text")).alias("word")).groupBy("file_id", "start_at", "word").agg(F.count(F.lit(1)).alias("cnt"))
    words = words.join(starts, ["file_id", "start_at"]).groupBy("host", "word").agg(F.sum("cnt").alias("cnt"))
    pages = starts.where("begins").groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    both = pages.select("host", "pages", F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("cnt"))
    both = both.unionByName(words.withColumn("pages", F.lit(0).cast("long")))
    return both.groupBy("host").agg(F.sum("pages").alias("pages"), F.sum("cnt").alias("words"), F.count("word").alias("distinct_words"))
