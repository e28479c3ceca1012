"""Row-level operators: clean, split and label words.

Each takes a DataFrame with a text column and returns a DataFrame, so they
chain with ``DataFrame.transform``. Other input columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import (
    clean_text,
    initial_class,
    length_bucket,
    utf16_length,
    words_of,
)


def distinct_lines(lines: DataFrame, key: str = "line_id", columns: tuple[str, ...] = ("text",)) -> DataFrame:
    """One row per ``key``, for inputs where rows sharing a key are full copies.

    Only ``key`` and ``columns`` are kept. Because copies agree in every
    column, a plain ``distinct`` over the kept columns removes them; it plans
    as a hash aggregate with a map-side partial step, so copies that share a
    task collapse before the shuffle, and it spills instead of failing when a
    task's share does not fit in memory.
    """
    keep = [key] + [c for c in columns if c != key]
    return lines.select(*keep).distinct()


def normalize_text(df: DataFrame, col: str = "text") -> DataFrame:
    """Replace ``col`` with its cleaned form; one output row per input row."""
    return df.withColumn(col, clean_text(col))


def tokenize_words(df: DataFrame, col: str = "text") -> DataFrame:
    """One row per word occurrence: the other columns plus ``word``.

    Rows with null, empty or separator-only text give no rows.
    """
    rest = [c for c in df.columns if c != col]
    return df.select(*rest, F.explode(words_of(col)).alias("word"))


def classify_length(words: DataFrame, col: str = "word") -> DataFrame:
    """Add ``word_length`` (UTF-16 code units) and its length ``bucket``."""
    return words.withColumn("word_length", utf16_length(col)).withColumn(
        "bucket", length_bucket("word_length")
    )


def classify_initial(words: DataFrame, col: str = "word") -> DataFrame:
    """Add ``initial_class`` and drop words whose first character is neither class."""
    return words.withColumn("initial_class", initial_class(col)).where(
        F.col("initial_class").isNotNull()
    )
