"""Finding benchmark passages in documents: a prefix-filtered set join in plain DataFrame operations.

An item window (``window_words`` consecutive words, or a shorter item whole) is
a set of overlapping shingles, all of which a document must hold to contain it.
So one shingle is a sufficient prefix: the window's rarest. The documents are
scanned once for benchmark shingles. The matches, few beside the text, give each
shingle's exact frequency over all documents, the candidates at each window's
rarest shingle, and the position at which the whole window would have to start.
Candidates are then verified word for word against the document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.llm.common import ascii_lower, numbered, renamed_back
from wordmill.session import stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 5
#: Benchmark shingles (8 bytes each, about 64 in a hash table) that may be sent to every executor.
BROADCAST_SHINGLES = 500_000


def words_of(text):
    """The words of a text: A-Z in lower case, split at ASCII characters other than letters and digits."""
    return F.coalesce(F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def shingles(words, length: int):
    """Hash of each run of ``length`` words, in order."""
    run = lambda word, i: F.xxhash64(*[word if k == 0 else F.get(words, i + k) for k in range(length)])
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - (length - 1), F.lit(0))), run)


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, window_words: int) -> DataFrame:
    """One row per distinct window: its text, its word count and the items that hold it."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window_words - 1), F.lit(1)))
    rows = items.select("item", F.explode(F.transform(starts, lambda s: F.array_join(F.slice("w", s, window_words), " "))).alias("window"))
    rows = rows.groupBy("window").agg(F.collect_set("item").alias("items"))
    return rows.withColumn("length", F.size(F.split("window", " ")))


def shingle_matches(texts: DataFrame, keys: DataFrame, lengths: list[int]) -> DataFrame:
    """``(key, pos, n_words, shingle)`` wherever a text holds one of the benchmark's shingles."""

    def of(length: int) -> DataFrame:
        rows = texts.select("key", F.size("words").alias("n_words"), F.posexplode(shingles(F.col("words"), length)).alias("pos", "shingle"))
        return rows.join(keys.where(F.col("shingle_words") == length).select("shingle"), "shingle", "left_semi")

    return reduce(DataFrame.unionByName, map(of, lengths))


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window,
    ``items`` lists the ids (as sorted strings) of the items with an occurring
    window. Null and word-free texts have no words and are clean; so is every
    document if the benchmark is empty. Repeated rows each get their result, and
    columns the result adds replace columns of the same name. Rows that share an
    id are told apart by their text.
    """
    added = ("n_words", "n_hit", "items", "contaminated")
    docs, names = numbered(docs.drop(*[c for c in added if c in docs.columns]))
    id_col, text_col = names[id_col], names[text_col]
    windows = stored(benchmark_windows(benchmark, item_col, item_text_col, window_words), "windows")
    length = F.least("length", F.lit(SHINGLE_WORDS))
    lengths = [r[0] for r in windows.select(length).distinct().collect()]  # at most SHINGLE_WORDS values
    per_window = lambda n: windows.where(length == n).select(
        "window", "length", F.lit(n).alias("shingle_words"), F.posexplode(shingles(F.split("window", " "), n)).alias("offset", "shingle")
    )
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h"))
    if lengths:
        parts = stored(reduce(DataFrame.unionByName, map(per_window, lengths)), "window-shingles")
        keys = parts.select("shingle", "shingle_words").distinct()
        if keys.count() <= BROADCAST_SHINGLES:
            keys = F.broadcast(keys)
        texts = docs.select(key.alias("key"), words_of(F.col(text_col)).alias("words"))
        matches = stored(shingle_matches(texts, keys, lengths).distinct(), "matches")
        seen = matches.groupBy("shingle").count()
        # A window whose rarest shingle occurs nowhere can't occur either.
        rarest = Window.partitionBy("window").orderBy(F.coalesce("count", F.lit(0)), "shingle", "offset")
        prefix = parts.join(seen, "shingle", "left").withColumn("r", F.row_number().over(rarest)).where("r = 1 and count > 0")
        start = F.col("pos") - F.col("offset")
        fits = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
        found = matches.join(prefix.select("shingle", "offset", "window", "length"), "shingle").where(fits)
        found = found.select("key", start.alias("start"), "window", "length").join(windows.select("window", "items"), "window")
        candidates = found.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "length", "window", "items"))).alias("_found"))
    else:
        candidates = docs.select(key.alias("key")).limit(0).withColumn(
            "_found", F.array().cast("array<struct<start:int,length:int,window:string,items:array<string>>>")
        )
    flat = candidates.select(F.col("key.id").alias("_id"), F.col("key.h").alias("_h"), "_found")
    out = docs.join(flat, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_h")), "left")
    same = lambda c: F.array_join(F.slice("_words", c["start"] + 1, c["length"]), " ") == c["window"]
    out = out.withColumn("_words", words_of(F.col(text_col))).withColumn("_true", F.filter("_found", same))
    # Starts ascend, so each window adds the words beyond the furthest end so far.
    blank = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))

    def cover(acc, c):
        end = c["start"] + c["length"]
        return F.struct(
            F.greatest(acc["end"], end).alias("end"),
            (acc["hit"] + F.greatest(end - F.greatest(acc["end"], c["start"]), F.lit(0))).alias("hit"),
        )

    n_hit = F.coalesce(F.aggregate("_true", blank, cover)["hit"], F.lit(0)).cast("long")
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("_true", lambda c: c["items"]))))
    return out.select(
        *renamed_back(names),
        F.size("_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce(items, F.array().cast("array<string>")).alias("items"),
        (n_hit > 0).alias("contaminated"),
    )
