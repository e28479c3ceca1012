"""Grouping spelling variants: rare spellings under the frequent word one edit away.

One inserted, deleted or replaced letter changes a word's letter counts by a squared
distance of at most two. Words are therefore compared as letter-count vectors, whole
blocks at a time through the product of two count matrices, and only the pairs within
that distance are held against each other letter by letter.

A block holds words of two adjacent lengths. It is named by how many letters of each
letter class its shorter words have; a longer word joins it if it has one letter more.
Any two words one edit apart meet in exactly one block, and blocks stay small. A block
that is still large is cut into chunks, with a task for every pair of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.session import stored

#: What stands between words: everything but Latin letters (and the two signs among them).
BETWEEN = "[^A-Za-zÀ-ÿ]+"
#: Texts split into words at a time, and words compared at a time.
TEXTS = 1000
ROWS = 1024


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)``: how often each run of Latin letters occurs, A-Z lower-cased.

    Only words of at least ``min_length`` code points and ``min_count`` occurrences are returned.
    Null texts have no words.
    """

    def count(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                texts = batch.column(0).slice(at, TEXTS)
                words = pc.list_flatten(pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN))
                found = pc.value_counts(words.filter(pc.greater_equal(pc.utf8_length(words), min_length)))
                yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["word", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def code_points(words) -> np.ndarray:
    """One row for each of some words of equal length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), len(words[0]) if len(words) else 0)


def letter_counts(points: np.ndarray, letters: np.ndarray) -> np.ndarray:
    return np.stack([(points == x).sum(axis=1) for x in letters], axis=1).astype(np.float32)


def close_pairs(left: np.ndarray, right: np.ndarray):
    """Index pairs of letter-count rows at a squared distance of at most two, some rows of ``left`` at a time.

    Rows compared with themselves are compared only with those from the same place on.
    """
    for at in range(0, len(left), ROWS):
        part, start = left[at : at + ROWS], at if left is right else 0
        others = right[start:]
        squared = (part**2).sum(axis=1)[:, None] + (others**2).sum(axis=1) - 2 * (part @ others.T)
        i, j = np.nonzero(squared <= 2)
        yield i + at, j + start


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(axis=1) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """True where dropping one letter of ``long`` gives ``short``."""
    head = np.cumprod(long[:, :-1] == short, axis=1).sum(axis=1)
    tail = np.cumprod((long[:, 1:] == short)[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.shape[1]


def near_in_block(rows: pd.DataFrame, low: int, high: int) -> pd.DataFrame:
    """Number of near words, and the most frequent of them, for each word of a block with one.

    ``rows`` has ``word``, ``n``, ``chunk`` and ``spare``: the class of the letter that a longer
    word has too many, -1 for the shorter words. With two different chunks only pairs across them count.
    """
    rows = rows.sort_values("word", ignore_index=True)
    spare, chunk, n = rows["spare"].to_numpy(), rows["chunk"].to_numpy(), rows["n"].to_numpy()
    points = {longer: (at := np.flatnonzero((spare >= 0) == longer), code_points(rows["word"].to_numpy()[at])) for longer in (False, True)}
    letters = np.unique(np.concatenate([p.ravel() for _, p in points.values()]))
    counts = {longer: letter_counts(p, letters) for longer, (_, p) in points.items()}
    found = []
    for a, b in [(False, False), (True, True), (False, True)]:
        (rows_a, points_a), (rows_b, points_b) = points[a], points[b]
        if not len(rows_a) or not len(rows_b):
            continue
        for i, j in close_pairs(counts[a], counts[b]):
            x, y = rows_a[i], rows_b[j]
            # Longer words with the same spare class meet as shorter words of another block.
            fits = np.full(len(x), True) if a != b else (x < y) & ((spare[x] != spare[y]) | (not a))
            if low != high:
                fits &= chunk[x] != chunk[y]
            i, j, x, y = i[fits], j[fits], x[fits], y[fits]
            near = one_inserted(points_a[i], points_b[j]) if a != b else one_replaced(points_a[i], points_b[j])
            found += [(x[near], y[near]), (y[near], x[near])]
    word, other = (np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int),) * 2
    order = np.lexsort((other, -n[other], word))
    word, other = word[order], other[order]
    own, first, n_near = np.unique(word, return_index=True, return_counts=True)
    names = rows["word"].to_numpy()
    return pd.DataFrame({"word": names[own], "n_near": n_near, "best": names[other[first]], "best_n": n[other[first]]})


def near_words(words: DataFrame, classes: int = 5, chunk_size: int = 8192) -> DataFrame:
    """``(word, n_near, best, best_n)`` for every word of ``(word, n)`` with another one edit away.

    ``best`` is the most frequent near word, ties going to the first in code-point order.
    Letters are dealt into ``classes`` by code point.
    """

    def place(batches):
        for batch in batches:
            out = []
            for word, n in zip(batch["word"], batch["n"]):
                held = np.bincount(code_points([word])[0] % classes, minlength=classes).tolist()
                out.append((" ".join(map(str, held)), word, n, -1))
                for c in range(classes):
                    if held[c]:
                        out.append((" ".join(str(k - (i == c)) for i, k in enumerate(held)), word, n, c))
            yield pd.DataFrame(out, columns=["block", "word", "n", "spare"])

    placed = stored(words.select("word", "n").mapInPandas(place, "block string, word string, n long, spare int"), "letter-blocks")
    sizes = placed.groupBy("block").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    dealt = placed.join(sizes.withColumn("chunks", F.ceil(F.col("size") / chunk_size).cast("int")), "block")
    dealt = dealt.withColumn("chunk", F.pmod(F.xxhash64("word"), F.col("chunks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    dealt = dealt.withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return near_in_block(rows, key[1], key[2])

    found = dealt.select("block", "low", "high", "chunk", "word", "n", "spare").groupBy("block", "low", "high")
    found = found.applyInPandas(compare, "word string, n_near long, best string, best_n long")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n_near", F.col("best.word").alias("best"), (-F.col("best.n")).alias("best_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)`` links without circles, by doubling the steps followed."""
    found = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not found.where("moved").isEmpty():
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = found.join(onward, "root", "left")
        found = stored(found.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
    return found.select("word", "root")


def variant_groups(words: DataFrame, ratio: int = 5, classes: int = 5, chunk_size: int = 8192) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``words`` (distinct ``word``, and its count ``n``).

    ``form`` is the word's most frequent near word, if that is at least ``ratio`` times (two or
    more) as frequent as the word; ``root`` is the last word reached by going from form to form.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words, classes, chunk_size)
    named = words.join(near, "word", "left").withColumn("is_variant", F.col("best_n") >= ratio * F.col("n"))
    named = stored(
        named.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("is_variant"), F.col("best")).alias("form"), F.when(F.col("is_variant"), F.col("best_n")).alias("form_n")
        ),
        "near-words",
    )
    found = named.join(roots(named.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
