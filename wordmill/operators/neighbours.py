"""What stands beside a word: words used alike, and words that matter in the network of neighbours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.text import words_of
from wordmill.session import stored

ROWS = 512

#: Entries of context rows that a task compares with as many others; 16 bytes each.
HELD = 1 << 24


def line_words(texts: DataFrame, col: str = "text") -> DataFrame:
    """``w``: the words of every line of every text; lines end at LF."""
    return texts.select(F.explode(F.split(col, "\n")).alias("line")).select(words_of("line").alias("w"))


def neighbour_counts(lines: DataFrame, reach: int, among: DataFrame | None = None) -> DataFrame:
    """``(a, b, cnt)``: how often ``b`` stands at most ``reach`` places before or after ``a``, from word arrays ``w``.

    With ``among`` (distinct words in a column ``word``), only for pairs of these words.
    """

    def with_following(places: int):
        return F.transform("w", lambda word, i: F.struct(word.alias("a"), F.get("w", i + places).alias("b")))

    following = lines.select(F.inline(F.concat(*(with_following(k) for k in range(1, reach + 1))))).where("b IS NOT NULL")
    # Both orders of two words are counted as one, so that each pair is moved once.
    pairs = following.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("cnt"))
    if among is not None:
        known = lambda side: among.select(F.col("word").alias(side))
        pairs = pairs.join(known("a"), "a").join(known("b"), "b")
    row = lambda a, b, cnt: F.struct(F.col(a).alias("a"), F.col(b).alias("b"), cnt.alias("cnt"))
    # A word beside itself has the other before it and after it.
    both = F.when(F.col("a") == F.col("b"), F.array(row("a", "b", 2 * F.col("cnt")))).otherwise(F.array(row("a", "b", F.col("cnt")), row("b", "a", F.col("cnt"))))
    return pairs.select(F.inline(both))


def context_rows(lines: DataFrame, min_count: int, reach: int) -> DataFrame:
    """``(word, contexts, weights)``: each frequent word's row of positive pointwise mutual information, of length one.

    Only words with ``min_count`` occurrences have a row or count as context, which is named by
    its hash. Words that never stand near another one have an empty row.
    """
    counted = lines.select(F.explode("w").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    frequent = stored(counted.where(F.col("n") >= min_count).select("word"), "frequent-words")
    near = stored(neighbour_counts(lines, reach, frequent), "neighbours")
    total = near.agg(F.sum("cnt")).first()[0] or 0
    sums = near.groupBy("a").agg(F.sum("cnt").alias("a_sum"))
    beside = near.join(sums, "a").join(sums.select(F.col("a").alias("b"), F.col("a_sum").alias("b_sum")), "b")
    strength = F.ln(F.col("cnt").cast("double") * total / (F.col("a_sum").cast("double") * F.col("b_sum")))
    strong = beside.select("a", F.xxhash64("b").alias("context"), strength.alias("weight")).where("weight > 0")
    rows = strong.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("context", "weight"))).alias("row"), F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    held = frequent.join(rows.withColumnRenamed("a", "word"), "word", "left").withColumn("row", F.coalesce("row", F.array().cast("array<struct<context:bigint,weight:double>>")))
    return held.select("word", F.col("row.context").alias("contexts"), F.transform("row.weight", lambda x: x / F.col("norm")).alias("weights"))


def signs(contexts: np.ndarray, dims: int) -> np.ndarray:
    """A fixed row of ``dims`` random signs for each context."""
    words = contexts.astype(np.uint64)[:, None] ^ (np.arange(dims // 64, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        words = (words ^ (words >> np.uint64(shift))) * np.uint64(factor)
    words ^= words >> np.uint64(31)
    return np.unpackbits(words.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def closeness(near: DataFrame, rows: DataFrame, held: int = HELD) -> DataFrame:
    """``word, related_word, closeness``: the cosine of the context rows of each pair ``word, other`` in ``near``.

    A row is much larger than a pair, and stands in many pairs. Rows are therefore dealt into
    parts of about ``held`` entries, and each two parts meet once, with all pairs between them.
    """
    entries = rows.agg(F.sum(F.size("contexts"))).first()[0] or 0
    rights = max(1, -(-entries // held))
    lefts = max(rights, -(-rows.sparkSession.sparkContext.defaultParallelism // rights))
    part = lambda word, parts: F.pmod(F.xxhash64(word), F.lit(parts)).cast("int")
    asked = near.groupBy("word", part("other", rights).alias("right")).agg(F.collect_list("other").alias("others"))
    asked = asked.join(rows, "word").withColumn("left", part("word", lefts))
    theirs = rows.toDF("other", "known", "strengths").withColumn("to", part("other", rights)).withColumn("from", F.explode(F.sequence(F.lit(0), F.lit(lefts - 1))))

    def compare(asked: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        rows = dict(zip(theirs["other"], zip(theirs["known"], theirs["strengths"])))
        words, others, cosines = [], [], []
        for word, contexts, weights, wanted in zip(asked["word"], asked["contexts"], asked["weights"], asked["others"]):
            for other in wanted:
                known, strengths = rows[other]
                cosine = 0.0
                if len(contexts) and len(known):
                    at = np.searchsorted(contexts, known)
                    shared = contexts.take(at, mode="clip") == known
                    cosine = float(weights[at[shared]] @ strengths[shared])
                words.append(word)
                others.append(other)
                cosines.append(cosine)
        return pd.DataFrame({"word": words, "related_word": others, "closeness": cosines}, dtype=object)

    return asked.groupBy("left", "right").cogroup(theirs.groupBy("from", "to")).applyInPandas(compare, "word string, related_word string, closeness double")


def related_words(texts: DataFrame, k: int = 10, min_count: int = 20, reach: int = 2, dims: int = 512, tried: int = 60, block_size: int = 4096) -> DataFrame:
    """The ``k`` words used most like each word: ``word, rank, related_word, closeness``.

    Words are alike if the same words stand within ``reach`` places of them more often than by
    chance. ``closeness`` is the cosine of their context rows. Each row is first projected to
    ``dims`` numbers, and all words are compared by these in blocks; the ``tried`` best of each
    word are then compared by their full rows, so ranks among them are exact. Words with fewer
    than ``min_count`` occurrences are left out.
    """
    rows = stored(context_rows(line_words(texts), min_count, reach), "context-rows")

    def project(batches):
        for batch in batches:
            vectors = [(np.asarray(w, np.float32) @ signs(np.asarray(c), dims) if len(c) else np.zeros(dims, np.float32)) for c, w in zip(batch["contexts"], batch["weights"])]
            lengths = [max(float(np.linalg.norm(v)), 1e-12) for v in vectors]
            yield pd.DataFrame({"word": batch["word"], "vector": [(v / n).astype(np.float32).tobytes() for v, n in zip(vectors, lengths)]})

    vectors = stored(rows.mapInPandas(project, "word string, vector binary"), "word-vectors")
    blocks = max(1, -(-vectors.count() // block_size))
    placed = vectors.withColumn("own", F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def nearest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            matrix = lambda side: np.frombuffer(b"".join(side["vector"]), np.float32).reshape(len(side), -1)
            names, others, theirs = left["word"].to_numpy(), right["word"].to_numpy(), matrix(right)
            for at in range(0, len(left), ROWS):
                own = names[at : at + ROWS]
                close = matrix(left.iloc[at : at + ROWS]) @ theirs.T
                close[own[:, None] == others] = -2
                best = np.argsort(-close, axis=1, kind="stable")[:, :tried]
                found.append(pd.DataFrame({"word": np.repeat(own, best.shape[1]), "other": others[best].ravel(), "score": np.take_along_axis(close, best, 1).ravel()}))
        return pd.concat(found).query("score > -2") if found else pd.DataFrame({"word": [], "other": [], "score": []}, dtype=object)

    left = placed.withColumn("met", every).toDF("word", "vector", "own", "met").groupBy("own", "met")
    right = placed.withColumn("met", every).toDF("word", "vector", "met", "own").groupBy("own", "met")
    near = left.cogroup(right).applyInPandas(nearest, "word string, other string, score float")
    place = F.row_number().over(Window.partitionBy("word").orderBy(F.desc("score"), "other"))
    near = near.withColumn("place", place).where(F.col("place") <= tried).select("word", "other")

    scored = closeness(near, rows)
    rank = F.row_number().over(Window.partitionBy("word").orderBy(F.desc("closeness"), "related_word")).cast("int")
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("word", "rank", "related_word", "closeness")


def keyword_ranks(texts: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Score of every word in the network of neighbouring words: ``word, neighbours, score``.

    Two different words are linked as often as they stand next to each other within a line. A
    reader walks along the links, and starts anew at any word with chance 1 - ``damping``; the
    score is the share of time spent at a word. Links go both ways, so Chebyshev steps reach the
    solution in about a quarter of the rounds that plain power iteration needs. Rounds end when
    the scores, which sum to one, change by less than ``tolerance`` in all.
    """
    links = neighbour_counts(line_words(texts), 1).where("a <> b")
    links = stored(links, "links")
    nodes = stored(links.groupBy("a").agg(F.count(F.lit(1)).alias("neighbours"), F.sum("cnt").alias("weight")), "nodes")
    size, total = nodes.agg(F.count(F.lit(1)), F.sum("weight")).first()
    if not size:
        return nodes.select(F.col("a").alias("word"), "neighbours", F.lit(0.0).alias("score"))
    weights = nodes.select(F.col("a").alias("b"), "weight")
    shares = stored(links.join(weights, "b").select("a", "b", (F.col("cnt") / F.col("weight")).alias("share")), "shares")
    # A walk without new starts would spend time in proportion to the links: a good first guess.
    scores = nodes.select("a", (F.col("weight") / total).alias("score"), F.lit(0.0).alias("before"))
    pace, change = 1.0, 1.0
    while change > tolerance:
        given = scores.select(F.col("a").alias("b"), "score")
        got = shares.join(given, "b").groupBy("a").agg(F.sum(F.col("share") * F.col("score")).alias("got"))
        target = (1 - damping) / size + damping * F.col("got")
        scores = scores.join(got, "a").select("a", (pace * (target - F.col("before")) + F.col("before")).alias("next"), F.col("score").alias("before"))
        scores = stored(scores.withColumnRenamed("next", "score"), "scores")
        change = scores.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
        pace = 1 / (1 - damping**2 / 2) if pace == 1.0 else 1 / (1 - damping**2 * pace / 4)
    return nodes.join(scores, "a").select(F.col("a").alias("word"), "neighbours", "score")
