"""What word counts say beyond themselves: real changes between corpora, and words still to come."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.session import stored


def chi_squared_above(chance: float) -> float:
    """The score that a chi-squared value (1 degree of freedom) exceeds with ``chance``, by bisection."""
    low, high = 0.0, 2000.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if math.erfc(math.sqrt(middle / 2)) > chance else (low, middle)
    return high


def significant_changes(counts: DataFrame, before: str, after: str, false_share: float = 0.05) -> DataFrame:
    """Rows of ``counts`` whose share differs between two corpora, with their log-likelihood ``score``.

    ``before`` and ``after`` name the word's counts in the two. The Benjamini-Hochberg procedure
    holds the expected share of false discoveries to ``false_share``: of V words, the k with the
    highest scores are taken, for the greatest k whose last word would score as high by chance
    with at most ``false_share`` * k / V. That k is found by counting alone, without sorting the
    words: from k = V, count the words that pass the bar of k, and go on with their number.
    """
    counts = counts.where(F.col(before) + F.col(after) > 0)
    n, m = counts.agg(F.sum(before), F.sum(after)).first()
    a, b = F.col(before).cast("double"), F.col(after).cast("double")
    if not n or not m:
        return counts.where(F.lit(False)).withColumn("score", F.lit(0.0))
    gain = lambda x, size: F.when(x > 0, x * F.ln(x * (n + m) / (size * (a + b)))).otherwise(0.0)
    scored = stored(counts.withColumn("score", 2 * (gain(a, float(n)) + gain(b, float(m)))), "share-changes")
    total = passing = scored.count()
    while passing:
        bar = chi_squared_above(false_share * passing / total)
        found = scored.where(F.col("score") >= bar)
        left = found.count()
        if left == passing:
            return found
        passing = left
    return scored.where(F.lit(False))


def smoothing(growth: int, terms: int) -> list[float]:
    """Chance of at least i successes in ``terms`` trials of chance 1 / (1 + growth), for i from 1."""
    p = 1 / (1 + growth)
    exactly = [math.comb(terms, j) * p**j * (1 - p) ** (terms - j) for j in range(terms + 1)]
    return [math.fsum(exactly[i:]) for i in range(1, terms + 1)]


def unseen_words(counts: DataFrame, growths: tuple[int, ...] = (2, 4, 8)) -> DataFrame:
    """New words to expect in ``growth`` times as much further text: ``growth, new_words``.

    The smoothed Good-Toulmin estimate: words seen once, twice and so on tell how many were
    missed. Without smoothing the sum would swing wildly for a growth above one. ``counts`` has
    one row per word with its ``cnt``. Growths are whole numbers above one. Without words there
    are no rows.
    """
    spark = counts.sparkSession
    spectrum = stored(counts.groupBy("cnt").agg(F.count(F.lit(1)).alias("words")), "spectrum")
    total = spectrum.agg(F.sum(F.col("cnt") * F.col("words"))).first()[0]
    rows = []
    for growth in growths if total else ():
        terms = max(0, math.ceil(0.5 * math.log2(total * growth**2 / (growth - 1))))
        # One row for each of a few dozen counts at most.
        seen = {r.cnt: r.words for r in spectrum.where(F.col("cnt") <= terms).collect()}
        rows.append((growth, math.fsum(-((-growth) ** i) * chance * seen.get(i, 0) for i, chance in enumerate(smoothing(growth, terms), 1))))
    return spark.createDataFrame(rows, "growth int, new_words double")
