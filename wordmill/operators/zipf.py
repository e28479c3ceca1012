"""Maximum-likelihood fit of the Zipf exponent of a word-frequency table.

With c_r the count of the r-th most frequent of V distinct words and N the
total, the log-likelihood of exponent s is

    L(s) = -s * A - N * ln H(V, s),  A = sum_r c_r ln r,  H(V, s) = sum_{r<=V} r^-s.

L is concave in s (ln H is a log-sum-exp of linear functions of s), so a
golden-section search on [s_min, s_max] finds its maximum, or the end of the
interval nearest to it.

The data enter only through A, N and V, and A needs no global ranking of the
words: all words with the same count k occupy a block of consecutive ranks
R_k + 1 .. R_k + m_k, where m_k words have count k and R_k words have a
larger count, so their share of A is k * (ln (R_k + m_k)! - ln R_k!). Spark
computes this from the frequency spectrum (one row per distinct count, at
most sqrt(2N) rows) with a distributed running total and built-in
expressions, and only the three sums reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.operators.ranking import running_totals

# Bernoulli numbers B2, B4, B6, B8 for the Euler-Maclaurin tail of H(V, s).
_BERNOULLI = (1.0 / 6.0, -1.0 / 30.0, 1.0 / 42.0, -1.0 / 30.0)
# Terms summed directly before the Euler-Maclaurin tail takes over.
_DIRECT_TERMS = 10_000


# ln(n!) for n = 0..20, computed exactly; larger n use the Stirling series.
_SMALL_LOG_FACTORIALS = [math.lgamma(n + 1.0) for n in range(21)]


def log_factorial(n: Column) -> Column:
    """ln(n!) of a non-negative integer column, as a built-in expression.

    Exact for n <= 20. Above that, the Stirling series
    n ln n - n + ln(2 pi n) / 2 + 1/(12n) - 1/(360n^3) + 1/(1260n^5) is accurate
    to better than 1e-15 relative.
    """
    x = n.cast("double")
    stirling = (
        x * F.log(x)
        - x
        + F.log(F.lit(2.0 * math.pi) * x) / 2.0
        + F.lit(1.0) / (12.0 * x)
        - F.lit(1.0) / (360.0 * F.pow(x, 3))
        + F.lit(1.0) / (1260.0 * F.pow(x, 5))
    )
    table = F.array(*[F.lit(v) for v in _SMALL_LOG_FACTORIALS])
    return F.when(n <= 20, F.element_at(table, (n + 1).cast("int"))).otherwise(stirling)


def _generalized_harmonic(v: int, s: float) -> float:
    """H(v, s) = sum_{r=1}^{v} r^-s, exact for small v, else with an Euler-Maclaurin tail."""
    if v <= _DIRECT_TERMS:
        return float(np.sum(np.arange(1, v + 1, dtype=np.float64) ** -s))
    m = _DIRECT_TERMS
    head = float(np.sum(np.arange(1, m, dtype=np.float64) ** -s))
    if abs(1.0 - s) < 1e-12:
        integral = math.log(v / m)
    else:
        integral = (math.exp((1.0 - s) * math.log(v)) - math.exp((1.0 - s) * math.log(m))) / (1.0 - s)
    tail = integral + (m ** -s + v ** -s) / 2.0
    # Derivatives of x^-s of odd order 1, 3, 5, 7.
    coeff = -s
    order = 1
    for j, b in enumerate(_BERNOULLI, start=1):
        k = 2 * j
        deriv_v = coeff * v ** (-s - order)
        deriv_m = coeff * m ** (-s - order)
        tail += b / math.factorial(k) * (deriv_v - deriv_m)
        coeff *= (-s - order) * (-s - order - 1)
        order += 2
    return head + tail


def log_likelihood(s: float, a: float, n: int, v: int) -> float:
    return -s * a - n * math.log(_generalized_harmonic(v, s))


def fit_exponent(a: float, n: int, v: int, lo: float = 0.1, hi: float = 5.0, tol: float = 1e-10) -> float:
    """Exponent in [lo, hi] maximizing the Zipf log-likelihood (golden-section search)."""
    if v <= 1 or n == 0:
        return lo
    invphi = (math.sqrt(5.0) - 1.0) / 2.0
    x1, x2 = hi - invphi * (hi - lo), lo + invphi * (hi - lo)
    f1, f2 = log_likelihood(x1, a, n, v), log_likelihood(x2, a, n, v)
    left, right = lo, hi
    while right - left > tol:
        if f1 < f2:
            left, x1, f1 = x1, x2, f2
            x2 = left + invphi * (right - left)
            f2 = log_likelihood(x2, a, n, v)
        else:
            right, x2, f2 = x2, x1, f1
            x1 = right - invphi * (right - left)
            f1 = log_likelihood(x1, a, n, v)
    best = (left + right) / 2.0
    # A maximum at an end of the interval is reported as that end.
    ends = {lo: log_likelihood(lo, a, n, v), hi: log_likelihood(hi, a, n, v)}
    for end, value in ends.items():
        if value >= log_likelihood(best, a, n, v):
            best = end
    return best


def zipf_statistics(word_counts: DataFrame) -> DataFrame:
    """One row: ``vocabulary`` V, ``words`` N and ``rank_log_sum`` A, from ``word, cnt``."""
    spectrum = word_counts.groupBy(F.col("cnt").alias("k")).agg(F.count(F.lit(1)).alias("m"))
    # R_k = words with a count above k = running total of m in descending k, minus m.
    ranked = running_totals(
        spectrum.withColumn("neg_k", -F.col("k")), ["neg_k"], "m", "upto"
    ).withColumn("above", F.col("upto") - F.col("m"))
    contrib = ranked.select(
        "k",
        "m",
        (F.col("k") * (log_factorial(F.col("above") + F.col("m")) - log_factorial(F.col("above")))).alias("a"),
    )
    return contrib.agg(
        F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("vocabulary"),
        F.coalesce(F.sum(F.col("k") * F.col("m")), F.lit(0)).cast("long").alias("words"),
        F.coalesce(F.sum("a"), F.lit(0.0)).alias("rank_log_sum"),
    )


def zipf_fit(word_counts: DataFrame, lo: float = 0.1, hi: float = 5.0) -> DataFrame:
    """One row: ``vocabulary, words, exponent`` of the maximum-likelihood Zipf fit."""
    stats = zipf_statistics(word_counts).first()
    v, n, a = int(stats["vocabulary"]), int(stats["words"]), float(stats["rank_log_sum"])
    s = fit_exponent(a, n, v, lo, hi)
    spark = word_counts.sparkSession
    return spark.createDataFrame([(v, n, float(s))], "vocabulary bigint, words bigint, exponent double")
