"""Sketches, the Zipf fit and the language model against brute force or held-out labels."""

import math
import os
import random
from collections import Counter

import duckdb
import pytest

from wordmill.operators import sketches, zipf
from wordmill.plans import corpus, documents, estimates


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up words: one word a third of all occurrences, a few common ones, a long tail."""
    rnd = random.Random(7)
    words = ["hot"] * 30000 + [f"c{i}" for i in range(20) for _ in range(900)]
    words += [f"t{rnd.randrange(20000)}" for _ in range(52000)]
    rnd.shuffle(words)
    return words, spark.createDataFrame([(w,) for w in words], "word string").repartition(8)


def test_heavy_hitters_bounds(skewed):
    words, df = skewed
    exact, n = Counter(words), len(words)
    got = {r.word: r.cnt for r in sketches.heavy_hitters(df, share=0.005, capacity=400).collect()}
    for w, c in exact.items():
        if c >= 0.005 * n:
            assert w in got
        if c < 0.0025 * n:
            assert w not in got
    assert all(abs(got[w] - exact[w]) <= n / 401 for w in got)


def test_length_quantiles_rank_error(skewed):
    words, df = skewed
    lengths = sorted(len(w) for w in words)
    n = len(lengths)
    for r in sketches.length_quantiles(df).collect():
        lo, hi = lengths[max(0, int((r.q - 0.001) * n))], lengths[min(n - 1, int((r.q + 0.001) * n))]
        assert lo <= r.word_length <= hi


def test_distinct_estimates_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = corpus.word_count(spark, folder).count()
    (est,) = estimates.approx_distinct_words(spark, folder).collect()
    assert abs(est.distinct_words - exact) <= 0.05 * exact
    per_seg_exact = {
        r.segment_id: r.distinct_words for r in corpus.segment_word_stats(spark, folder).collect() if r.words > 0
    }
    per_seg = {r.segment_id: r.distinct_words for r in estimates.approx_distinct_words_per_segment(spark, folder).collect()}
    assert per_seg.keys() == per_seg_exact.keys()
    for seg, value in per_seg.items():
        assert abs(value - per_seg_exact[seg]) <= 0.05 * per_seg_exact[seg]


def _brute_zipf(counts):
    cs = sorted(counts, reverse=True)
    n = sum(cs)
    a = sum(c * math.log(r) for r, c in enumerate(cs, 1))

    def ll(s):
        return -s * a - n * math.log(sum(r ** -s for r in range(1, len(cs) + 1)))

    grid = [0.1 + i * 0.001 for i in range(4901)]
    return max(grid, key=ll)


@pytest.mark.parametrize("true_s", [0.8, 1.2, 2.0])
def test_zipf_fit_matches_brute_force(spark, true_s):
    # Made-up frequency table drawn from a Zipf law with exponent true_s.
    rnd = random.Random(3)
    v = 400
    weights = [r ** -true_s for r in range(1, v + 1)]
    draws = Counter(rnd.choices(range(v), weights=weights, k=20000))
    df = spark.createDataFrame([(f"w{k}", c) for k, c in draws.items()], "word string, cnt long")
    (row,) = zipf.zipf_fit(df).collect()
    assert row.vocabulary == len(draws) and row.words == 20000
    assert abs(row.exponent - _brute_zipf(list(draws.values()))) <= 0.0015


def test_zipf_tail_approximation():
    exact = sum(r ** -1.1 for r in range(1, 50001))
    assert abs(zipf._generalized_harmonic(50000, 1.1) - exact) < 1e-9 * exact


def test_language_profile_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = dict(duckdb.connect().execute(f"SELECT doc_id, lang FROM '{folder}/documents.parquet'").fetchall())
    rows = documents.language_from_word_profile(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(d for d in truth if d % 5 == 0)
    scored = [r for r in rows if truth[r.doc_id] is not None]
    assert sum(r.lang == truth[r.doc_id] for r in scored) >= 0.9 * len(scored)
