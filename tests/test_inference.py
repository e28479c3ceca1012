"""Statistical judgements against plain Python, on made-up counts."""

import math
import random
from collections import Counter

from wordmill.operators.inference import significant_changes, unseen_words


def step_up(counts, share=0.05):
    """Sort the p-values and take the longest run that stays under the line."""
    n, m = sum(a for a, _ in counts.values()), sum(b for _, b in counts.values())
    p = {}
    for word, (a, b) in counts.items():
        score = 2 * sum(x * math.log(x * (n + m) / (size * (a + b))) for x, size in ((a, n), (b, m)) if x)
        p[word] = math.erfc(math.sqrt(max(score, 0) / 2))
    order = sorted(p.values())
    k = max((i for i, x in enumerate(order, 1) if x <= share * i / len(order)), default=0)
    return {w for w in p if k and p[w] <= order[k - 1]}


def test_changes_equal_the_sequential_procedure(spark):
    rnd = random.Random(7)
    for changed in (0, 5, 150):
        counts = {}
        for i in range(400):
            rate = rnd.choice([3, 20, 200, 3000])
            factor = rnd.choice([0.3, 0.7, 1.5, 4]) if i < changed else 1
            counts[f"w{i}"] = tuple(max(0, round(rnd.gauss(r, r**0.5))) for r in (rate, rate * factor))
        counts = {w: c for w, c in counts.items() if sum(c)}
        df = spark.createDataFrame([(w, a, b) for w, (a, b) in counts.items()], "word string, a long, b long")
        want = step_up(counts)
        assert {r.word for r in significant_changes(df, "a", "b").collect()} == want
        assert changed < 100 or len(want) > 50
    assert significant_changes(df.selectExpr("word", "a", "0L AS b"), "a", "b").count() == 0
    assert significant_changes(df.limit(0), "a", "b").count() == 0


def test_estimate_from_a_part_fits_the_rest(spark):
    rnd = random.Random(8)
    words = [int(rnd.paretovariate(0.8)) for _ in range(30_000)]
    part = Counter(words[:10_000])
    new = len(set(words[10_000:]) - set(part))
    (got,) = unseen_words(spark.createDataFrame([(str(w), c) for w, c in part.items()], "word string, cnt long"), (2,)).collect()
    assert abs(got.new_words - new) < 0.1 * new
    assert unseen_words(spark.createDataFrame([], "word string, cnt long")).count() == 0
