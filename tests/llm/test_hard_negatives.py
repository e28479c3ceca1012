import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordmill.llm.hard_negatives import mine

ROWS = "vec_id long, embedding array<float>, label int, key int"


def expected(rows, step=10):
    """All inner products, sorted."""
    scaled = {}
    for i, v, label, _ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            scaled[i] = label, [math.floor(256 * float(np.float32(x))) for x in v]
    dot = lambda a, b: sum(x * y for x, y in zip(scaled[a][1], scaled[b][1]))
    out = set()
    for a in (i for i in scaled if i % step == 0):
        order = sorted((-dot(a, b), b) for b in scaled if b != a)
        for s, p in [(-m, b) for m, b in order if scaled[b][0] == scaled[a][0]][:5]:
            hard = [(-m, b) for m, b in order if scaled[b][0] != scaled[a][0] and 80 * s <= 100 * -m <= 100 * s][:5]
            out |= {(a, p, rank, b, s, n) for rank, (n, b) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("sizes", [{}, {"block_size": 7, "chunk_size": 60}])
def test_matches_all_inner_products(spark, sizes):
    rnd = np.random.default_rng(3)
    vectors = [v.tolist() for v in rnd.normal(size=(8, 12))[rnd.integers(0, 8, 300)] + rnd.normal(size=(300, 12)) * 0.4]
    rows = [(i, v, int(i * 7 % 5 == 0) + i % 2, 0) for i, v in enumerate(vectors)]
    # Equal vectors tie, and one label has a single row.
    rows += [(300 + i, vectors[i % 3], i % 3, 0) for i in range(30)] + [(340, vectors[0], 77, 0)]
    bad = [None, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    rows += [(400 + 10 * i, v, 1, 0) for i, v in enumerate(bad)] + [(450, vectors[0], None, 0), (None, vectors[0], 1, 0)]
    rows += [(460, [], 1, 0), (470, vectors[1][:5], 1, 0), (480, [0.0] * 12, 0, 0), (490, [-x for x in vectors[0]], 1, 0)]
    want = expected(rows)
    got = mine(spark.createDataFrame(rows + rows[:40], ROWS), F.col("vec_id") % 10 == 0, **sizes).collect()
    assert len(got) == len(want) > 300
    assert {tuple(r) for r in got} == want


def test_huge_components_and_empty_table(spark):
    rows = [(0, [3e38, 1.0], 0, 0), (1, [3e38, 1.0], 0, 0), (2, [2e38, 1.0], 1, 0)]
    (got,) = mine(spark.createDataFrame(rows, ROWS), F.col("vec_id") == 0).collect()
    assert (got.positive_id, got.negative_id) == (1, 2) and got.positive_score == got.negative_score > 0
    assert mine(spark.createDataFrame([], ROWS), F.col("vec_id") == 0).count() == 0
