import numpy as np
import pytest

from tests.llm.reference import groups
from wordmill.llm.embeddings import near_duplicates

ROWS = "vec_id long, embedding array<float>, label int, n_links int"


def cosine(a, b):
    a, b = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
    return a @ b / np.sqrt((a @ a) * (b @ b))


@pytest.mark.parametrize("chunk_size", [2048, 40])
def test_links_match_brute_force(spark, chunk_size):
    rnd = np.random.default_rng(1)
    centres = rnd.normal(size=(30, 64))
    near = centres[rnd.integers(0, 5, 250)] + rnd.normal(size=(250, 64)) * 0.12
    vectors = [v.tolist() for v in np.concatenate([centres, near, near[:20], near[:5] * 1e-18])]
    rows = [(i, v, i % 2, 0) for i, v in enumerate(vectors)]
    n = len(rows)
    bad = [None, [0.0] * 64, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [None] + [1.0] * 63, []]
    odd = [(n + i, v, 0, 0) for i, v in enumerate(bad * 2)] + [(n + 20, vectors[0], None, 0), (n + 21, [1.0, 2.0], 0, 0), (n + 22, [2.0, 4.0], 0, 0)]
    got = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows + odd, ROWS), chunk_size=chunk_size).collect()}
    assert len(got) == len(rows + odd)
    linked = np.array([[r[2] == s[2] and cosine(r[1], s[1]) >= 0.98 for s in rows] for r in rows])
    np.fill_diagonal(linked, False)
    assert linked.sum() > 1000
    root = groups(range(n), lambda a, b: linked[a][b])
    # The index may miss a pair; on vectors like these it finds nearly all.
    assert sum(got[i].n_links for i in range(n)) >= 0.99 * linked.sum()
    assert all(got[i].n_links <= linked[i].sum() and got[i].component_id == root[i] for i in range(n))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(n, n + 21) if i in got)
    assert got[n + 22].component_id == n + 21 and got[n + 22].n_links == 1


def test_dense_group_of_near_copies_is_linked_whole(spark):
    """A third of the vectors are near copies, so a third of the sample that pivots come from is too."""
    rnd = np.random.default_rng(2)
    vectors = rnd.normal(size=(1800, 64)).astype(np.float32)
    vectors[:600] = vectors[0] + rnd.normal(size=(600, 64)) * 0.1
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(vectors)]
    got = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows, ROWS), n_pivots=600).collect()}
    group = vectors[:600].astype(float)
    group /= np.linalg.norm(group, axis=1, keepdims=True)
    links = int((group @ group.T >= 0.98).sum()) - 600
    assert links > 300_000
    assert sum(got[i].n_links for i in range(600)) >= 0.99 * links
    assert {got[i].component_id for i in range(600)} == {0}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], ROWS)).count() == 0
