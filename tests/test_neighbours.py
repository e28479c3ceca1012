"""Related words and the keyword graph against dense matrices, on small made-up texts."""

import random
from collections import Counter

import numpy as np

from tests.reference_words import words
from wordmill.operators.neighbours import closeness, keyword_ranks, line_words, neighbour_counts, related_words


def made_up_texts(seed):
    """Words of two subjects; ``sofa`` and ``couch`` are two names of one thing."""
    rnd = random.Random(seed)
    subjects = [["cat", "sleeps", "on", "soft", "THING", "at", "home"], ["train", "leaves", "the", "old", "station", "at", "noon"]]
    texts = [None, "", "\n\n", "alone", "same same"]
    for i in range(250):
        own = subjects[i % 2]
        lines = [" ".join((own * 2)[(start := rnd.randrange(7)) : start + rnd.randint(1, 7)]) for _ in range(3)]
        texts.append("\n".join(lines).replace("THING", ["sofa", "couch"][i % 4 // 2]) + ("\nrare%s" % "abc"[i % 3] * (i % 40 == 0)))
    return texts


def matrix(texts, reach, keep=lambda word, n: True):
    lines = [words(line) for t in texts if t for line in t.split("\n")]
    counts = Counter(w for line in lines for w in line)
    names = sorted(w for w, n in counts.items() if keep(w, n))
    at = {w: i for i, w in enumerate(names)}
    m = np.zeros((len(names), len(names)))
    for line in lines:
        for i, a in enumerate(line):
            for b in line[max(0, i - reach) : i] + line[i + 1 : i + 1 + reach]:
                if a in at and b in at:
                    m[at[a], at[b]] += 1
    return names, m


def test_related_words_by_full_comparison(spark):
    texts = made_up_texts(1)
    names, m = matrix(texts, 2, lambda _, n: n >= 20)
    with np.errstate(all="ignore"):
        rows = np.nan_to_num(np.maximum(0, np.log(m * m.sum() / (m.sum(1)[:, None] * m.sum(0)))), neginf=0)
        rows = np.nan_to_num(rows / np.linalg.norm(rows, axis=1, keepdims=True))
    close = rows @ rows.T
    np.fill_diagonal(close, -1)
    for block_size in (4096, 5):
        got = related_words(spark.createDataFrame([(t,) for t in texts], "text string"), block_size=block_size).collect()
        assert len(got) == len(names) * min(10, len(names) - 1)
        for i, name in enumerate(names):
            own = sorted((r["rank"], r.related_word, r.closeness) for r in got if r.word == name)
            assert [r for r, _, _ in own] == list(range(1, len(own) + 1)) and len({w for _, w, _ in own}) == len(own)
            assert np.allclose([c for _, _, c in own], np.sort(close[i])[::-1][: len(own)])
    assert {r.word: r.related_word for r in got if r["rank"] == 1}["sofa"] == "couch"


def test_neighbours_are_moved_once_and_rows_in_parts(spark):
    near = neighbour_counts(line_words(spark.createDataFrame([("a b a a",), ("b c",)], "text string")), 2)
    assert near._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, near.collect())) == [("a", "a", 4), ("a", "b", 3), ("b", "a", 3), ("b", "c", 1), ("c", "b", 1)]
    # Made-up rows: word i has the contexts i to i + 4, and weight i + 1 for each; "none" has no context.
    held = {str(i): (list(range(i, i + 5)), [i + 1.0] * 5) for i in range(12)} | {"none": ([], [])}
    rows = spark.createDataFrame([(w, *r) for w, r in held.items()], "word string, contexts array<bigint>, weights array<double>")
    pairs = spark.createDataFrame([(a, b) for a in held for b in held if a != b], "word string, other string")
    product = lambda a, b: sum(x * y for c, x in zip(*held[a]) for d, y in zip(*held[b]) if c == d)
    for size in (1000, 9):
        got = closeness(pairs, rows, size).collect()
        assert len(got) == 12 * 13 and all(r.closeness == product(r.word, r.related_word) for r in got)


def test_keyword_scores_solve_the_linear_system(spark):
    texts = made_up_texts(2)
    names, m = matrix(texts, 1)
    np.fill_diagonal(m, 0)
    held = m.sum(0) > 0
    names, m = [n for n, h in zip(names, held) if h], m[held][:, held]
    want = np.linalg.solve(np.eye(len(m)) - 0.85 * m / m.sum(0), np.full(len(m), 0.15 / len(m)))
    got = {r.word: r for r in keyword_ranks(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert sorted(got) == names
    assert np.allclose([got[n].score for n in names], want, rtol=1e-7) and abs(sum(r.score for r in got.values()) - 1) < 1e-9
    assert [got[n].neighbours for n in names] == (m > 0).sum(0).tolist()


def test_no_neighbours(spark):
    lonely = spark.createDataFrame([("one\ntwo",), (None,)], "text string")
    assert keyword_ranks(lonely).count() == 0 and related_words(lonely).count() == 0
