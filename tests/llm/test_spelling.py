import random

import pytest

from wordmill.llm.spelling import count_words, variant_groups


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return out


@pytest.mark.parametrize("classes,chunk_size", [(5, 8192), (1, 40), (3, 25)])
def test_groups_match_brute_force(spark, classes, chunk_size):
    rnd = random.Random(classes)
    words = {"".join(rnd.choices("abcé", k=rnd.randint(4, 7))) for _ in range(250)}
    words |= {"straße", "strase", "strasse", "Élan", "élan", "a" * 300, "a" * 301, "x", "xy"}
    counts = {w: rnd.choice([5, 6, 30, 200, 1000, 10**12]) for w in words}
    got = variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long"), classes=classes, chunk_size=chunk_size).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == expected(counts)


def test_counts_runs_of_letters(spark):
    texts = [None, "", "...", "Straße straße STRASSE ÉLANVITAL élanvital", "well-known unknown_unknown42unknown 漢字unknown", "short Unknown"] * 2
    got = count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), min_count=3).collect()
    # Only A-Z are lower-cased, and other letters end a word.
    assert {(r.word, r.n) for r in got} == {("straße", 4), ("unknown", 10)}


def test_no_words(spark):
    assert variant_groups(spark.createDataFrame([], "word string, n long")).count() == 0
