import random
from collections import Counter

from tests.llm.reference import DOCS
from wordmill.llm.repeats import remove_repeats


def plain(texts, length=200):
    """(removed, runs, rest) per text, by counting every string of the given length."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((sum(gone), runs, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def documents(rnd):
    text = lambda n: "".join(rnd.choices("abcdefg éß\n", k=n))
    shared = [text(n) for n in (195, 199, 200, 201, 230, 320, 900)]
    out = [None, "", "a" * 150, "a" * 201, "a" * 700, "xy" * 400, text(180)]
    for _ in range(60):
        parts = [text(rnd.choice([0, 3, 90, 300]))]
        for _ in range(rnd.randint(0, 3)):
            part = rnd.choice(shared)
            cut = rnd.choice([0, 0, 0, 5, 60])
            parts += [part[cut:], text(rnd.choice([0, 1, 40, 250]))]
        out.append("".join(parts))
    return out + out[10:14]


def test_matches_brute_force(spark):
    for seed in range(3):
        texts = documents(random.Random(seed))
        rows = [(i if i != 5 else None, t, "n", "s", 1, "x", 2) for i, t in enumerate(texts)]
        rows.append(rows[9])
        texts.append(texts[9])
        docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("size", "n_spans")
        want = sorted(zip([r[1] or "" for r in rows], plain(texts), strict=True))
        got = sorted((r.text or "", (r.n_removed, r.n_spans, bytes(r.kept))) for r in remove_repeats(docs).collect())
        assert got == want


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
