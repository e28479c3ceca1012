import random

from pyspark.sql import functions as F

from tests.llm.reference import DOCS, SPACE_WORD, odd_documents
from wordmill.llm.mixing import count_words, mix


def targets(sizes):
    """Share by weight, cap at three times the source, share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    done, left, total = {}, set(order), float(sum(sizes.values()))
    while left:
        level = (total - sum(done.values())) / sum(weight[s] for s in left)
        over = {s for s in left if level * weight[s] > 3 * sizes[s]}
        done |= {s: 3.0 * sizes[s] for s in over} if over else {s: level * weight[s] for s in left}
        left = left - over if over else set()
    return done


def test_targets_and_copies(spark):
    rnd = random.Random(2)
    sizes = {"a": 900, "b": 40, "B": 5, "é": 300, None: 60, "zz": 2, "z": 0}
    rows = [(i, s, rnd.randint(1, 9) if n else 0) for i, (s, n) in enumerate((s, n) for s, n in sizes.items() for _ in range(max(n, 3)))]
    got = mix(spark.createDataFrame(rows, "doc_id long, source string, words long"), F.col("words")).collect()
    assert len(got) == len(rows)
    total = {s: sum(r[2] for r in rows if r[1] == s) for s in sizes}
    want = targets(total)
    for s in sizes:
        own = [r for r in got if r.source == s]
        assert all(r.source_size == total[s] and abs(r.target - want[s]) < 1e-6 for r in own)
        assert abs(sum(r.copies * r.size for r in own) - want[s]) <= 9
        assert all(0 <= r.copies <= 3 for r in own)


def test_odd_rows_reruns_and_clashing_names(spark):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    run = lambda df: sorted(tuple(r) for r in mix(df, count_words(F.col("text"))).select("doc_id", "size", "copies").collect())
    first = run(docs)
    assert first == run(docs.repartition(7))
    size = {r[0]: len(SPACE_WORD.findall(r[1] or "")) for r in odd_documents()}
    assert len(first) == len(odd_documents()) and all(s == size[i] for i, s, _ in first)
    assert run(docs.limit(0)) == []
