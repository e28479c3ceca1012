import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.reference import DOCS, groups, odd_documents, simhash
from wordmill.llm.common import connected_components
from wordmill.llm.simhash import drop_near_duplicates, link_fingerprints, near_duplicates


def test_groups_match_brute_force(spark):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, DOCS)
    prints = {r[0]: simhash(r[1]) for r in rows}
    want = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_null_and_repeated_ids_replace_only_near_copies(spark):
    rnd = random.Random(5)
    texts = [" ".join(f"w{rnd.randint(0, 9999)}" for _ in range(40)) for _ in range(7)]
    ids = [None, None, None, 7, 7, 7, 8]
    rows = [(i, t, None, None, 1, "x", 1) for i, t in zip(ids, texts, strict=True)]
    # Copies of a null id's text, under a null id and a real one, and of a repeated id's text.
    rows += [(None, texts[0], None, None, 1, "x", 1), (9, texts[1], None, None, 1, "x", 1), (7, texts[3], None, None, 1, "x", 1), (6, texts[4], None, None, 1, "x", 1)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    want = {(None, texts[0]), (9, texts[1]), (None, texts[2]), (7, texts[3]), (6, texts[4]), (7, texts[5]), (8, texts[6])}
    assert len(kept) == 7 and {(r.doc_id, r.text) for r in kept} == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_duplicates(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0


def test_every_close_pair_is_connected_across_shards(spark):
    """Dense balls of fingerprints, dealt out to many small shards."""
    rnd = random.Random(3)
    prints = set()
    for _ in range(40):
        centre = rnd.getrandbits(64)
        for _ in range(60):
            prints.add(centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 4))))
    values = np.array(sorted(prints), np.uint64)
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = link_fingerprints(table, 3, shard_size=100, sample_size=500)
    root = {r.node % 2**64: r.root for r in connected_components(links).collect()}
    for v in values:
        for w in values[np.bitwise_count(values ^ v) <= 3]:
            assert v == w or root[int(v)] == root[int(w)]
    for r in links.collect():
        assert (r.a % 2**64 ^ r.b % 2**64) != 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    found = connected_components(spark.createDataFrame(chain + star + [(5, 5)], "a long, b long"))
    assert found.count() == 401
    assert found.groupBy("root").agg(F.count("*").alias("n")).orderBy("n").select("n").collect() == [(200,), (201,)]
