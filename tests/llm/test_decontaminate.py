import random

from tests.llm.reference import DOCS, odd_documents, overlap
from wordmill.llm.decontaminate import contamination

ITEMS = "item_id long, text string"


def test_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = odd_documents(seed=4)
    long_text = rows[6][1].split(" ")
    items = [(1, " ".join(long_text[50:75])), (2, " ".join(long_text[60:72]).upper()), (3, "two words"), (4, None), (5, "?!"), (6, "Élan ba-ce"), (3, "one")]
    items += [(7 + i, " ".join(rnd.choices(["ba", "ce", "the"], k=rnd.randint(1, 12)))) for i in range(6)]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("component_id", "n_hit")
    got = contamination(docs, spark.createDataFrame(items, ITEMS)).collect()
    assert len(got) == len(rows)
    want = {r[0]: overlap(r[1], items) for r in rows}
    for r in got:
        assert (r.n_words, r.n_hit, list(r["items"])) == want[r.doc_id]
        assert r.contaminated == (r.n_hit > 0)


def test_empty_tables(spark):
    docs = spark.createDataFrame(odd_documents()[:8], DOCS)
    clean = contamination(docs, spark.createDataFrame([], ITEMS)).collect()
    assert len(clean) == 8 and not any(r.contaminated for r in clean)
    assert contamination(docs.limit(0), spark.createDataFrame([(1, "a b")], ITEMS)).count() == 0


def test_no_python_in_the_plan(spark, capsys):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    contamination(docs, spark.createDataFrame([(1, "the ba ce di")], ITEMS)).explain()
    assert "Python" not in capsys.readouterr().out
