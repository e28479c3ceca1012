import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.reference import SPACE_WORD
from wordmill.llm.repeats import remove_repeats


def test_stages_take_effect(spark, tmp_path):
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choices(["ba", "lo", "mi", "ster", "un"], k=3))
    text = lambda n=60: " ".join(word() for _ in range(n))
    item, copied = text(12), text()
    clean = [(i, text(), "xx", "ab"[i % 2]) for i in range(20)]
    # The credential is made up for the test.
    marked = [(50, f"{text()} {item} {text()}", "xx", "a"), (51, copied, "xx", "a"), (52, copied, None, "b"), (53, None, "xx", "a"), (54, "1234", "xx", "b"), (55, text() + " token = abcdef123456", "xx", "b")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in clean + marked], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    left = docs
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, str(tmp_path))
        assert after.columns == docs.columns
        gone.append({r[0] for r in left.select("doc_id").collect()} - {r[0] for r in after.select("doc_id").collect()})
        left = after
    assert gone == [{53, 54}, {52}, {50}, set()]
    assert left.where("doc_id = 55").first().text.endswith("[secret]")
    out = corpus_pipeline.run(spark, str(tmp_path))
    words = sum(len(SPACE_WORD.findall(r.text)) for r in left.collect())
    taken = out.select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert abs(taken - words) <= 130
    assert out.columns == [*docs.columns, "copy"]


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "a b")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_extra_columns_clash_with_nothing(spark, tmp_path):
    extra = ["_found", "_kept", "_at", "_source", "_words", "c0", "key", "size", "copies", "copy"]
    texts = ["one two three four", "un deux trois quatre cinq", None, "one two three four"]
    docs = spark.createDataFrame([(i, t, "xx", None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *[F.lit("mine").alias(c) for c in extra])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "a b")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} <= {0, 1} and rows
    assert {(r["_found"], r["_kept"], r["_at"], r["c0"], r["key"]) for r in rows} == {("mine",) * 5}
    assert remove_repeats(docs).where("_found = 'mine' and n_removed = 0").count() == len(texts)
