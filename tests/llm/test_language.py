import random

import pytest
from pyspark.sql import functions as F

from wordmill.llm.language import language_column, learn, letters

ROWS = "doc_id long, text string, lang string, score int"
SYLLABLES = {"xx": ["ba", "lo", "mi"], "yy": ["sch", "ung", "ter"], "ру": ["ов", "ни", "ка"]}


def sentence(rnd, lang, words):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rnd = random.Random(1)
    rows = [(i, sentence(rnd, lang, 40), lang, 0) for i, lang in enumerate(list(SYLLABLES) * 30)]
    return learn(spark.createDataFrame(rows + [(900, None, "xx", 0), (901, "ba", None, 0)], ROWS))


def test_spans_of_mixed_text(spark, model):
    rnd = random.Random(2)
    parts = [(lang, sentence(rnd, lang, 30)) for lang in ("xx", "yy", "ру", "xx")]
    text = ". ".join(p for _, p in parts)
    row = spark.createDataFrame([(text,)], "text string").select(language_column(F.col("text"), model).alias("l")).first().l
    assert [s.lang for s in row.spans] == [lang for lang, _ in parts]
    assert all(text[s.start : s.end] == part for s, (_, part) in zip(row.spans, parts, strict=True))
    assert row.lang == "xx" and 0.3 < row.score < 0.8


def test_held_out_and_odd_texts(spark, model):
    rnd = random.Random(3)
    rows = [(i, sentence(rnd, lang, 12), lang, 0) for i, lang in enumerate(list(SYLLABLES) * 20)]
    odd = [(100, None, None, 0), (101, "", None, 0), (102, "12 % 7", None, 0), (103, sentence(rnd, "yy", 30000), "yy", 0), (104, "İ ba lo", "xx", 0)]
    docs = spark.createDataFrame(rows + odd + odd[:1], ROWS)
    got = docs.select("*", language_column(F.col("text"), model).alias("l")).collect()
    assert all(r.l.lang == (r.lang or "und") and 0 <= r.l.score <= 1 for r in got)


def test_nothing_learned(spark):
    none = learn(spark.createDataFrame([(1, "ba", None, 0)], ROWS))
    assert none.langs == []
    assert spark.createDataFrame([("ba",)], "t string").select(language_column(F.col("t"), none)["lang"]).first()[0] == "und"


def test_letters_of_every_plane():
    table = letters()
    assert all((table[ord(c)] > 0) == c.isalpha() for c in "aé7 中\U00020000\U00030000\U00031350\U0001f600")
