"""Known totals of the shared documents corpus at two scales."""

import os

import pytest
from pyspark.sql import functions as F

from wordmill.operators import counts

# Words, distinct words, short, medium, long, extra-long, vowel, consonant,
# dropped, and occurrences of "the", as published for the corpus.
FIGURES = {
    "sf0.001": (78323, 22647, 41050, 24074, 11264, 1935, 34833, 39795, 3695, 3237),
    "sf0.01": (385203, 68702, 200236, 119992, 55412, 9563, 170092, 192349, 22762, 15304),
}


@pytest.mark.parametrize("scale", sorted(FIGURES))
def test_documents_totals(spark, data_dir, scale):
    docs = spark.read.parquet(os.path.join(data_dir, scale, "documents.parquet")).select("text")
    wc = counts.word_count(docs)
    words, distinct = wc.agg(F.sum("cnt"), F.count(F.lit(1))).first()
    the = wc.where(F.col("word") == "the").first().cnt
    b = {r.bucket: r.cnt for r in counts.count_by_length(docs).collect()}
    i = {r.initial_class: r.cnt for r in counts.count_by_initial(docs).collect()}
    got = (
        words, distinct, b["short"], b["medium"], b["long"], b["extra-long"],
        i["vowel"], i["consonant"], words - i["vowel"] - i["consonant"], the,
    )
    assert got == FIGURES[scale]
