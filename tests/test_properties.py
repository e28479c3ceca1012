"""Laws of the counting operators on generated texts."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import reference_words
from wordmill.operators import counts, words

ALPHABET = "aeiouybcdXYZ.,;'-0129 \t\n\r\f\u000b éÉİΣ\U0001F600“"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=texts, parts=st.integers(min_value=1, max_value=5))
def test_counts_agree_with_brute_force_and_each_other(spark, rows, parts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string").repartition(parts)
    expected = Counter(w for t in rows for w in reference_words.words(t))
    wc = {r.word: r.cnt for r in counts.word_count(df).collect()}
    assert wc == dict(expected)
    total = sum(expected.values())
    assert sum(r.cnt for r in counts.count_by_length(df).collect()) == total
    assert sum(r.cnt for r in counts.count_by_length_partitioned(df).collect()) == total
    assert sum(r.cnt for r in counts.count_by_initial(df).collect()) <= total
    assert words.tokenize_words(df).count() == total
    by_len = {r.bucket: r.cnt for r in counts.count_by_length(df).collect()}
    want = Counter()
    for w, n in expected.items():
        want[reference_words.bucket(reference_words.utf16_length(w))] += n
    assert by_len == dict(want)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=texts, cut=st.integers(min_value=0, max_value=12))
def test_merge_of_any_split_equals_one_pass(spark, rows, cut):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    left, right = df.where(F.col("doc_id") < cut), df.where(F.col("doc_id") >= cut)
    merged = counts.merge_counts(counts.word_count(left), counts.word_count(right))
    assert sorted(merged.collect()) == sorted(counts.word_count(df).collect())


FILE_ALPHABET = "abcXYZ.,'-09 \t\f\u000b éİΣ\U0001F600“"
file_lines = st.lists(st.text(alphabet=FILE_ALPHABET, max_size=30), min_size=1, max_size=8)
