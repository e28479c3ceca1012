"""Word rules on hand-made edge cases: cleaning, splitting, lengths, initials."""

import pytest
from pyspark.sql import functions as F

from wordmill.operators import counts, words

# Made-up rows covering the edge cases of cleaning and splitting, with the
# words, UTF-16 lengths and initial classes (v, c, or - for dropped) each
# must give.
EDGE_ROWS = [
    (1, "Hello, World!", ["hello", "world"], [5, 5], "cc"),
    (2, "don't re-enter a.b@c.com", ["dont", "reenter", "abccom"], [4, 7, 6], "ccv"),
    (3, "0123456789 4.5 !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", [], [], ""),
    (4, "r2d2 3rd 1apple", ["rd", "rd", "apple"], [2, 2, 5], "ccv"),
    (5, "abcd abcde abcdefg abcdefgh abcdefghij abcdefghijk",
     ["abcd", "abcde", "abcdefg", "abcdefgh", "abcdefghij", "abcdefghijk"], [4, 5, 7, 8, 10, 11], "vvvvvv"),
    (6, "a\tb\fc\rd\ne  f", ["a", "b", "c", "d", "e", "f"], [1, 1, 1, 1, 1, 1], "vcccvc"),
    (7, "a\u000bb a\u00a0b", ["a\u000bb", "a\u00a0b"], [3, 3], "vv"),
    (8, "Élan Über yak Straße", ["élan", "über", "yak", "straße"], [4, 4, 3, 6], "--cc"),
    (9, "\u201cHi\u201d it\u2019s \u0663", ["\u201chi\u201d", "it\u2019s", "\u0663"], [4, 4, 1], "-v-"),
    (10, "\U0001F600\U0001F600\U0001F600", ["\U0001F600\U0001F600\U0001F600"], [6], "-"),
    (11, "\u0130abc \u039f\u0394\u039f\u03a3", ["i\u0307abc", "\u03bf\u03b4\u03bf\u03c2"], [5, 4], "v-"),
    (12, "The the THE.", ["the", "the", "the"], [3, 3, 3], "ccc"),
    (13, "", [], [], ""),
    (14, None, [], [], ""),
    (15, "\u4f60\u597d\uff0c\u4e16\u754c", ["\u4f60\u597d\uff0c\u4e16\u754c"], [5], "-"),
    (16, "cafe\u0301 caf\u00e9", ["cafe\u0301", "caf\u00e9"], [5, 4], "cc"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame([(r[0], r[1]) for r in EDGE_ROWS], "doc_id long, text string")


def test_words_lengths_and_initials(edge):
    got = {}
    for r in words.classify_length(words.tokenize_words(edge)).collect():
        got.setdefault(r.doc_id, []).append((r.word, r.word_length))
    for doc_id, _, expected_words, lengths, _ in EDGE_ROWS:
        assert sorted(got.get(doc_id, [])) == sorted(zip(expected_words, lengths)), doc_id
    classes = {}
    for r in words.classify_initial(words.tokenize_words(edge)).collect():
        classes.setdefault(r.doc_id, []).append((r.word, r.initial_class))
    for doc_id, _, expected_words, _, initials in EDGE_ROWS:
        want = sorted(
            (w, {"v": "vowel", "c": "consonant"}[c]) for w, c in zip(expected_words, initials) if c != "-"
        )
        assert sorted(classes.get(doc_id, [])) == want, doc_id


def test_totals(edge):
    wc = {r.word: r.cnt for r in counts.word_count(edge).collect()}
    assert sum(wc.values()) == 38 and len(wc) == 35
    assert wc["the"] == 3 and wc["rd"] == 2
    buckets = {r.bucket: r.cnt for r in counts.count_by_length(edge).collect()}
    assert buckets == {"short": 23, "medium": 12, "long": 2, "extra-long": 1}
    initials = {r.initial_class: r.cnt for r in counts.count_by_initial(edge).collect()}
    assert initials == {"consonant": 17, "vowel": 14}
    routed = {(r.partition_id, r.bucket, r.cnt) for r in counts.count_by_length_partitioned(edge).collect()}
    assert routed == {(0, "short", 23), (1, "medium", 12), (1, "long", 2), (0, "extra-long", 1)}


def test_no_words_gives_no_rows(spark):
    empty = spark.createDataFrame([(1, ""), (2, None), (3, "123 ...")], "doc_id long, text string")
    for op in (counts.count_by_length, counts.count_by_initial, counts.word_count, counts.length_by_initial):
        assert op(empty).count() == 0


def test_normalize_keeps_rows_and_is_idempotent(edge):
    once = words.normalize_text(edge)
    twice = words.normalize_text(once)
    assert once.count() == len(EDGE_ROWS)
    assert sorted(once.collect()) == sorted(twice.collect())
    bad = once.where(F.col("text").rlike(r"[\p{Punct}0-9A-Z]"))
    assert bad.count() == 0


def test_wet_shaped_record(spark):
    # An invented record in the layout of a web-extract file, CRLF-ended.
    record = "WARC/1.0\r\nWARC-Type: conversion\r\nWARC-Target-URI: http://example.com/a1\r\nContent-Length: 13\r\n\r\nAn old river.\r\n"
    df = spark.createDataFrame([(line,) for line in record.split("\n")], "text string")
    got = sorted(r.word for r in words.tokenize_words(df).collect())
    assert got == sorted(
        ["warc", "warctype", "conversion", "warctargeturi", "httpexamplecoma", "contentlength", "an", "old", "river"]
    )
    assert {r.bucket: r.cnt for r in counts.count_by_length(df).collect()} == {
        "short": 3, "medium": 1, "long": 2, "extra-long": 3
    }
    assert {r.initial_class: r.cnt for r in counts.count_by_initial(df).collect()} == {"consonant": 7, "vowel": 2}


def test_merge_counts_is_64_bit(spark):
    a = spark.createDataFrame([("the", 3), ("yak", 1), ("big", 2147483647)], "word string, cnt long")
    b = spark.createDataFrame([("the", 2), ("big", 1)], "word string, cnt long")
    merged = {r.word: r.cnt for r in counts.merge_counts(a, b).collect()}
    assert merged == {"the": 5, "yak": 1, "big": 2147483648}
