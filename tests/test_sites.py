from wordmill.operators.files import header_flags, site_word_stats

URI = "WARC-Target-URI: "


def test_pages_by_host(spark):
    # Made-up records: one split over byte ranges, one with a start line inside its header, one without an address.
    lines = [
        "before any record",
        "WARC/1.0", URI + "http://A.example/x", "", "one Two", URI + "http://b.example/", "two",
        "", "WARC/1.0", URI + "https://b.example", "WARC/1.0", "Content-Length: 3", "", "three",
        "WARC/1.0", "", "four", "",
        "WARC/1.0", URI + "http://a.example/y", "", "WARC/1.0", URI + "http://c.example/y",
    ]
    rows = [(f, 10 * i, text) for f in (1, 2) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows + rows[:5], "file_id long, byte_offset long, text string")
    for size in (35, 10_000):
        got = {r.host: (r.pages, r.words, r.distinct_words) for r in site_word_stats(header_flags(df, range_bytes=size, distinct=True)).collect()}
        # The address in the first record's body is text: two words more.
        assert got == {"a.example": (4, 10, 4), "b.example": (2, 2, 1), None: (2, 2, 1), "c.example": (2, 0, 0)}
