"""Reports over a few lines, held against results worked out by hand.

The tables, made up for the test, hold a repeated line, a file without lines, a
segment without files and a word that both crawls share.
"""

import datetime as dt
import math

import pytest

from wordmill.plans import comparisons, corpus, runs

ODD = "😀x�"


def day(n, hour=0):
    return dt.datetime(2026, 3, n, hour)


TABLES = {
    "segments": (
        "segment_id long, crawl string, segment_name string",
        [(1, "CRAWL-2026-09", "a"), (2, "CRAWL-2026-10", "b"), (3, "CRAWL-2026-10", "c")],
    ),
    "crawl_files": (
        "file_id long, segment_id long, path string, landed_at timestamp",
        [(10, 1, "a/x.txt", day(2)), (20, 1, "a/y.txt", day(1)), (30, 2, "b/z.txt", day(3)), (40, 2, "b/none.txt", day(4)), (50, 2, "b/.z.crc", day(9))],
    ),
    "text_lines": (
        "line_id long, file_id long, byte_offset long, text string",
        [
            (1, 10, 0, "The cat, the DOG"),
            (1, 10, 0, "The cat, the DOG"),
            (2, 10, 17, f"élan 42 {ODD}"),
            (3, 20, 0, "cat"),
            (4, 30, 0, "cat extraordinary"),
            (5, 30, 18, ""),
        ],
    ),
    "count_runs": (
        "run_id long, job string, input_path string, output_path string, submitted_at timestamp, status string, nodes int, map_cpu_ms long, reduce_cpu_ms long",
        [
            (1, "word_frequency", "a/", "out/1", day(1, 12), "SUCCEEDED", 3, 100, 10),
            (2, "word_frequency", "a/", "out/1", day(5), "FAILED", 3, 900, None),
            (3, "word_frequency", "b/", "out/2", day(5), "SUCCEEDED", 3, 300, None),
        ],
    ),
}

EXPECTED = {
    corpus.segment_word_stats: [(1, 3, 7, 5, 7, 0, 0, 0, 0, 5), (2, 2, 2, 2, 1, 0, 0, 1, 1, 1)],
    corpus.top_words_per_segment: [
        (1, 1, "cat", 2), (1, 2, "the", 2), (1, 3, "dog", 1), (1, 4, "élan", 1), (1, 5, ODD, 1), (2, 1, "cat", 1), (2, 2, "extraordinary", 1),
    ],
    corpus.crawl_word_count_delta: [
        ("cat", 2, 1, -1), ("the", 2, 0, -2), ("dog", 1, 0, -1), ("élan", 1, 0, -1), (ODD, 1, 0, -1), ("extraordinary", 0, 1, 1),
    ],
    corpus.vocabulary_growth: [(20, 1, 1, 1), (10, 2, 4, 5), (30, 3, 1, 6), (40, 4, 0, 6), (50, 5, 0, 6)],
    corpus.word_tfidf: [
        (10, "the", 1 / 3, math.log(3), math.log(3) / 3),
        *[(10, w, 1 / 6, math.log(3), math.log(3) / 6) for w in ("dog", "élan", ODD)],
        (10, "cat", 1 / 6, 0.0, 0.0),
        (20, "cat", 1.0, 0.0, 0.0),
        (30, "cat", 0.5, 0.0, 0.0),
        (30, "extraordinary", 0.5, math.log(3), math.log(3) / 2),
    ],
    corpus.file_line_word_byte_counts: [
        (10, "a/x.txt", 2, 6, 35), (20, "a/y.txt", 1, 1, 4), (30, "b/z.txt", 2, 2, 19), (40, "b/none.txt", 0, 0, 0), (50, "b/.z.crc", 0, 0, 0),
    ],
    corpus.undecodable_lines_by_file: [(10, "a/x.txt", 1, 2, 0.5)],
    corpus.dropped_initial_chars: [("é", 1, 1), ("😀", 1, 1)],
    comparisons.segment_growth: [(1, "CRAWL-2026-09", 5), (2, "CRAWL-2026-10", 2), (3, "CRAWL-2026-10", 0)],
    runs.run_cpu_by_cluster_size: [("word_frequency", 3, 2, 200.0, 10.0, 110.0)],
    runs.stale_count_outputs: [("out/1", "word_frequency", 1, 2, 1), ("out/2", "word_frequency", 3, 2, 0)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report(spark, tables, report):
    rounded = lambda rows: sorted(tuple(round(v, 12) if isinstance(v, float) else v for v in r) for r in rows)
    assert rounded(report(spark, tables).collect()) == rounded(EXPECTED[report])
