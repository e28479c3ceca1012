import datetime as dt

import pytest

from wordmill.plans import hourly
from wordmill.sources import fs

LINES = "line_id long, fetched_at timestamp, text string"


def at(hour, minute=0):
    return dt.datetime(2026, 3, 1, hour, minute)


def read(spark, store):
    return sorted((r.window_start.hour, r.word, r.cnt, r.late_cnt) for r in hourly.read_hourly_counts(spark, store).collect())


def test_late_lines_are_added_once(spark, tmp_path):
    store = str(tmp_path / "store")
    lines = lambda *rows: spark.createDataFrame(rows, LINES)
    on_time = lines((1, at(1, 5), "A b, a"), (1, at(1, 5), "A b, a"), (2, at(1, 59), "b"), (3, None, "b"))
    hourly.create_hourly_counts(spark, store, hourly.hourly_word_counts(on_time))
    assert read(spark, store) == [(1, "a", 2, 0), (1, "b", 2, 0)]
    assert hourly.merge_late_lines(spark, store, lines((4, at(1), "b c"), (4, at(1), "b c"), (5, at(7), "d")))
    want = [(1, "a", 2, 0), (1, "b", 3, 1), (1, "c", 1, 1), (7, "d", 1, 1)]
    assert read(spark, store) == want
    assert not hourly.merge_late_lines(spark, store, lines((5, at(7), "d"), (6, None, "x")))
    # A merge that stopped before its commit leaves no trace and can be repeated.
    fs.mkdirs(spark, f"{store}/v=3/lines")
    assert read(spark, store) == want
    assert hourly.merge_late_lines(spark, store, lines((4, at(1), "b c"), (7, at(7), "d")))
    assert read(spark, store) == want[:3] + [(7, "d", 2, 2)]
    with pytest.raises(FileExistsError):
        hourly.create_hourly_counts(spark, store, hourly.hourly_word_counts(on_time))
