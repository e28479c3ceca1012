"""The merge-updated store of word totals and the shard merges, on hand-made run logs."""

import datetime as dt
import os
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wordmill.operators import shards as shard_ops
from wordmill.plans.totals import merge_runs, read_totals

T = dt.datetime(2026, 3, 1)


def _runs(spark, rows):
    return spark.createDataFrame(
        [(rid, job, path, status, T + dt.timedelta(hours=h)) for rid, job, path, status, h in rows],
        "run_id long, job string, output_path string, status string, submitted_at timestamp",
    )


def _shards(spark, rows):
    return spark.createDataFrame(rows, "run_id long, shard int, word string, cnt long")


# Made-up shard outputs. Run 1 has a task delivered twice (the repeated row);
# run 4 holds counts that overflow 32 bits when summed.
SHARDS = [
    (1, 0, "the", 3), (1, 0, "the", 3), (1, 1, "the", 2), (1, 1, "cat", 1),
    (2, 0, "the", 10), (2, 0, "dog", 4),
    (3, 0, "the", 100),
    (4, 0, "big", 2147483647), (4, 1, "big", 2147483647),
    (5, 0, "tie", 1),
    (6, 0, "tie", 7),
]


def test_run_word_totals_count_redeliveries_once(spark):
    got = {(r.run_id, r.word): r.cnt for r in shard_ops.run_word_totals(_shards(spark, SHARDS)).collect()}
    assert got[(1, "the")] == 5 and got[(1, "cat")] == 1
    assert got[(4, "big")] == 2 * 2147483647
    merged = {r.word: r.cnt for r in shard_ops.merge_shard_counts(_shards(spark, SHARDS)).collect()}
    assert merged == {"the": 115, "cat": 1, "dog": 4, "big": 4294967294, "tie": 8}


def test_store_follows_latest_successful_run_per_output(spark, tmp_path):
    store = str(tmp_path / "store")
    shard_rows = _shards(spark, SHARDS)
    # Run 1 then a later successful rerun (2) of the same output replace each
    # other; a failed rerun (3) does not; run 4 is a different output; runs
    # 5 and 6 share a submission time, so the higher run_id wins.
    first = _runs(spark, [(1, "word_frequency", "out/a", "SUCCEEDED", 0), (4, "word_frequency", "out/b", "SUCCEEDED", 1)])
    assert merge_runs(spark, store, first, shard_rows)
    assert {r.word: r.cnt for r in read_totals(spark, store).collect()} == {
        "the": 5, "cat": 1, "big": 4294967294
    }
    second = _runs(
        spark,
        [
            (2, "word_frequency", "out/a", "SUCCEEDED", 2),
            (3, "word_frequency", "out/a", "FAILED", 3),
            (5, "word_frequency", "out/c", "SUCCEEDED", 4),
            (6, "word_frequency", "out/c", "SUCCEEDED", 4),
            (7, "length_histogram", "out/d", "SUCCEEDED", 5),
        ],
    )
    assert merge_runs(spark, store, second, shard_rows)
    want = {"the": 10, "dog": 4, "big": 4294967294, "tie": 7}
    assert {r.word: r.cnt for r in read_totals(spark, store).collect()} == want
    # Offering the same runs again writes nothing new and changes nothing.
    assert not merge_runs(spark, store, second, shard_rows)
    assert not merge_runs(spark, store, first, shard_rows)
    assert {r.word: r.cnt for r in read_totals(spark, store).collect()} == want
    # The failed run's shards are set aside as they are.
    aside = spark.read.parquet(os.path.join(store, "set_aside"))
    assert {(r.run_id, r.word, r.cnt) for r in aside.collect()} == {(3, "the", 100)}


shard_rows = st.lists(
    st.tuples(
        st.integers(1, 3), st.integers(0, 3), st.sampled_from(["a", "b", "the", "é", "\U0001F600"]),
        st.integers(1, 2**40),
    ),
    max_size=25,
    unique_by=lambda r: r[:3],
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=shard_rows, repeats=st.lists(st.integers(0, 24), max_size=6))
def test_shard_merges_match_brute_force(spark, rows, repeats):
    delivered = rows + [rows[i] for i in repeats if i < len(rows)]  # some outputs delivered again
    df = spark.createDataFrame(delivered, "run_id long, shard int, word string, cnt long")
    per_run, total = Counter(), Counter()
    for run_id, _, word, cnt in rows:
        per_run[(run_id, word)] += cnt
        total[word] += cnt
    got_runs = {(r.run_id, r.word): r.cnt for r in shard_ops.run_word_totals(df).collect()}
    got_total = {r.word: r.cnt for r in shard_ops.merge_shard_counts(df).collect()}
    assert got_runs == dict(per_run)
    assert got_total == dict(total)
