"""Inputs and outputs at their edges: odd words, odd folders, old files, foreign output folders, many rows."""

import os
import time

import pytest
from pyspark.sql import functions as F

from wordmill.operators.ranking import running_totals
from wordmill.plans import jobs
from wordmill.sources import fs
from wordmill.sources.text_files import read_text_lines


def test_running_totals_of_many_rows(spark):
    """Enough rows that range bounds are sampled, and a column the offsets don't need."""
    df = spark.range(50_000).select(F.xxhash64("id").alias("k"), "id", (F.col("id") % 7).alias("v"), F.lit("x").alias("extra"))
    got = running_totals(df, ["k", "id"], "v", "total", position="pos", num_partitions=7)
    total = 0
    for pos, r in enumerate(sorted(got.collect(), key=lambda r: (r.k, r.id)), start=1):
        total += r.v
        assert (r.pos, r.total) == (pos, total)


@pytest.fixture
def nested(tmp_path):
    for where, text in [("in", "own"), ("in/d=1", "partition"), ("in/archive", "deep")]:
        (tmp_path / where).mkdir()
        (tmp_path / where / "f.txt").write_text(text + "\n")
    return tmp_path


def test_failed_move_keeps_the_counts(spark, nested, monkeypatch):
    monkeypatch.setattr(fs, "rename", lambda *a: False)
    with pytest.raises(OSError):
        jobs.length_histogram_per_folder(spark, [f"{nested}/in"], f"{nested}/out")
    (staging,) = os.listdir(nested / "out")
    assert os.path.exists(nested / "out" / staging / "folder_no=0")
