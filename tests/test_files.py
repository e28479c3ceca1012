"""Text-file input, count-file output and the path-to-path jobs on small hand-made folders."""

import gzip
import os
import threading

import pytest
from wordmill.plans import jobs
from wordmill.sources.text_files import read_text_lines


@pytest.fixture()
def folder(tmp_path):
    """An input folder with a BOM, mixed line ends, gzip, hidden files and a subfolder."""
    d = tmp_path / "seg"
    (d / "sub").mkdir(parents=True)
    (d / "a.txt").write_bytes(b"\xef\xbb\xbfone\r\ntwo\rthree\n\nfour")
    (d / "b.txt.gz").write_bytes(gzip.compress(b"five\n"))
    (d / "_skip").write_bytes(b"hidden\n")
    (d / ".skip").write_bytes(b"hidden\n")
    (d / "_part=1.txt").write_bytes(b"hidden\n")
    (d / "sub" / "c.txt").write_bytes(b"six\n")
    return str(d)


def test_read_folder(spark, folder):
    got = sorted(r.text for r in read_text_lines(spark, folder).collect())
    assert got == sorted(["one", "two", "three", "", "four", "five"])


def test_undecodable_bytes(spark, tmp_path):
    (tmp_path / "bad.txt").write_bytes(b"ab\xffcd ok\n")
    from wordmill.operators import words

    labelled = words.classify_length(words.tokenize_words(read_text_lines(spark, str(tmp_path))))
    got = sorted((r.word, r.word_length) for r in labelled.collect())
    assert got == [("ab\ufffdcd", 5), ("ok", 2)]


def _files(path):
    return sorted(f for f in os.listdir(path) if f.startswith("part-"))


def test_report_command_line(spark, data_dir, tmp_path):
    from wordmill.plans import report

    out = str(tmp_path / "report")
    tables = os.path.join(data_dir, "sf0.001")
    assert report.main(["count_by_length", tables, out]) == 0
    got = {tuple(r) for r in spark.read.parquet(out).collect()}
    assert {b for b, _ in got} <= {"short", "medium", "long", "extra-long"}
    assert report.main(["count_by_length", tables, out]) == 1


def test_report_formats(spark, data_dir, tmp_path):
    from wordmill.plans import report

    tables = os.path.join(data_dir, "sf0.001")
    csv_out, json_out = str(tmp_path / "csv"), str(tmp_path / "json")
    assert report.main(["vocabulary_summary", tables, csv_out, "--format", "csv"]) == 0
    assert report.main(["vocabulary_summary", tables, json_out, "--format", "json"]) == 0
    (csv_row,) = spark.read.option("header", "true").csv(csv_out).collect()
    (json_row,) = spark.read.json(json_out).collect()
    assert int(csv_row.words) == json_row.words > 0
    assert int(csv_row.distinct_words) == json_row.distinct_words > 0
