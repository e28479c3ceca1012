"""Ordered operators whose work is cut into ranges: checked against a plain sequential pass."""

import random

import pytest

from wordmill.operators.files import header_flags
from wordmill.operators.ranking import running_totals


def _sequential_flags(lines):
    """Header membership by a straight walk through each file in byte order."""
    flags = {}
    for fid in {f for f, _, _ in lines}:
        in_header = False
        for _, off, text in sorted(x for x in lines if x[0] == fid):
            if text == "WARC/1.0":
                in_header = True
            flags[(fid, off)] = in_header
            if in_header and text == "":
                in_header = False
    return flags


@pytest.mark.parametrize("range_bytes", [7, 40, 10**9])
def test_header_flags_across_ranges(spark, range_bytes):
    # Made-up WET-like files: records of header lines, an empty line, body
    # lines with empty lines inside, and a stray start line in a body.
    rnd = random.Random(range_bytes)
    rows, line_id = [], 0
    for fid in (1, 2, 3):
        off = 0
        for _ in range(rnd.randint(1, 6)):
            block = ["WARC/1.0", "WARC-Type: conversion", "Content-Length: 9", ""]
            block += rnd.choice([["body one", "", "body two"], ["x"], ["", ""], ["text WARC/1.0 inside"]])
            block += ["", ""]
            for text in block:
                rows.append((line_id, fid, off, text))
                line_id += 1
                off += len(text.encode()) + 1
    df = spark.createDataFrame(rows, "line_id long, file_id long, byte_offset long, text string")
    got = {(r.file_id, r.byte_offset): r.in_header for r in header_flags(df, range_bytes=range_bytes).collect()}
    assert got == _sequential_flags([(f, o, t) for _, f, o, t in rows])


@pytest.mark.parametrize("slices", [1, 3, 7])
def test_running_totals_match_a_sequential_sum(spark, slices):
    rnd = random.Random(slices)
    rows = [(i, rnd.randint(0, 5), rnd.randint(0, 9)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, t long, v long")
    got = {r.id: (r.pos, r.total) for r in running_totals(df, ["t", "id"], "v", "total", position="pos", num_partitions=slices).collect()}
    total = 0
    for pos, (i, _, v) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), start=1):
        total += v
        assert got[i] == (pos, total)
