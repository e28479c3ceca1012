import base64
import hashlib
import os

import zstandard

from wordmill.llm import warc


def test_round_trip(spark, tmp_path):
    pages = [(i, f"https://host.example/{i}?a=%20 b\r\nX: 1", f"<p>{i % 7} é\n</p>\r\n\r\n", "x") for i in range(40)]
    pages += [(100, None, None, "x"), (101, "u", "", None), (102, "u", "long " * 100_000, None), (103, "%41é", "once", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, sha1 string").repartition(3)
    path = str(tmp_path / "archives")
    warc.write_archives(table, path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    newest = {}
    for i, _, html, _ in pages:
        newest[html or ""] = max(i, newest.get(html or "", 0))
    for i, url, html, _ in pages:
        payload, first = (html or "").encode(), newest[html or ""]
        r = got[i]
        assert (r.url, r.payload_bytes) == (url, len(payload))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert bytes(r.payload) == (payload if first == i else b"")
    # Any reader that skips skippable frames and knows the dictionary can read the files.
    for name in os.listdir(path):
        if name.startswith("part-"):
            data = (tmp_path / "archives" / name).read_bytes()
            assert data[:4] == (0x184D2A5D).to_bytes(4, "little")
            size = int.from_bytes(data[4:8], "little")
            reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
            text = reader.stream_reader(data, read_across_frames=True).read()
            assert text == b"".join(warc.frames(data))


def test_small_payloads_stay_whole_and_empty_table(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    warc.write_archives(table, str(tmp_path / "a"), min_revisit_bytes=3)
    kinds = {r.page_id: r.record_type for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert kinds == {1: "response", 2: "response", 3: "revisit", 4: "response"}
    warc.write_archives(table.limit(0), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0
