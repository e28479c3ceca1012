"""Writing and reading web archives (.warc.zst) with a shared compression dictionary.

Every archive starts with a skippable frame that holds the dictionary, then has
one compressed frame per record, so any record can be read on its own. Spark's
text writer ends each row with a separator; every record's row therefore ends in
the header of a one-byte skippable frame, whose byte the separator is. This way
archives are written by Spark's own commit protocol to any store it can reach,
and a repeated task leaves no half-written file.
"""

from __future__ import annotations

import base64
import struct

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
SKIP_MAGIC = 0x184D2A50
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def record_id(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP header only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if refers_to is None else head
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", date)]
    if url is not None:
        # Header values end at a line break; like percent signs, control characters are escaped.
        fields.append(("WARC-Target-URI", "".join(c if c > "\x20" and c != "%" and c != "\x7f" else f"%{ord(c):02X}" for c in url)))
    fields.append(("WARC-Payload-Digest", f"sha1:{digest}"))
    if refers_to is not None:
        fields += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """The fields of ``RECORDS`` from one record."""
    from urllib.parse import unquote

    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])[b"Content-Length"])
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>")[10:-1] else None
    url = fields.get("WARC-Target-URI")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return number("WARC-Record-ID"), None if url is None else unquote(url), size, digest, fields["WARC-Type"], number("WARC-Refers-To"), payload


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes; too few samples to train on serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return (b"".join(samples) or record(0, "", b"", "", None))[:size]


def frames(content: bytes):
    """Decompressed records of an archive, one at a time."""
    view, at, reader = memoryview(content), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == SKIP_MAGIC:
            if magic == DICTIONARY_MAGIC:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8 : at + 8 + size])))
            at += 8 + size
            continue
        one, parts = reader.decompressobj(), []
        while not one.eof:
            fed = view[at : at + 65536]
            if not fed:
                raise ValueError("the archive ends inside a record")
            parts.append(one.decompress(fed))
            at += len(fed) - len(one.unused_data)
        yield b"".join(parts)


def write_archives(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, sample_pages: int = 1000, dictionary_bytes: int = 65536, level: int = 3
) -> None:
    """Write ``pages`` (page_id, url, html) as archives into the new folder ``path``, one per partition.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest ``page_id`` keeps the payload and the others refer to
    it. A null html is an empty payload; extra columns are left out. The
    dictionary is built from about ``sample_pages`` records of up to 64 KB, at
    most twice as many even if pages repeat.
    An empty table gives archives without records.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    known = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(known.where("n > 1").select("sha1", "first"), "sha1", "left")
    rows = rows.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))

    share = min(1.0, sample_pages / max(1, pages.count()))
    place = F.pmod(F.xxhash64("page_id", "url", "html"), F.lit(1 << 30))
    drawn = pages.where(F.octet_length("html") <= 65536).where(place < int(share * (1 << 30))).orderBy(place).limit(2 * sample_pages)
    samples = [record(r.page_id, r.url, r.html.encode(), "A" * 32, None) for r in drawn.select("page_id", "url", "html").collect()]
    words = train_dictionary(samples, dictionary_bytes)
    gap = struct.pack("<II", SKIP_MAGIC, 1)

    def pack(batches):
        writer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(words))
        yield pd.DataFrame({"value": [struct.pack("<II", DICTIONARY_MAGIC, len(words)) + words + gap]})
        for b in batches:
            out = []
            for page_id, url, text, sha1, to in zip(b["page_id"], b["url"], b["html"], b["sha1"], b["refers_to"], strict=True):
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                whole = record(None if pd.isna(page_id) else int(page_id), url, text.encode(), digest, None if pd.isna(to) else int(to))
                out.append(writer.compress(whole) + gap)
            yield pd.DataFrame({"value": out})

    # Ids travel as text: pandas would turn a nullable long into a float.
    ids = rows.select(F.col("page_id").cast("string"), "url", "html", "sha1", F.col("refers_to").cast("string"))
    packed = ids.mapInPandas(pack, "value binary")
    packed.select(F.col("value").cast("string")).write.option("lineSep", "\n").option("maxRecordsPerFile", 0).option("compression", "none").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``, with the columns of ``RECORDS``; a revisit's payload is empty."""

    def unpack(batches):
        for batch in batches:
            for content in batch["content"]:
                found = []
                for data in frames(content):
                    found.append(parse(data))
                    if len(found) == 1000:
                        yield table(found)
                        found = []
                yield table(found)

    def table(found):
        names = [c.strip().split(" ")[0] for c in RECORDS.split(",")]
        return pd.DataFrame(found, columns=names, dtype=object)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInPandas(unpack, RECORDS)
