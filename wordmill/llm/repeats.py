"""Removing passages that occur more than once, found by sorting suffixes.

A suffix array over every byte of a large corpus is many times its size, so
suffixes start only at anchors: positions whose next 100 bytes hash lowest among
the 101 positions around them. Equal strings choose equal anchors, and every
200-byte string holds at least one with all of its 100 bytes.

Suffixes are compared token by token. Sampled splitters range-partition them by
their leading tokens, each bucket is sorted by multikey quicksort and compares
neighbours, and the ends of neighbouring buckets are compared afterwards. An
anchor whose whole surroundings recur is settled at once. Where they recur in
part, at the edges of a repeat, the 200-byte strings around the anchor are sorted
in the same way, which gives the exact bytes to remove.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.common import numbered, renamed_back
from wordmill.session import stored

#: Bytes that must recur for removal, and of a token: half of it.
LENGTH = 200
TOKEN = LENGTH // 2
BASE = 0x9E3779B97F4A7C15
NONE = np.uint64(2**64 - 1)


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    table = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        table.append(np.multiply.accumulate(row))
    return table[0], table[1]


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class Hashed:
    """Hashes of any stretches of a text, from one pass over its bytes."""

    def __init__(self, data: bytes):
        self.size = len(data)
        up, self.down = powers(1 << max(12, self.size.bit_length()))
        values = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: self.size], dtype=np.uint64)])
        self.tokens = self.of(np.arange(self.size - TOKEN + 1), np.arange(TOKEN, self.size + 1))
        self.lowest = slide(self.tokens, np.minimum)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def anchors(self) -> np.ndarray:
        """Positions with the lowest token hash of some 200-byte string."""
        edge = np.zeros(TOKEN, np.uint64)
        return np.flatnonzero(self.tokens == slide(np.concatenate([edge, self.lowest, edge]), np.maximum))

    def around(self, at: np.ndarray) -> np.ndarray:
        """Hash of all bytes that 200-byte strings holding the anchor's token can reach."""
        start, end = np.maximum(at - TOKEN, 0), np.minimum(at + LENGTH, self.size)
        return mixed(self.of(start, end) ^ ((at - start) * 1009 + end - at).astype(np.uint64))


def slide(values: np.ndarray, best) -> np.ndarray:
    """Lowest or highest of each TOKEN + 1 neighbouring values."""
    width = TOKEN + 1
    n = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, values[-1])]).reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:n], ahead[width - 1 : width - 1 + n])


def multikey_order(tokens: list[np.ndarray]) -> np.ndarray:
    """Sorted order by the first token, then, only within its ties, by the next ones."""
    order = np.argsort(tokens[0], kind="quicksort")
    if len(tokens) == 1 or len(order) < 2:
        return order
    same = tokens[0][order][1:] == tokens[0][order][:-1]
    tied = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))
    if len(tied):
        group = np.cumsum(np.insert(~same, 0, True))[tied]
        own = order[tied]
        order[tied] = own[np.lexsort((tokens[1][own], group))]
    return order


def compare(a1, a2, b1, b2):
    """Whether two suffixes agree in both tokens, and whether in the first only."""
    first = a1 == b1
    return first & (a2 == b2), first & (a2 != b2)


def repeated(suffixes: DataFrame, purpose: str, parts: bool = True) -> DataFrame:
    """Rows ``(key, pos, whole, part)`` of ``suffixes`` (key, pos, t1, t2) that agree with another row.

    ``whole``: in both tokens with a neighbour in sorted order; ``part``: in the
    first alone with a neighbour, reported if ``parts`` is set. Ties are split over buckets by key and
    position, so a passage that fills a third of the corpus still spreads.
    """
    spark = suffixes.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def sort(batches):
        held = [b for b in batches if len(b)]
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        t1, t2 = rows["t1"].to_numpy(), rows["t2"].to_numpy()
        order = multikey_order([t1, t2])
        t1, t2 = t1[order], t2[order]
        both, one = compare(t1[1:], t2[1:], t1[:-1], t2[:-1])
        whole = np.append(both, False) | np.insert(both, 0, False)
        part = (np.append(one, False) | np.insert(one, 0, False)) & parts
        edge = np.zeros(len(rows), np.int8)
        edge[0] += 1
        edge[-1] += 2
        kept = np.flatnonzero(whole | part | (edge > 0))
        out, end = rows.iloc[order[kept]], edge[kept] > 0
        # Only a bucket's ends are compared again; the others' tokens would double the table.
        out = out.assign(t1=np.where(end, out["t1"], 0), t2=np.where(end, out["t2"], 0))
        yield out.assign(whole=whole[kept], part=part[kept], edge=edge[kept], bucket=TaskContext.get().partitionId())

    dealt = suffixes.repartitionByRange(buckets, "t1", "t2", "key", "pos")
    found = stored(dealt.mapInPandas(sort, "key long, pos int, t1 long, t2 long, whole boolean, part boolean, edge byte, bucket int"), purpose)
    # Two rows for each bucket: the last of one meets the first of the next.
    ends = found.where("edge > 0").orderBy("bucket", "edge").collect()
    firsts, lasts = [r for r in ends if r.edge & 1], [r for r in ends if r.edge & 2]
    met = []
    for a, b in zip(lasts, firsts[1:], strict=False):
        both, one = compare(a.t1, a.t2, b.t1, b.t2)
        met += [(r.key, r.pos, bool(both), bool(one)) for r in (a, b) if both or one and parts]
    names = ["key", "pos", "whole", "part"]
    return found.where("whole or part").select(*names).union(spark.createDataFrame(met, "key long, pos int, whole boolean, part boolean"))


def rows_of(key, pos: np.ndarray, t1: np.ndarray, t2: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"key": np.full(len(pos), key), "pos": pos.astype(np.int32), "t1": t1.view(np.int64), "t2": t2.view(np.int64)})


def anchor_suffixes(batches):
    for batch in batches:
        out = []
        for key, text in zip(batch["key"], batch["text"], strict=True):
            data = (text or "").encode()
            if len(data) >= LENGTH:
                hashed = Hashed(data)
                at = hashed.anchors()
                out.append(rows_of(key, at, hashed.tokens[at], hashed.around(at)))
        if out:
            yield pd.concat(out, ignore_index=True)


def edge_suffixes(batches):
    """The 200-byte strings whose lowest token is at one of the row's anchors."""
    for batch in batches:
        out = []
        for key, text, at in zip(batch["key"], batch["text"], batch["at"], strict=True):
            hashed = Hashed(text.encode())
            marked = np.full(len(hashed.tokens), NONE)
            marked[at] = hashed.tokens[at]
            start = np.flatnonzero(slide(marked, np.minimum) == hashed.lowest)
            out.append(rows_of(key, start, hashed.tokens[start], hashed.tokens[start + TOKEN]))
        if out:
            yield pd.concat(out, ignore_index=True)


def cut(data: bytes, found: np.ndarray) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs and what is left; ``found`` has twice a position, plus 1 for a 200-byte string."""
    at, string = found >> 1, found & 1
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, np.maximum(np.where(string, at, at - TOKEN), 0), 1)
    np.add.at(change, np.minimum(at + LENGTH, len(data)), -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining UTF-8 bytes).

    Removed is every byte covered by a 200-byte string that also starts anywhere
    else in ``docs``, the same document included. Strings are judged on the
    input, so all copies go. Null texts count as empty; repeated rows are copies
    of each other. Columns the result adds replace columns of the same name.
    Rows are told apart by a 64-bit hash of id and text, strings by 128 bits.
    """
    docs, names = numbered(docs.drop(*[c for c in ("n_bytes", "n_removed", "n_spans", "kept") if c in docs.columns]))
    id_col, text_col = names[id_col], names[text_col]
    key = F.xxhash64(id_col, text_col)
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    anchors = repeated(texts.mapInPandas(anchor_suffixes, "key long, pos int, t1 long, t2 long"), "anchors")
    edges = anchors.where("part").groupBy("key").agg(F.collect_set("pos").alias("at"))
    # Rows equal in id and text yield their strings once each, as they should.
    strings = repeated(texts.join(edges, "key").mapInPandas(edge_suffixes, "key long, pos int, t1 long, t2 long"), "edges", parts=False)
    found = anchors.where("whole").select("key", (F.col("pos").cast("long") * 2).alias("f"))
    found = found.union(strings.where("whole").select("key", F.col("pos").cast("long") * 2 + 1))
    found = found.groupBy("key").agg(F.collect_set("f").alias("_found")).withColumnRenamed("key", "_key")

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def removed(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for t, f in zip(text, found, strict=True):
            data = (t or "").encode()
            out.append((0, 0, data) if f is None else cut(data, np.asarray(f)))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    out = docs.join(found, key == F.col("_key"), "left").withColumn("_r", removed(F.col(text_col), F.col("_found")))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")
    return out.select(*renamed_back(names), size, "_r.n_removed", "_r.n_spans", "_r.kept")
