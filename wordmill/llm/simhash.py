"""Near-duplicate texts by SimHash fingerprints, found exactly with vantage-point trees.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits differ in at
most ``max_bits // 2`` bits in one of their 32-bit halves. So each half gets a
vantage-point tree under its own Hamming distance, with the smaller radius.
A tree sends a fingerprint inside a vantage point's ball, outside it, or, when
it lies within the radius beyond the ball's edge, both ways; by the triangle
inequality every pair within the radius then meets in at least one leaf. The
upper levels deal fingerprints out to shards; a shard's task grows its own
lower levels and compares whole fingerprints in the leaves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.common import connected_components
from wordmill.session import stored

LEAF = 512


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text: bit i is set if over half of its shingles' hashes have it.

    Words are runs of non-white-space with A-Z in lower case. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    if shingle_words == 3 and len(words) >= 3:
        hashes = [digest(b"%b %b %b" % three, 42) for three in zip(words, words[1:], words[2:])]
    else:
        hashes = [digest(b" ".join(words[i : i + shingle_words]), 42) for i in range(n)]
    bits = np.zeros(64, np.int64)
    array = np.array(hashes, "<u8").view(np.uint8).reshape(n, 8)
    for at in range(0, n, 1 << 16):
        bits += np.unpackbits(array[at : at + (1 << 16)], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text, shingle_words: int = 3):
    """Column expression: the signed 64-bit SimHash of ``text`` (null counts as empty)."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def half(values: np.ndarray, which: int) -> np.ndarray:
    return (values.view(np.uint64) >> np.uint64(32 * which)).astype(np.uint32)


def split(part: np.ndarray, vantage, edge: int | None, reach: int):
    """Vantage distance at which to cut, and the masks of what goes inside and outside."""
    far = np.bitwise_count(part ^ vantage)
    edge = int(np.median(far)) if edge is None else edge
    return edge, far <= edge + reach, far > edge


def plant(sample: np.ndarray, reach: int, leaf: int) -> tuple:
    """Upper tree over a sample of half fingerprints: nested (vantage, edge, inside, outside); () is a leaf."""
    if len(sample) <= leaf:
        return ()
    vantage = sample[len(sample) // 2]
    edge, inside, outside = split(sample, vantage, None, reach)
    if inside.all() or not outside.any():
        return ()
    return (vantage, edge, plant(sample[inside], reach, leaf), plant(sample[outside], reach, leaf))


def route(tree: tuple, part: np.ndarray, reach: int, rows: np.ndarray | None = None, name: int = 1):
    """Yield (leaf name, row numbers) for the leaves that each half fingerprint belongs to."""
    rows = np.arange(len(part)) if rows is None else rows
    if not tree:
        yield name, rows
        return
    vantage, edge, within, beyond = tree
    _, inside, outside = split(part[rows], vantage, edge, reach)
    yield from route(within, part, reach, rows[inside], 2 * name)
    yield from route(beyond, part, reach, rows[outside], 2 * name + 1)


def flood(values: np.ndarray, max_bits: int):
    """Yield (member, root) for fingerprints connected to an earlier one, one flood fill per root."""
    unseen = values
    while len(unseen) > 1:
        root, unseen = unseen[0], unseen[1:]
        front = [root]
        while front and len(unseen):
            near = np.bitwise_count(unseen ^ front.pop()) <= max_bits
            if near.any():
                found, unseen = unseen[near], unseen[~near]
                front.extend(found)
                yield found, root


def shard_links(values: np.ndarray, which: int, max_bits: int, reach: int):
    """Links that connect a shard's fingerprints, found in the leaves of a local tree."""
    todo = [values]
    while todo:
        values = todo.pop()
        part = half(values, which)
        if len(values) > LEAF:
            _, inside, outside = split(part, part[len(part) // 2], None, reach)
            if not inside.all() and not outside.all():
                todo += [values[inside], values[outside]]
                continue
        yield from flood(values, max_bits)


def link_fingerprints(prints: DataFrame, max_bits: int, shard_size: int = 16384, sample_size: int = 16384) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has one distinct fingerprint per row, in ``fingerprint``. A
    sample of at most ``sample_size`` places the upper trees' cuts; it only
    evens out the shards, and every fingerprint is searched. Links form a
    spanning forest, not all pairs, so a dense group gives as many rows as it
    has members.
    """
    reach = max_bits // 2
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sample_size).toPandas()["fingerprint"].to_numpy("int64")
    leaf = max(32, len(sample) * shard_size // max(1, total))
    trees = [plant(half(sample, which), reach, leaf) for which in (0, 1)]

    def deal(batches):
        for batch in batches:
            values = batch["fingerprint"].to_numpy("int64")
            for which, tree in enumerate(trees):
                for name, rows in route(tree, half(values, which), reach):
                    if len(rows):
                        yield pd.DataFrame({"half": which, "shard": name, "fingerprint": values[rows]})

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy("int64").view(np.uint64)
        found = list(shard_links(values, int(key[0]), max_bits, reach))
        a = np.concatenate([f for f, _ in found]) if found else np.empty(0, np.uint64)
        b = np.repeat(np.array([r for _, r in found], np.uint64), [len(f) for f, _ in found])
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    shards = prints.select("fingerprint").mapInPandas(deal, "half int, shard long, fingerprint long")
    return shards.groupBy("half", "shard").applyInPandas(search, "a long, b long")


def fingerprint_groups(keyed: DataFrame, member, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``(fingerprint, root)`` of every fingerprint in ``keyed``, and ``(root, first)`` with each group's smallest ``member``."""
    prints = stored(keyed.groupBy("fingerprint").agg(F.min(member).alias("first")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    return rooted.select("fingerprint", "root"), rooted.groupBy("root").agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits. Texts that are null,
    empty or white space have fingerprint 0 and link like any other. Repeated
    rows each give a row. Copies share a fingerprint and are searched once.
    """
    keyed = stored(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    rooted, smallest = fingerprint_groups(keyed, F.col("id"), max_bits)
    named = rooted.join(smallest, "root").select("fingerprint", F.col("first").alias("component_id"))
    return keyed.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Null ids come last. Documents that share an id, or have none, are told apart
    by their text, so only members of the same group replace each other.
    """
    digest = F.xxhash64(docs[text_col])
    keyed = docs.select(docs[id_col].alias("id"), digest.alias("digest"), fingerprint_column(docs[text_col], shingle_words).alias("fingerprint"))
    keyed = stored(keyed, "fingerprints")
    _, smallest = fingerprint_groups(keyed, F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest"), max_bits)
    kept = stored(smallest.select(F.col("first.id").alias("_kept"), F.col("first.digest").alias("_digest")), "kept")
    same = lambda rows, name, text: rows[name].eqNullSafe(kept["_kept"]) & (text == kept["_digest"])
    out = docs.join(kept, same(docs, id_col, digest), "left_semi")
    copies = keyed.join(kept, same(keyed, "id", keyed["digest"]), "left_semi").groupBy("id", "digest").count()
    # Only a table that repeats a document under its id needs its rows compared.
    return out if copies.where("count > 1").isEmpty() else out.dropDuplicates([id_col, text_col])
