"""Near-duplicate vectors through a pivot-permutation index.

Each vector is described by its nearest pivots, in order. Similar vectors have
similar neighbours, so a vector's candidates stand in the inverted lists of its
pivots, and all of them are verified by their cosine. Pivots keep a distance from
each other: were there many within one dense group, its members would each have
different nearest ones and not meet. A pair that meets in several lists counts in
the first of them. Long lists are cut into chunks and every pair of chunks gets a
task, so that no list, however popular its pivot, has to fit into one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.common import connected_components
from wordmill.session import stored

BLOCK = 512


def unit(rows) -> np.ndarray:
    matrix = np.array([np.asarray(r, np.float64) for r in rows])
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # keeps very large and small components from over- or underflowing
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def apart(vectors: np.ndarray, max_cosine: float) -> np.ndarray:
    """Those unit vectors, in order, whose cosine with every one taken before is below ``max_cosine``."""
    taken = []
    left = np.arange(len(vectors))
    while len(left):
        taken.append(left[0])
        left = left[1:][vectors[left[1:]] @ vectors[left[0]] < max_cosine]
    return vectors[taken]


def forest(linked: np.ndarray):
    """(member, root) links that connect what the symmetric matrix ``linked`` connects."""
    unseen = linked.any(axis=1)
    for root in range(len(linked)):
        if unseen[root]:
            unseen[root] = False
            front = [root]
            while front:
                near = linked[front.pop()] & unseen
                unseen &= ~near
                found = np.flatnonzero(near).tolist()
                front += found
                yield from ((member, root) for member in found)


def verify_list(rows: pd.DataFrame, pivot: int, chunks: tuple[int, int], min_cosine: float) -> pd.DataFrame:
    """Links of one list's members (of two chunks of it): each member's linked copies, and a spanning forest."""
    vectors = unit(rows["embedding"])
    pivots = np.array(rows["pivots"].tolist())
    holds = np.zeros((len(rows), len(np.unique(pivots))), np.float32)
    names, at = np.unique(pivots, return_inverse=True)
    holds[np.arange(len(rows))[:, None], at.reshape(pivots.shape)] = 1
    earlier = holds[:, names < pivot]
    chunk, copies = rows["chunk"].to_numpy(), rows["copies"].to_numpy("int64")
    linked = np.zeros((len(rows), len(rows)), bool)
    for i in range(0, len(rows), BLOCK):
        own = slice(i, i + BLOCK)
        near = earlier[own] @ earlier.T == 0
        if chunks[0] != chunks[1]:
            near &= chunk[own, None] != chunk
        met = np.flatnonzero(near.any(axis=0))
        linked[own, met] = near[:, met] & (vectors[own] @ vectors[met].T >= min_cosine)
    np.fill_diagonal(linked, False)
    linked |= linked.T
    ids = rows["id"].to_numpy("int64")
    n_links = linked @ copies
    out = [(ids[i], ids[i], n_links[i]) for i in np.flatnonzero(n_links)]
    out += [(ids[a], ids[b], 0) for a, b in forest(linked)]
    return pd.DataFrame(out, columns=["a", "b", "n_links"], dtype="int64")


def near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    n_pivots: int | None = None,
    nearest: int = 8,
    chunk_size: int = 2048,
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``vectors``.

    Rows link if their labels are equal and their cosine, in double precision,
    is at least ``min_cosine``. Null labels, and vectors that are null, zero or
    hold a null or non-finite component, link with nothing. Vectors of different
    lengths don't link. Equal vectors are indexed once, with their number of
    copies. Pivots come from a sample of the vectors, one in 200 but at least 64
    and at most 4096, without those closer to another pivot than twice the
    distance of a link; every vector is indexed.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    valid = F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding"))
    distinct = rows.where(valid).groupBy("label", "embedding").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    # Equal ids of different vectors stay apart in the index through their own number.
    distinct = stored(distinct.withColumn("id", F.xxhash64("label", "embedding")), "vectors")
    total = distinct.count()
    wanted = n_pivots or min(4096, max(64, total // 200))
    drawn = distinct.select("id", "embedding").orderBy("id").limit(wanted).collect()
    pivots: dict[int, np.ndarray] = {}
    for size in {len(r.embedding) for r in drawn}:
        pivots[size] = apart(unit([r.embedding for r in drawn if len(r.embedding) == size]), 1 - 4 * (1 - min_cosine))

    def describe(batches):
        for batch in batches:
            for size, same in batch.groupby(batch["embedding"].map(len)):
                # Lengths without a pivot share one list.
                near = np.zeros((len(same), 1), int)
                if size in pivots:
                    near = np.argsort(-(unit(same["embedding"]) @ pivots[size].T), axis=1, kind="stable")[:, :nearest]
                yield same.assign(size=size, pivots=list(near))

    described = distinct.select("id", "label", "copies", "embedding").mapInPandas(
        describe, "id long, label " + distinct.schema["label"].dataType.simpleString() + ", copies long, embedding " + distinct.schema["embedding"].dataType.simpleString() + ", size int, pivots array<int>"
    )
    described = stored(described, "pivot-permutations")
    place = ["label", "size", "pivot"]
    lists = described.withColumn("pivot", F.explode("pivots"))
    lengths = lists.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / chunk_size).cast("int").alias("chunks"))
    dealt = lists.join(lengths, place).withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(1)), F.col("chunks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    dealt = dealt.withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other"))

    def verify(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return verify_list(group, int(key[2]), (key[3], key[4]), min_cosine)

    columns = [*place, "low", "high", "chunk", "id", "copies", "embedding", "pivots"]
    links = stored(dealt.select(*columns).groupBy(*place, "low", "high").applyInPandas(verify, "a long, b long, n_links long"), "vector-links")
    roots = connected_components(links.select("a", "b"))
    counts = links.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("n_links").alias("n_links"))
    named = distinct.join(counts, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "root").select(
        "label", "embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    found = rows.join(named, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
