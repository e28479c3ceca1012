"""Hard negatives: rows of another label that score nearly as high with an anchor as its own.

Components are scaled to whole numbers and packed into bit planes: one byte holds one bit
of eight components. For each group of eight components an anchor has a table with the sums
of all 256 subsets of them, so a row's byte looks up its share of the inner product at once.
Adding the looked-up sums of a plane, and doubling from plane to plane, gives the exact score.

Anchors and rows are dealt into blocks and chunks of bounded size, and each pair of a block
and a chunk is one task, so every anchor meets every row and nothing is held whole.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.session import stored

ROWS = 512
LEAST = np.iinfo(np.int64).min


def pack(values: np.ndarray, bits: int) -> np.ndarray:
    """Whole numbers ``(rows, components)`` as bytes ``(rows, planes, groups)`` in two's complement."""
    planes = (values[:, None, :] >> np.arange(bits)[:, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def unpack(planes: np.ndarray) -> np.ndarray:
    weights = 1 << np.arange(planes.shape[1], dtype=np.int64)
    weights[-1] *= -1
    return np.tensordot(np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64), weights, axes=(1, 0))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``(groups, 256, anchors)``: for each group of eight components, the sum of every subset of them."""
    grouped = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(grouped), 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + grouped[:, bit, None]
    return sums


def score(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products ``(rows, anchors)`` from the anchors' tables and the rows' bit planes."""
    total = np.zeros((len(planes), sums.shape[2]), np.int64)
    last = planes.shape[1] - 1
    for plane in range(last, -1, -1):
        total <<= 1
        for group, table in enumerate(sums):
            total += table[planes[:, plane, group]]
        if plane == last:  # the sign's plane
            np.negative(total, out=total)
    return total


def first_rows(scores: np.ndarray, k: int):
    """For each line of ``scores``, up to ``k`` places of its highest, equal ones in order; ``LEAST`` is never taken."""
    lines = np.arange(len(scores))
    for _ in range(k):
        at = scores.argmax(axis=1)
        taken = scores[lines, at] > LEAST
        if not taken.any():
            return
        yield lines[taken], at[taken]
        scores[lines, at] = LEAST


def bit_planes(column: pd.Series, bits: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), bits, -1)


def best(found: list, columns: list[str], by: list[str], k: int) -> pd.DataFrame:
    rows = pd.concat([pd.DataFrame(dict(zip(columns, part))) for part in found]) if found else pd.DataFrame(columns=columns)
    return rows.sort_values(["score", "id", "key"], ascending=[False, True, True]).groupby(by).head(k)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_size: int = 2048,
    chunk_size: int = 8192,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product of two rows' components, each scaled and rounded down. Higher
    scores come first, equal ones by id. The positives of an anchor are the first other rows of
    its label; the negatives of a positive are the first rows of other labels whose score lies
    within ``percent`` of the positive's.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part.
    Rows alike in all three columns count once. A shorter vector counts as filled up with zeros.
    Scaled components saturate where a score might outgrow 64 bits (beyond 38 million with 64 components).
    """
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("v", finite))
    largest = F.max(F.array_max(F.transform("v", lambda x: F.abs(x.cast("double")))))
    size, widest = rows.agg(F.max(F.size("v")), largest).first()
    groups = max(1, -(-(size or 0) // 8))
    limit = math.isqrt((2**63 - 1) // (max(percent) * groups * 8))
    bits = int(min(np.ceil((widest or 0.0) * scale), limit)).bit_length() + 1

    def describe(batches):
        for batch in batches:
            values = np.zeros((len(batch), groups * 8))
            for row, v in zip(values, batch["v"]):
                row[: len(v)] = v
            whole = np.clip(np.floor(values * scale), -limit, limit).astype(np.int64)
            yield batch.drop(columns="v").assign(planes=[p.tobytes() for p in pack(whole, bits)])

    columns = f"id {rows.schema['id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}"
    packed = rows.mapInPandas(describe, f"{columns}, anchor boolean, planes binary").distinct()
    packed = stored(packed.withColumn("key", F.xxhash64("id", "label", "planes")), "bit-planes")
    total, n_anchors = packed.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    blocks, chunks = max(1, -(-n_anchors // block_size)), max(1, -(-total // chunk_size))
    dealt = lambda n: F.pmod("key", F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = packed.select("id", "label", "planes", "key", dealt(chunks).alias("chunk"), every(blocks).alias("block"))
    # Renaming gives the columns of tables that meet themselves identities of their own.
    cells = lambda df: df.toDF(*df.columns).groupBy("block", "chunk")
    anchors = packed.where("anchor").select("id", "label", "planes", "key", dealt(blocks).alias("block"))

    def nearest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """First rows of each anchor's own label."""
        found = []
        right = right.sort_values(["id", "key"])
        for label, own in left.groupby("label"):
            same = right[right["label"] == label]
            sums, keys = subset_sums(unpack(bit_planes(own["planes"], bits))), own["key"].to_numpy()
            for at in range(0, len(same), ROWS):
                part = same.iloc[at : at + ROWS]
                part_keys, ids = part["key"].to_numpy(), part["id"].to_numpy()
                scores = np.ascontiguousarray(score(sums, bit_planes(part["planes"], bits)).T)
                left_over = scores.copy()
                left_over[keys[:, None] == part_keys] = LEAST
                found += [(keys[a], part_keys[r], ids[r], scores[a, r]) for a, r in first_rows(left_over, n_positives)]
        return best(found, ["anchor", "key", "id", "score"], ["anchor"], n_positives)

    id_type = rows.schema["id"].dataType.simpleString()
    positives = cells(anchors.withColumn("chunk", every(chunks))).cogroup(cells(candidates)).applyInPandas(nearest, f"anchor long, key long, id {id_type}, score long")
    order = [F.desc("score"), F.asc("id"), F.asc("key")]
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(*order))
    positives = stored(positives.withColumn("place", place).where(F.col("place") <= n_positives), "positives")
    listed = positives.groupBy(F.col("anchor").alias("key")).agg(F.sort_array(F.collect_list(F.struct("place", "score")))["score"].alias("positives"))
    lowest, highest = percent

    def hardest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """First rows of other labels for each positive of each anchor."""
        found = []
        if len(left) and len(right):
            right = right.sort_values(["id", "key"])
            sums, keys, labels = subset_sums(unpack(bit_planes(left["planes"], bits))), left["key"].to_numpy(), left["label"].to_numpy()
            for at in range(0, len(right), ROWS):
                part = right.iloc[at : at + ROWS]
                part_keys, ids = part["key"].to_numpy(), part["id"].to_numpy()
                scores = np.ascontiguousarray(score(sums, bit_planes(part["planes"], bits)).T)
                other = labels[:, None] != part["label"].to_numpy()
                for place in range(n_positives):
                    has = np.flatnonzero(left["positives"].map(len).to_numpy() > place)
                    bar = left["positives"].iloc[has].map(lambda p: p[place]).to_numpy(np.int64)[:, None]
                    own = scores[has]
                    fits = other[has] & (100 * own >= lowest * bar) & (100 * own <= highest * bar)
                    for a, r in first_rows(np.where(fits, own, LEAST), n_negatives):
                        found.append((keys[has[a]], np.full(len(a), place + 1), part_keys[r], ids[r], own[a, r]))
        return best(found, ["anchor", "place", "key", "id", "score"], ["anchor", "place"], n_negatives)

    negatives = cells(anchors.join(listed, "key").withColumn("chunk", every(chunks))).cogroup(cells(candidates)).applyInPandas(hardest, f"anchor long, place int, key long, id {id_type}, score long")
    negatives = negatives.withColumn("rank", F.row_number().over(Window.partitionBy("anchor", "place").orderBy(*order))).where(F.col("rank") <= n_negatives)
    named = positives.select("anchor", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = negatives.join(named, ["anchor", "place"]).join(anchors.select(F.col("key").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
