"""Helpers the operators share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.session import stored


def ascii_lower(text):
    """Lower-case A-Z only, leaving every other letter as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def numbered(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns named ``c0``, ``c1`` and so on, and the new name of each.

    Whatever extra columns a table has, none can then clash with an operator's own.
    """
    names = {c: f"c{i}" for i, c in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def renamed_back(names: dict[str, str], source: str = "") -> list:
    """Columns of a ``numbered`` table under their first names; ``source`` is a prefix such as ``d.``."""
    return [F.col(source + n).alias(c) for c, n in names.items()]


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph with edges ``(a, b)``, as ``(node, root)`` for every node of an edge.

    Each round sends every node to the neighbour (or itself) with the smallest
    hashed id and contracts the graph along these moves. Hashing the ids makes
    the node count shrink by a constant factor per round in expectation, for
    long chains too. Edges and moves stay in tables; a hub's edges are reduced
    map-side before they are shuffled.
    """
    ranked = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
    left = stored(edges.where("a <> b").select("a", "b").distinct(), "links")
    moves = []
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        best = both.groupBy("a").agg(F.min(ranked("b")).alias("best"))
        move = stored(best.select(F.col("a").alias("node"), F.least("best", ranked("a"))["id"].alias("root")), "moves")
        moves.append(move)
        to = lambda end: move.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
        joined = left.join(to("a"), "a").join(to("b"), "b")
        left = stored(joined.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).where("a <> b").distinct(), "links")
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def follow(found: DataFrame, move: DataFrame) -> DataFrame:
        nxt = move.select(F.col("node").alias("root"), F.col("root").alias("next"))
        return found.join(nxt, "root", "left").select("node", F.coalesce("next", "root").alias("root"))

    return reduce(follow, moves[1:], moves[0])
