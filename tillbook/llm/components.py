"""Connected components of a link table that may not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.staging import staged


def connected_components(links: DataFrame, name: str = "links") -> DataFrame:
    """The smallest node reachable from each linked node, as (node, component).

    ``links`` has the node columns ``a`` and ``b``. In each round every node
    first hands its smallest neighbour to its larger neighbours, then to its
    smaller ones, so that all links end up pointing at the smallest node of
    their component. The number of rounds grows with the logarithm of the
    longest path; each is a minimum per node and a join.
    """
    edges = staged(_ordered(links), name)
    state = _fingerprint(edges)
    while state[0]:
        edges = staged(_to_smaller(_to_larger(edges)), name)
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a != b").distinct())


def _to_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return _ordered(both.where("b > a").join(least, "a")
                    .select(F.col("b").alias("a"), F.least("m", "a").alias("b")))


def _to_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _ordered(moved.unionByName(least.select("a", F.col("m").alias("b"))))


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
