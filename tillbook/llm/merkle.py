"""A Merkle manifest of a table: one digest vouches for every row.

Rows are the leaves of one tree per group, the groups' roots those of a tree
above them. On each level every node finds its siblings by equijoins of the
level with itself, on their computed places; the node in slot zero of each run
then emits the run's parent. Going back down, every leaf gathers its siblings on
the way to the root: enough to check that row alone.

Digests are held as 32 bytes and hashed in lower-case hexadecimal.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.ranking import with_places
from tillbook.llm.staging import staged

FANOUT = 3


def as_hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def joined_digest(*parts: Column) -> Column:
    """The digest of several digests written one after another."""
    return F.unhex(F.sha2(as_hex(F.concat(*parts)), 256))


def row_digest(columns: list[str]) -> Column:
    """A row's digest: each value with its length in bytes before it, or ``-`` if missing."""
    values = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(
        F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256))


def with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Every node with its run's digests to the ``left`` and ``right`` of it."""
    place, slot = F.col("place"), F.col("place") % fanout
    out, sides = nodes, {"left": [], "right": []}
    for k in range(1, fanout):
        at = place.bitwiseXOR(1) if fanout == 2 else place - slot + (slot + k) % fanout
        other = nodes.select("tree", place.alias(f"at_{k}"), F.col("digest").alias(f"digest_{k}"))
        out = out.withColumn(f"at_{k}", at).join(other, ["tree", f"at_{k}"], "left")
        for side, there in (("left", F.col(f"at_{k}") < place), ("right", F.col(f"at_{k}") > place)):
            sides[side].append(F.coalesce(F.when(there, F.col(f"digest_{k}")), F.lit(b"")))
    return out.select(*nodes.columns, *(F.concat(*parts).alias(s) for s, parts in sides.items()))


def build_levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels of all trees, leaves first; a tree ends at the level where it has one node."""
    largest = leaves.agg(F.max("n")).first()[0] or 1
    levels = [staged(with_siblings(leaves, fanout), "tree-level")]
    while largest > 1:
        parents = levels[-1].where((F.col("n") > 1) & (F.col("place") % fanout == 0)).select(
            "tree", F.expr(f"place div {fanout}").alias("place"),
            F.expr(f"(n + {fanout - 1}) div {fanout}").alias("n"),
            joined_digest(F.col("digest"), F.col("right")).alias("digest"))
        levels.append(staged(with_siblings(parents, fanout), "tree-level"))
        largest = math.ceil(largest / fanout)
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    out = levels[0].where("n = 1").select("tree", "digest")
    for level in levels[1:]:
        out = out.unionByName(level.where("n = 1").select("tree", "digest"))
    return out


def with_paths(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """The leaves with ``path``: the siblings on every level up to the root.

    ``above`` holds what each tree's root hands down: its own ``path`` and any
    other columns. Each level takes its parents' rows, a third of its own number.
    They are written before the level below reads them, so that no plan grows
    with the height of the trees.
    """
    handed = [c for c in above.columns if c != "tree"]
    above, parents = staged(above, "tree-tops"), None
    for height, level in reversed(list(enumerate(levels))):
        rows = level.where("n = 1").join(above, "tree")
        if parents is not None:
            step = F.array(F.struct("left", "right"))
            inner = (level.where("n > 1").withColumn("parent", F.expr(f"place div {fanout}"))
                     .join(parents, ["tree", "parent"]).drop("parent")
                     .withColumn("path", F.concat(step, "path")))
            rows = rows.unionByName(inner)
        if height > 0:
            parents = staged(rows.select("tree", F.col("place").alias("parent"), *handed), "tree-paths")
    return rows


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and path lead to."""
    return F.aggregate(path, digest, lambda d, step: joined_digest(step["left"], d, step["right"]))


def path_digest(path: Column) -> Column:
    """The digest of all siblings on a path, in hexadecimal."""
    return F.sha2(F.array_join(F.transform(
        path, lambda step: as_hex(F.concat(step["left"], step["right"]))), ""), 256)


def merkle_manifest(docs: DataFrame, columns: list[str], group_col: str, id_col: str,
                    received: list[str] | None = None, fanout: int = FANOUT) -> DataFrame:
    """One row per row of ``docs``: its id, digests, path, and the root its received copy gives.

    A group's rows are ordered by id (a missing id first, equal ids by digest);
    every ``fanout`` nodes in a row, or what is left, become one until one node
    remains. The groups' roots, ordered by group (a missing one first), are
    joined likewise. ``columns`` enter a row's digest. ``received`` names the
    columns, in the same order, that hold the copy to be checked (default: the
    same ones). The result has ``leaf``, ``subroot`` (of the group), ``root``,
    ``path`` and ``folded_root``, all but ``path`` in hexadecimal.

    Every row has its own leaf, repeated rows too. An empty table gives no rows.
    """
    # A text that sorts like the group and is never missing.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    # Staged, since dealing rows out by ranges reads them twice.
    rows = staged(docs.select(tree.alias("tree"), F.col(id_col).alias("id"), row_digest(columns).alias("digest"),
                              row_digest(received or columns).alias("received")), "row-digests")
    leaves = with_places(rows, ["tree"], [F.asc("id"), F.asc("digest")], "leaves")
    levels = build_levels(leaves, fanout)
    groups = with_places(roots(levels).withColumnRenamed("tree", "group"), [], [F.asc("group")], "groups")
    upper = build_levels(groups.withColumn("tree", F.lit("")), fanout)
    top = roots(upper).select("tree", F.col("digest").alias("root"),
                              F.array().cast("array<struct<left:binary,right:binary>>").alias("path"))
    handed = with_paths(upper, top, fanout).select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return with_paths(levels, handed, fanout).select(
        F.col("id").alias(id_col), as_hex(F.col("digest")).alias("leaf"),
        as_hex(F.col("subroot")).alias("subroot"), as_hex(F.col("root")).alias("root"), "path",
        as_hex(fold(F.col("received"), F.col("path"))).alias("folded_root"))
