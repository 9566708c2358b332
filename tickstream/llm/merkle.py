"""Merkle manifest of a collection: one digest for the whole, a proof per row.

Digests are lowercase hex SHA-256 of concatenated strings. The rows of a group,
in order, are the leaves of a tree in which every run of eight nodes becomes
one; the groups' roots are the leaves of one more tree. A row's proof is the
list of its siblings at every level up to the root. Whoever holds the root can
check a row with its proof alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.operators.numbering import number_rows
from tickstream.session import written

#: So many nodes at most become one of the next level.
FANOUT = 8
#: Number of the tree over the groups' roots.
TOP = -1
#: A node: its tree, its level above the leaves, and its place in that level.
NODE = ["tree", "level", "place"]


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """Digest of a row's values: each is ``-`` if null, else its length in UTF-8
    bytes, ``:`` and the value as text, so that no two rows of different values
    give the same input."""
    values = [(F.col(f"`{c}`") if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def merkle_proofs(rows: DataFrame, group_col: str, order_col: str, leaf_col: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``.

    Rows with equal ``group_col`` (null is a group, and the first) are leaves in
    the order of ``order_col``, with equal ones ordered by their digest
    ``leaf_col``. Groups are ordered by their value. A group's only leaf is its
    own ``subroot``, and an only group's subroot is the ``root``. ``proof`` has one
    struct for each level, with the concatenated siblings ``before`` and
    ``after`` the node. Columns of these three names are replaced; an empty table
    gives no rows.

    Proofs grow by pointer jumping: every node starts with its siblings and its
    parent, and each self-join appends the part of the node it points to, so
    that parts double in length until all reach the root. The leaves, eight
    times as many as all other nodes, join once at the end, as those of a run
    share everything above it.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.col(f"`{group_col}`").alias("of"), F.col(f"`{order_col}`").alias("at"), F.col(f"`{leaf_col}`").alias("digest"),
    )
    leaves = number_rows(leaves, ["at", "digest"], ["of"], "place").drop("at")
    groups = number_rows(leaves.groupBy("of").agg(F.count(F.lit(1)).alias("size")), ["of"], name="tree")
    groups = written(groups.withColumnRenamed("of", "tree_of"), "merkle-groups")
    leaves = written(leaves.join(groups, F.col("of").eqNullSafe(F.col("tree_of"))).drop("of", "tree_of"), "merkle-leaves")

    runs, subroots, height = _grow(leaves.select("tree", "place", "digest", "size"))
    if height is None:
        return leaves.select("row.*", F.lit("").alias("subroot"), F.lit("").alias("root"), _no_proof().alias("proof"))
    n_groups = groups.count()
    crowns = subroots.select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "digest", F.lit(n_groups).cast("long").alias("size")
    )
    top_runs, top, top_height = _grow(crowns)
    root = top.first()["digest"]

    above = [_pointers(r) for r in runs[1:]]
    if top_runs:
        # A group's root continues in the tree over all groups.
        first = _pointers(top_runs[0]).withColumnRenamed("place", "tree_place").drop("tree", "level")
        above.append(first.join(subroots.withColumnRenamed("tree", "tree_place"), "tree_place").select(
            F.col("tree_place").alias("tree"), "level", F.lit(0).cast("long").alias("place"), "up", "path"
        ))
        above += [_pointers(r) for r in top_runs[1:]]
    paths = _jump(above, height + top_height) if above else None

    # The last jump: what all leaves of a run share, or the path of an only leaf.
    single = F.col("size") == 1
    shared = leaves.where(single).select("tree", F.lit(0).alias("level"), "place", F.array().cast("array<string>").alias("run"))
    if runs:
        shared = shared.unionByName(runs[0].select("tree", F.lit(1).alias("level"), "place", "run"))
    shared = shared.join(paths, NODE, "left") if paths is not None else shared.withColumn("path", _no_proof())
    shared = shared.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        "tree", "level", F.col("place").alias("run_place"), "run", F.coalesce("path", _no_proof()).alias("path"), "subroot"
    )
    leaves = leaves.withColumn("level", F.when(single, 0).otherwise(1)).withColumn(
        "run_place", F.when(single, F.col("place")).otherwise(F.floor(F.col("place") / FANOUT))
    )
    own = F.when(F.size("run") > 0, F.array(_siblings(F.col("run"), F.col("place")))).otherwise(_no_proof())
    return leaves.join(shared, ["tree", "level", "run_place"]).select(
        "row.*", "subroot", F.lit(root).alias("root"), F.concat(own, "path").alias("proof")
    )


def _no_proof() -> Column:
    return F.array().cast("array<struct<before:string,after:string>>")


def _siblings(run: Column, place: Column) -> Column:
    """The digests of ``run`` before and after the node at ``place`` of its level."""
    at = F.pmod(place, F.lit(FANOUT)).cast("int")
    return F.struct(
        F.array_join(F.slice(run, F.lit(1), at), "").alias("before"),
        F.array_join(F.slice(run, at + 2, F.lit(FANOUT)), "").alias("after"),
    )


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame | None, int | None]:
    """All levels above ``nodes`` (tree, place, digest and the size of the level),
    each with the ``run`` of digests below every node; the trees' roots (tree,
    digest, level); and the height of the highest tree."""
    runs, roots = [], []
    largest = nodes.agg(F.max("size")).first()[0]
    if largest is None:
        return [], None, None
    while True:
        level = len(runs)
        roots.append(nodes.where("size = 1").select("tree", "digest", F.lit(level).alias("level")))
        if largest == 1:
            return runs, reduce(DataFrame.unionByName, roots), level
        parents = nodes.where("size > 1").groupBy(
            "tree", F.floor(F.col("place") / FANOUT).alias("parent"), F.ceil(F.col("size") / FANOUT).alias("parents")
        )
        run = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"])
        parents = parents.agg(run.alias("run")).select(
            "tree", F.lit(level + 1).alias("level"), F.col("parent").alias("place"),
            F.sha2(F.array_join("run", ""), 256).alias("digest"), F.col("parents").alias("size"), "run",
        )
        nodes = written(parents, "merkle-level")
        runs.append(nodes)
        largest = -(-largest // FANOUT)


def _pointers(parents: DataFrame) -> DataFrame:
    """For every node below ``parents``: its parent ``up`` and the part of a
    proof that leads there."""
    below = parents.select("tree", "level", F.col("place").alias("parent"), "run", F.posexplode("run").alias("at", "digest"))
    place = F.col("parent") * FANOUT + F.col("at")
    return below.select(
        "tree", (F.col("level") - 1).alias("level"), place.alias("place"),
        F.struct("tree", "level", F.col("parent").alias("place")).alias("up"),
        F.array(_siblings(F.col("run"), place)).alias("path"),
    )


def _jump(parts: list[DataFrame], height: int) -> DataFrame:
    """Node and whole ``path`` to the root, for every node but the root."""
    nodes = written(reduce(DataFrame.unionByName, parts), "merkle-pointers")
    reach = 1
    while reach < height:
        ahead = nodes.select(
            *[F.col(c).alias(f"up_{c}") for c in NODE], F.col("up").alias("further"), F.col("path").alias("rest")
        )
        at_pointer = reduce(Column.__and__, [F.col(f"up.{c}") == F.col(f"up_{c}") for c in NODE])
        joined = nodes.join(ahead, at_pointer, "left").select(
            *NODE, F.coalesce("further", "up").alias("up"), F.concat("path", F.coalesce("rest", _no_proof())).alias("path")
        )
        nodes, reach = written(joined, "merkle-pointers"), reach * 2
    return nodes.select(*NODE, "path")
