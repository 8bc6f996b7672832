"""A Merkle manifest of a dataset: one root digest, and a proof for each row.

The tree has a subtree for each group (a source), whose leaves are the rows in order of id. Each
run of ``FAN`` nodes has one parent. Digests travel up by time-forward processing: nodes are
labelled so that parents follow their children, and a priority queue ordered by label holds each
digest until its parent's turn. The same runs, gone through backwards, carry to every node the
siblings on its way to the root. A task holds a subtree of a few levels; Spark sorts what passes
between subtrees.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircast.llm.ranking import place_rows
from aircast.sources.sinks import stage

FAN = 16
PROOF = "array<struct<left string, right string>>"


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256, as hex text, of the fields' lengths in bytes and values; a null is a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def digest(parts: Sequence[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(leaves: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """(digest of the node ``levels`` above the leaves, every run by level and parent)."""
    queue = [(0, i, leaf) for i, leaf in enumerate(leaves)]
    runs = []
    while queue[0][0] < levels:
        level, parent, run = queue[0][0], queue[0][1] // FAN, []
        while queue and queue[0][:2] < (level, (parent + 1) * FAN):
            run.append(heappop(queue)[2])
        runs.append((level, parent, run))
        heappush(queue, (level + 1, parent, digest(run)))
    return queue[0][2], runs


def sweep_down(runs: list[tuple[int, int, list[str]]], levels: int, above: list[dict]) -> dict[tuple[int, int], list[dict]]:
    """The proof of each leaf, by (0, place), given the proof of the topmost node."""
    proofs = {(levels, 0): above}
    for level, parent, run in reversed(runs):
        rest = proofs.pop((level + 1, parent))
        for i in range(len(run)):
            siblings = {"left": "".join(run[:i]), "right": "".join(run[i + 1:])}
            proofs[level, parent * FAN + i] = [siblings, *rest]
    return proofs


def levels_of(n: int, height: int) -> int:
    """Levels of a subtree in a tree of n nodes: ``height``, or fewer where one node is left."""
    levels = 0
    while n > 1 and levels < height:
        n, levels = -(-n // FAN), levels + 1
    return levels


def tops(nodes: DataFrame, height: int) -> DataFrame:
    """The nodes ``height`` levels up; ``nodes`` has tree, place, n (nodes in the tree) and digest."""
    def up(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        n = table["n"][0].as_py()
        top, _ = climb(table["digest"].to_pylist(), levels_of(n, height))
        return pa.table({"tree": table["tree"][:1], "place": table["subtree"][:1],
                         "n": pa.array([-(-n // FAN ** height)], pa.int64()), "digest": [top]})

    subtree = F.expr(f"place div {FAN ** height}").alias("subtree")
    return (nodes.select("tree", "place", "n", "digest", subtree).groupBy("tree", "subtree")
            .applyInArrow(up, "tree long, place long, n long, digest string"))


def proofs(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``nodes`` with the proof of each and the root of its tree.

    ``above`` has tree, place, proof and tree_root for the tops of their subtrees."""
    columns = [c for c in nodes.columns if c != "n"]

    def down(table: pa.Table, top: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        levels = levels_of(table["n"][0].as_py(), height)
        _, runs = climb(table["digest"].to_pylist(), levels)
        found = sweep_down(runs, levels, top["proof"][0].as_py())
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        ways = pa.array([found[0, i] for i in range(len(table))], kind)
        roots = pa.array([top["tree_root"][0].as_py()] * len(table), pa.string())
        return table.select(columns).append_column("proof", ways).append_column("tree_root", roots)

    subtree = F.expr(f"place div {FAN ** height}").alias("subtree")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema if f.name != "n")
    return (nodes.select("*", subtree).groupBy("tree", "subtree")
            .cogroup(above.select("tree", F.col("place").alias("subtree"), "proof", "tree_root").groupBy("tree", "subtree"))
            .applyInArrow(down, f"{schema}, proof {PROOF}, tree_root string"))


def climb_all(nodes: DataFrame, largest: int, height: int) -> list[DataFrame]:
    """``nodes``, their tops, the tops of these and so on, until each tree is one node."""
    rounds = [nodes]
    while True:
        rounds.append(stage(tops(rounds[-1], height), "subtree-tops"))
        largest = -(-largest // FAN ** height)
        if largest <= 1:
            return rounds


def sweep_all(rounds: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The first of ``rounds`` with proofs, given those of the last."""
    for nodes in reversed(rounds[1:-1]):
        above = stage(proofs(nodes, above, height), "subtree-proofs")
    return proofs(rounds[0], above, height)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def manifest(rows: DataFrame, id_col: str, group_col: str, leaf_col: str, height: int = 3) -> DataFrame:
    """Columns of ``rows`` with subroot, root and proof.

    ``leaf_col`` holds each row's digest (see ``row_digest``). Leaves are ordered by id within
    their group and by digest within an id, nulls first; groups are ordered likewise. A run of
    one node still has a parent, while more than one node remains. ``proof`` lists, level by
    level, the siblings left and right of the way to the root, so ``folded`` gives the root again.
    An empty table has no rows and no root. Tasks hold subtrees of 16 to the power ``height``
    leaves. ``rows`` should have few and narrow columns, none called place, tree, subtree, n,
    digest, proof, group_rows or group_number.
    """
    placed = stage(place_rows(stage(rows, "leaves"), [group_col, id_col, leaf_col], within=1), "placed-leaves")
    largest, groups = placed.agg(F.max("group_rows"), F.max("group_number") + 1).first()
    if largest is None:
        return rows.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"),
                           F.lit(None).cast(PROOF).alias("proof"))
    leaves = placed.select(*rows.columns, F.col("group_number").alias("tree"), "place",
                           F.col("group_rows").alias("n"), F.col(leaf_col).alias("digest"))
    below = climb_all(leaves, largest, height)
    subroots = below[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                F.lit(groups).alias("n"), "digest")
    upper = climb_all(subroots, groups, height)
    root = upper[-1].first()["digest"]
    start = upper[-1].select("tree", "place", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("tree_root"))
    above = sweep_all(upper, start, height).select(
        F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("tree_root"))
    return sweep_all(below, above, height).select(
        *rows.columns, F.col("tree_root").alias("subroot"), F.lit(root).alias("root"), "proof")
