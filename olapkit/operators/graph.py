"""Walking parent links to the top of each chain by pointer jumping.

Every node keeps one pointer to an ancestor and the distance to it.  Each
round replaces the pointer by the ancestor's own pointer (a join on the
ancestor's id), so the distance covered doubles: a chain of depth ``d`` is
resolved in ``log2(d)`` rounds, and every round touches each unresolved node
once.  Many nodes pointing to one hot ancestor make a skewed join key, which
adaptive execution splits.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from olapkit.session import ensure_checkpoint_dir


def walk_to_root(edges: DataFrame, node: str, parent: str,
                 scope: Sequence[str] = (), checkpoint: bool = True) -> DataFrame:
    """For every row ``(scope..., node, parent)``: the root reached by
    following parents, and the number of steps to it.

    A node with a NULL parent is a root (depth 0).  A chain that reaches a
    parent id absent from ``edges`` gives NULL root and depth, as does a
    cycle: a chain cannot be longer than the number of nodes, so whatever is
    unresolved after ``ceil(log2(n)) + 1`` doublings loops.  Returns
    ``scope..., node, root, depth``.
    """
    k = list(scope)
    if checkpoint:
        ensure_checkpoint_dir(edges.sparkSession)
    n = edges.count()
    max_rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    state = edges.select(
        *k, F.col(node).alias("_node"), F.col(parent).alias("_anc"),
        F.lit(1).cast("long").alias("_dist"),
        F.when(F.col(parent).isNull(), F.col(node)).alias("_root"),
        F.when(F.col(parent).isNull(), F.lit(0)).cast("long").alias("_depth"),
        F.col(parent).isNull().alias("_done"))
    if checkpoint:
        state = state.checkpoint()
    settled, pending = state.where("_done"), state.where("not _done")
    for _ in range(max_rounds):
        if pending.isEmpty():
            break
        ahead = settled.unionByName(pending).select(
            *k, F.col("_node").alias("_anc"), F.col("_anc").alias("_a2"),
            F.col("_dist").alias("_d2"), F.col("_root").alias("_r2"),
            F.col("_depth").alias("_p2"), F.col("_done").alias("_done2"))
        step = pending.join(ahead, k + ["_anc"], "left")
        finished = F.col("_done2").isNull() | F.col("_done2")
        moved = step.select(
            *k, "_node",
            F.when(~finished, F.col("_a2")).alias("_anc"),
            F.when(~finished, F.col("_dist") + F.col("_d2")).alias("_dist"),
            F.when(F.col("_done2"), F.col("_r2")).alias("_root"),
            F.when(F.col("_done2"), F.col("_dist") + F.col("_p2")).alias("_depth"),
            finished.alias("_done"))
        # Only rows that moved are written again; finished ones stay where they are.
        if checkpoint:
            moved = moved.checkpoint()
        settled, pending = settled.unionByName(moved.where("_done")), moved.where("not _done")
    state = settled.unionByName(pending)
    return state.select(*k, F.col("_node").alias(node), F.col("_root").alias("root"),
                        F.col("_depth").cast("int").alias("depth"))
