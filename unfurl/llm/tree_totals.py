"""Totals over every subtree of a forest, by contracting it in few rounds of joins.

A round first removes all leaves and adds their totals to their parents (rake).
Then, on chains of nodes with one child each, it takes out nodes that are not
next to each other and hangs their child one step higher (compress). Bushy trees
vanish by raking, long chains by halving, so the rounds stay few for any shape.
Nodes taken out of chains get their totals on the way back, from their child's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unfurl.session import checkpoint_root


def _turn(depth: Column) -> Column:
    """Depth with its bits reversed: on a chain, every other node is above both neighbours."""
    return F.reverse(F.lpad(F.bin(depth), 64, "0"))


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(node, values): the sum of each value over the node and everything below it.

    ``nodes`` has ``node``, ``parent`` (null for roots, else another row's
    ``node``), ``depth`` (growing from parent to child) and the long columns
    ``values``, which must not be null. Nodes are unique.
    """
    checkpoint_root(nodes.sparkSession)
    weights = [f"{v}_above" for v in values]
    zeros = [F.lit(0).cast("long").alias(w) for w in weights]
    no_node = F.lit(None).cast(nodes.schema["node"].dataType)

    def merged(rows: DataFrame, *more: Column) -> DataFrame:
        """One row per node from its own row and what other nodes sent it."""
        sums = [F.sum(c).alias(c) for c in ("children", *values, *weights)]
        return rows.groupBy("node").agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), *sums, *more)

    own = nodes.select("node", "parent", "depth", F.lit(0).alias("children"), *values, *zeros)

    def to_parents(rows: DataFrame, children: int, *sent: Column) -> DataFrame:
        return rows.where("parent is not null").select(
            F.col("parent").alias("node"), no_node.alias("parent"), F.lit(None).cast("long").alias("depth"),
            F.lit(children).alias("children"), *sent, *zeros,
        )

    nothing = [F.lit(0).cast("long").alias(v) for v in values]
    forest = merged(own.union(to_parents(own, 1, *nothing))).checkpoint()
    raked, spliced = [], []
    while not forest.isEmpty():
        leaves = forest.where("children = 0")
        raked.append(leaves.select("node", *values))
        carried = [(F.col(v) + F.col(w)).alias(v) for v, w in zip(values, weights)]
        forest = merged(forest.where("children > 0").union(to_parents(leaves, -1, *carried))).checkpoint()

        # Every node reports to its parent; only what a parent of one child hears is used.
        only = F.struct("node", "depth", (F.col("children") == 1).alias("chained"), *weights)
        heard = forest.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.max(only).alias("child"))
        chained = forest.where("children = 1 and parent is not null").join(heard, "node").checkpoint()
        above = chained.select(F.col("child.node").alias("node"), F.col("depth").alias("depth_above"))
        taken = chained.join(above, "node", "left").where(
            (F.col("depth_above").isNull() | (_turn(F.col("depth")) > _turn(F.col("depth_above"))))
            & (~F.col("child.chained") | (_turn(F.col("depth")) > _turn(F.col("child.depth"))))
        ).checkpoint()
        spliced.append(taken.select(
            "node", F.col("child.node").alias("child"), *[(F.col(v) + F.col(f"child.{w}")).alias(v) for v, w in zip(values, weights)]
        ))
        if taken.isEmpty():
            continue
        # The child takes over the parent, and what it passes on its way there.
        lifted = taken.select(F.col("child.node").alias("node"), "parent", *[(F.col(v) + F.col(w)).alias(w) for v, w in zip(values, weights)])
        added = [F.coalesce(f"l.{w}", F.lit(0)).alias(w) for w in weights]
        forest = forest.join(taken.select("node"), "node", "left_anti").alias("f").join(lifted.alias("l"), "node", "left").select(
            "node", F.coalesce("l.parent", "f.parent").alias("parent"), "depth", "children", *[F.col(f"f.{v}") for v in values],
            *[(F.col(f"f.{w}") + a).alias(w) for w, a in zip(weights, added)],
        ).checkpoint()

    known = raked.pop() if raked else nodes.select("node", *values)
    spliced = spliced[:-1] if raked else []
    for leaves, chain in zip(reversed(raked), reversed(spliced)):
        if not chain.isEmpty():
            below = known.select(F.col("node").alias("child"), *[F.col(v).alias(f"{v}_below") for v in values])
            found = chain.join(below, "child").select("node", *[(F.col(v) + F.col(f"{v}_below")).alias(v) for v in values])
            known = known.union(found.checkpoint())
        known = known.union(leaves)
    return known
