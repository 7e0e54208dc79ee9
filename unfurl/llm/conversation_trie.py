"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

A node is a distinct sequence of first turns. Nodes come from running hashes over
each conversation's turns, and totals over subtrees from contracting the tree
(see ``tree_totals``). Turns are dealt out by their order, not by conversation,
so one that holds a third of all turns spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unfurl.functions.udfs import ship_by_value
from unfurl.llm.tree_totals import subtree_totals
from unfurl.session import checkpoint_root

#: Ids from so many neighbouring numbers are joined to one text before they are hashed.
_ID_BITS = 10


def numbered_turns(turns: DataFrame, *columns: str | Column) -> DataFrame:
    """(conv_id, place, columns): every turn's place in its conversation, from 0.

    Turns are ordered by ``turn`` (null first), ties by role and text. Null roles
    and texts count as empty. Rows without a conv_id are left out.
    """
    checkpoint_root(turns.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    filled = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    rows = filled.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"), *columns
    ).checkpoint()
    # A conversation's turns lie in neighbouring partitions; each needs to know how many came before.
    parts = rows.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    found = rows.join(shifts, ["conv_id", "part"])
    return found.withColumn("place", F.col("row") + F.col("shift")).drop("row", "shift")


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, chars, one, two, own_one, own_two): a 128-bit key of the first turns up to each turn."""
    hashes = [F.xxhash64("role", "text").alias("a"), F.xxhash64("text", F.lit(1), "role").alias("b")]
    rows = numbered_turns(turns, F.length("text").cast("long").alias("chars"), *hashes).select(
        "conv_id", "part", (F.col("place") + 1).alias("depth"), "chars",
        F.xxhash64("place", "a", "b").alias("own_one"), F.xxhash64("b", "place", "a").alias("own_two"),
    )
    names = ("one", "two")
    totals = rows.groupBy("conv_id", "part").agg(*[F.bit_xor(f"own_{c}").alias(c) for c in names])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("conv_id", "part", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in names])
    running = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = rows.select("*", *[F.bit_xor(f"own_{c}").over(running).alias(c) for c in names]).join(before, ["conv_id", "part"])
    return keyed.select(
        "conv_id", "depth", "chars", *[F.col(c).bitwiseXOR(F.col(f"before_{c}")).alias(c) for c in names], "own_one", "own_two"
    )


def _list_digests(members: DataFrame) -> DataFrame:
    """(depth, one, two, ends_sha256): SHA-256 of each node's conversation ids, ascending and joined by commas.

    A digest is taken in order, so one task reads a node's ids; it gets them as
    long texts and keeps only the digest's state.
    """
    ship_by_value()
    keys = ["depth", "one", "two"]
    block = F.shiftright("conv_id", _ID_BITS).alias("block")
    texts = members.groupBy(*keys, block).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        row = lambda: pa.RecordBatch.from_pylist([dict(zip((*keys, "ends_sha256"), (*current, state.hexdigest())))])
        for batch in batches:
            for *node, ids in zip(*(batch.column(c).to_pylist() for c in (*keys, "ids"))):
                if node == current:
                    state.update(b"," + ids.encode())
                    continue
                if current is not None:
                    yield row()
                current, state = node, hashlib.sha256(ids.encode())
        if current is not None:
            yield row()

    ordered = texts.repartition(*keys).sortWithinPartitions(*keys, "block")
    return ordered.mapInArrow(digest, "depth long, one long, two long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie that the conversations' turns form.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    are ordered as in ``numbered_turns``, and repeated rows are repeated turns.
    ``conversations`` may list further conv_ids; those without turns belong to
    the root alone. Without any conversation the result is empty.

    Returns conv_id (the smallest whose conversation begins with these turns;
    with depth it names the node), depth (turns; 0 is the root), parent_conv_id,
    n_convs (conversations that begin so), n_children, n_leaves (childless nodes
    in the subtree), saved_tokens (characters of text that needn't be processed
    again in the subtree when equal beginnings are processed once) and
    ends_sha256 (digest of the conversations that end here).
    """
    checkpoint_root(turns.sparkSession)
    keys = ["depth", "one", "two"]
    rows = _prefixes(turns).checkpoint()
    convs = rows.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    if conversations is not None:
        others = conversations.select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("turns")).where("conv_id is not null")
        convs = convs.union(others).groupBy("conv_id").agg(F.max("turns").alias("turns"))
    convs = convs.checkpoint()
    zero = F.lit(0).cast("long")
    roots = convs.select("conv_id", *[zero.alias(c) for c in ("depth", "chars", "one", "two", "own_one", "own_two")])
    nodes = rows.union(roots).groupBy(*keys).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("chars", "own_one", "own_two")],
    ).checkpoint()

    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"),
                           F.col("one").alias("up_one"), F.col("two").alias("up_two"))
    lifted = nodes.where("depth > 0").select(
        "*", F.col("one").bitwiseXOR(F.col("own_one")).alias("up_one"), F.col("two").bitwiseXOR(F.col("own_two")).alias("up_two")
    ).join(parents, ["depth", "up_one", "up_two"]).select(*nodes.columns, "parent_conv_id")
    placed = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).union(lifted)
    parent = F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    placed = placed.select("*", F.struct("conv_id", "depth").alias("node"), F.when(F.col("depth") > 0, parent).alias("parent")).checkpoint()
    children = placed.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    placed = placed.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero))

    totals = subtree_totals(placed.select(
        "node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    ), ["n_leaves", "saved_tokens"])
    # A conversation ends at the node of its last turn.
    last = rows.join(convs, "conv_id").where("depth = turns").select("conv_id", *keys)
    ends = _list_digests(last.union(roots.join(convs.where("turns = 0"), "conv_id", "left_semi").select("conv_id", *keys)))
    return placed.join(ends, keys, "left").join(totals, "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
