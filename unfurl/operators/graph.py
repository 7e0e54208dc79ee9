"""Connected components of a large undirected graph, as iterated DataFrame joins.

Each round gives every node the least label among itself and its
neighbours, then jumps each label to its own label (pointer jumping), which
halves path lengths and converges in a few rounds on real data. The labels
are checkpointed every round to the session's checkpoint folder, so lineage
stays short and a lost executor recomputes one round, not the whole loop.
Neighbour minima are partial aggregates, so a hub node with millions of
edges is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unfurl.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(name, component): the least node name reachable from each node.

    ``nodes`` has one column ``name`` and holds both ends of every edge;
    ``edges`` has ``src`` and ``dst``. Labels only ever fall and are finitely
    many, so the rounds end when none changes.
    """
    checkpoint_root(nodes.sparkSession)
    both = edges.select("src", "dst").union(edges.select("dst", "src"))
    adjacent = both.where("src <> dst").distinct().checkpoint()
    # Every node is its own label at first, so the least neighbour needs no join yet.
    own = nodes.select("name", F.col("name").alias("component"))
    labels = own.union(adjacent.select("dst", "src")).groupBy("name").agg(F.min("component").alias("component")).checkpoint()
    while True:
        heard = adjacent.join(labels, F.col("src") == F.col("name")).select(
            F.col("dst").alias("name"), "component", F.lit(None).cast(labels.schema["component"].dataType).alias("old")
        )
        stepped = heard.union(labels.withColumn("old", F.col("component"))).groupBy("name").agg(
            F.min("component").alias("component"), F.max("old").alias("old")
        )
        # A label is never above its old value; reading both here lets the two sides share their shuffles.
        further = stepped.select(F.col("name").alias("via"), F.least("component", "old").alias("further"))
        jumped = stepped.join(further, F.col("component") == F.col("via")).select(
            "name", F.least("component", "further").alias("component"), "old"
        ).checkpoint()
        labels = jumped.select("name", "component")
        if jumped.where("component <> old").isEmpty():
            return labels
