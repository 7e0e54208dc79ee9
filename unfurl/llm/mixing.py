"""Mixing sources to target weights, as whole documents dealt to output shards.

Every source is cut into blocks of documents. Its target size fixes how many
block copies the mix takes: whole passes over the source, then a part of one
more. A splitting tree deals the exact quotas to the shards: each node halves
its blocks by a multivariate hypergeometric draw, so every shard has the
mixture of the whole. Shards draw disjoint runs of each source's permuted
blocks, and documents are ordered by a hash within their shard.

Everything runs as DataFrame functions. Only tables of sources and of blocks
pass through windows; documents are grouped by block at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from unfurl.session import checkpoint_root
from unfurl.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_DOCUMENTS = 64
MOST_BLOCKS = 250_000
SHARD_LEVELS = 4
#: Groups of blocks that look for a source's shortest documents side by side.
SPARE_GROUPS = 512
#: A table of at most this many sources goes to every task, so no task has to hold a whole source.
FEW_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def beside(sources: DataFrame) -> DataFrame:
    """A checkpointed table with a row per source, ready to be joined to documents or blocks."""
    return F.broadcast(sources) if sources.limit(FEW_SOURCES + 1).count() <= FEW_SOURCES else sources


def source_targets(sized: DataFrame) -> DataFrame:
    """Per source: its size, its target, and the number of blocks it is cut into.

    ``sized`` has ``source`` and ``size``. Sources by code point, null last, get
    the weights in turn. A target stops at three times its source's size, and
    the others share the excess by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    numbered = sources.withColumn("rank", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = numbered.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("rank") % len(WEIGHTS) + 1))
    # With sources in the order in which they reach their limit, each row gives the words per
    # unit of weight if all earlier sources were at their limit. The first row that stays
    # within its own limit has the right value.
    weighed = weighed.withColumn("limit", MOST_PASSES * F.col("source_size"))
    order = W.orderBy(F.col("limit") / F.col("weight"), "rank")
    whole, before = W.partitionBy(), order.rowsBetween(W.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    leveled = weighed.withColumn("level", left / open_weight).withColumn("at", F.row_number().over(order))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("at", "level"))
    return leveled.withColumn("level", F.min(fits).over(whole)["level"]).select(
        "rank", "source", "source_size",
        F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"),
        F.least(F.lit(MOST_BLOCKS), F.ceil(F.col("n") / BLOCK_DOCUMENTS)).cast("long").alias("n_blocks"),
    )


def deal_quotas(quotas: DataFrame, levels: int = SHARD_LEVELS) -> DataFrame:
    """(rank, ends): where each shard's run of a source's block copies ends.

    ``quotas`` has ``rank`` and ``copies``, the block copies to deal. Each block
    in turn goes to the left half with the chance (places left there) / (blocks
    left), which draws without replacement.
    """
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("rank", "copies"))).alias("q")).select(F.lit(1).alias("node"), "q")
    for _ in range(levels):
        halved = nodes.withColumn("total", F.expr("aggregate(q, 0L, (a, x) -> a + x.copies)")).withColumn("drawn", F.expr("""
            aggregate(q, named_struct('m', (total + 1) div 2, 'n', total, 'out', cast(array() as array<bigint>)), (acc, x) ->
              aggregate(slice(sequence(1, cast(greatest(x.copies, 1) as int)), 1, cast(x.copies as int)),
                named_struct('l', 0L, 'm', acc.m, 'n', acc.n),
                (d, i) -> named_struct(
                  'l', d.l + if((xxhash64(node, x.rank, i) & 9007199254740991) / 9007199254740992D * d.n < d.m, 1L, 0L),
                  'm', d.m - if((xxhash64(node, x.rank, i) & 9007199254740991) / 9007199254740992D * d.n < d.m, 1L, 0L),
                  'n', d.n - 1L),
                d -> named_struct('m', d.m, 'n', d.n, 'out', array_append(acc.out, d.l)))).out"""))
        nodes = halved.select(F.explode(F.expr("""array(
            named_struct('node', node * 2, 'q', transform(q, (x, i) -> named_struct('rank', x.rank, 'copies', drawn[i]))),
            named_struct('node', node * 2 + 1, 'q', transform(q, (x, i) -> named_struct('rank', x.rank, 'copies', x.copies - drawn[i])))
            )""")).alias("x")).select("x.node", "x.q")
    dealt = nodes.select("node", F.explode("q").alias("x")).select("node", "x.rank", "x.copies")
    ends = F.sum("copies").over(W.partitionBy("rank").orderBy("node"))
    return dealt.withColumn("end", ends).groupBy("rank").agg(F.sort_array(F.collect_list("end")).alias("ends"))


def last_pass(placed: DataFrame, blocks: DataFrame) -> DataFrame:
    """(rank, block, whole, fitting): the blocks that fill each source's ``room``, until no document left out fits.

    ``placed`` has ``rank``, ``block``, ``key`` and ``size`` per document, and
    ``blocks`` has ``rank``, ``block``, ``words`` and ``room``. Blocks are taken
    in turn, passing over those that exceed what is left. The smallest block
    passed over then gives single documents, and the source's shortest
    documents fill the rest; ``fitting`` has the keys of these.
    """
    # Blocks are taken and passed over in runs, so the blocks where a new run starts tell all of them.
    runs = (
        blocks.where("words > 0").groupBy("rank", "room").agg(F.sort_array(F.collect_list(F.struct("block", "words"))).alias("b"))
        .select("rank", F.expr("""
            aggregate(b, named_struct('left', room, 'taking', true, 'turns', cast(array() as array<bigint>)), (a, x) -> named_struct(
              'left', if(x.words <= a.left, a.left - x.words, a.left), 'taking', x.words <= a.left,
              'turns', if((x.words <= a.left) = a.taking, a.turns, array_append(a.turns, x.block))))""").alias("run"))
        .select("rank", "run.left", "run.turns").checkpoint()
    )
    taken = F.expr("size(filter(turns, t -> t <= block)) % 2 = 0")
    judged = blocks.where("words > 0").select("rank", "block", "words").join(beside(runs), "rank").withColumn("whole", taken)
    edge = (
        judged.where(~F.col("whole") & (F.col("left") >= 1)).groupBy("rank", "left", "turns")
        .agg(F.min(F.struct("words", "block"))["block"].alias("edge")).checkpoint()
    )
    edged = (
        placed.where("size > 0").select("rank", "block", "key", "size").join(beside(edge), "rank").where("block = edge")
        .groupBy("rank", "left", "turns", "edge", "key").agg(F.sum("size").alias("size"))
        .groupBy("rank", "left", "turns", "edge").agg(F.sort_array(F.collect_list(F.struct("key", "size"))).alias("d"))
        .select("rank", "turns", "edge", F.expr("""
            aggregate(d, named_struct('left', left, 'keys', cast(array() as array<bigint>)), (a, x) ->
              if(x.size <= a.left, named_struct('left', a.left - x.size, 'keys', array_append(a.keys, x.key)), a))""").alias("fit"))
        .select("rank", "turns", "edge", F.col("fit.left").alias("left"), F.col("fit.keys").alias("keys")).checkpoint()
    )
    spare = (
        placed.where("size > 0").select("rank", "block", "key", "size").join(beside(edged.drop("keys")), "rank")
        .where((F.col("size") <= F.col("left")) & (F.col("block") != F.col("edge")) & ~taken)
        .groupBy("rank", "left", "block", "key").agg(F.sum("size").alias("size"))
    )
    # What is among a source's shortest documents is also among the shortest of its group.
    for group in (["rank", F.pmod("block", F.lit(SPARE_GROUPS))], ["rank"]):
        shortest = W.partitionBy(*group).orderBy("size", "key").rowsBetween(W.unboundedPreceding, 0)
        spare = spare.withColumn("sum", F.sum("size").over(shortest)).where("sum <= left")
    picked = edged.select("rank", F.col("edge").alias("block"), F.explode("keys").alias("key")).union(spare.select("rank", "block", "key"))
    fitting = picked.groupBy("rank", "block").agg(F.collect_list("key").alias("fitting"))
    return judged.select("rank", "block", "whole").join(fitting, ["rank", "block"], "left")


def plan_mix(df: DataFrame, text: str = "text", source: str = "source", id: str = "doc_id") -> DataFrame:
    """Add to each row what the mix takes of it.

    ``size`` is the text's number of words, ``source_size`` and ``target`` are
    its source's, ``taken`` the words taken with repeats, and ``shards`` the
    output shard of each copy. No document that could be taken once more fits in
    what is left of its source's target. These replace columns of the same names. A null
    text has no words, and a text without words is not taken; a null source is a source of its own. Rows that share an
    id share their fate. An empty table stays empty. Reruns on equal rows agree.
    """
    added = ["size", "source_size", "target", "taken", "shards"]
    kept = [c for c in df.columns if c not in added]
    # The caller's columns travel together, so their names can't meet those of the plan.
    docs = df.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("__row"), word_count(F.col(f"`{text}`")).alias("__size"),
        F.col(f"`{source}`").alias("__source"), F.xxhash64(F.lit("mix"), F.col(f"`{id}`")).alias("__key"),
    )
    # The texts are read once for the plan and once for the result. Checkpoints keep the small
    # tables that several steps use from being worked out again in each.
    checkpoint_root(df.sparkSession)
    sized = docs.select(F.col("__source").alias("source"), F.col("__size").alias("size"), F.col("__key").alias("key")).checkpoint()
    targets = beside(source_targets(sized).checkpoint())
    in_block = F.pmod(F.col("key"), F.col("n_blocks"))
    placed = sized.withColumnRenamed("source", "s").join(targets, F.col("s").eqNullSafe(F.col("source"))).withColumn("block", in_block)

    # Whole passes take every block; the last pass fills the room they leave.
    per_source = W.partitionBy("rank")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    blocks = placed.groupBy("rank", "block", "source_size", "target").agg(F.sum("size").alias("words")).withColumn("passes", passes)
    blocks = blocks.withColumn("room", F.col("target") - F.col("passes") * F.col("source_size")).checkpoint()
    last = last_pass(placed, blocks)
    blocks = blocks.join(last, ["rank", "block"], "left").withColumn("whole", F.coalesce("whole", F.lit(False)))
    blocks = blocks.withColumn("last", F.col("whole") | F.col("fitting").isNotNull()).checkpoint()
    copies = F.col("passes") + F.col("last").cast("long")
    quotas = blocks.groupBy("rank").agg(F.sum(copies).alias("copies"))
    dealt = (
        blocks.select("rank", "block", F.explode(F.expr("slice(array(0, 1, 2, 3), 1, cast(passes + int(last) as int))")).alias("copy"))
        .withColumn("at", F.row_number().over(per_source.orderBy(F.xxhash64("block", "copy"), "block", "copy")) - 1)
        .join(deal_quotas(quotas), "rank")
        .withColumn("shard", F.expr("size(filter(ends, e -> e <= at))"))
        .groupBy("rank", "block").agg(F.transform(F.sort_array(F.collect_list(F.struct("copy", "shard"))), lambda x: x["shard"]).alias("shards"))
    )
    plan = blocks.select("rank", "block", "passes", "whole", "fitting").join(dealt, ["rank", "block"], "left")

    fits = F.col("whole") | F.coalesce(F.array_contains("fitting", F.col("__key")), F.lit(False))
    shards = F.coalesce(F.when(fits, F.col("shards")).otherwise(F.slice("shards", F.lit(1), F.col("passes").cast("int"))), F.array().cast("array<int>"))
    return (
        docs.join(targets.withColumnRenamed("source", "__s"), F.col("__source").eqNullSafe(F.col("__s")))
        .withColumn("__block", F.pmod("__key", "n_blocks"))
        .join(plan.withColumnsRenamed({"rank": "__rank", "block": "__at"}), (F.col("rank") == F.col("__rank")) & (F.col("__block") == F.col("__at")))
        .select(*[F.col(f"__row.`{c}`") for c in kept], F.col("__size").alias("size"), "source_size", "target",
                F.when(F.col("__size") > 0, shards).otherwise(F.array().cast("array<int>")).alias("shards"))
        .withColumn("taken", F.col("size") * F.size("shards"))
    )


def mixed_documents(df: DataFrame, text: str = "text", source: str = "source", id: str = "doc_id") -> DataFrame:
    """The mix itself: each row as often as it is taken, with its ``shard`` and ``position`` there."""
    planned = plan_mix(df, text, source, id)
    kept = [F.col(f"`{c}`") for c in df.columns if c not in ("shard", "position")]
    return planned.select(*kept, F.posexplode("shards").alias("__copy", "shard")).withColumn(
        "position", F.xxhash64(F.lit("order"), F.col(f"`{id}`"), F.col("__copy"))
    ).drop("__copy")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return plan_mix(documents).select("doc_id", "size", "source_size", "target", "taken", "shards")
