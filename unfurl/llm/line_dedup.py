"""Removing lines that repeat across documents.

Every line's key is hashed, and one aggregate finds the keys that several
documents share, with the smallest document that keeps them. Those keys go
into an index of shards: a minimal perfect hash gives each key its own slot in
compact arrays of fingerprints, document counts and owners. Documents then
probe the shards with their line hashes; lines and texts are never joined with
each other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.udfs import arrow_udf, ship_by_value
from unfurl.session import checkpoint_root
from unfurl.sources.tables import read_table

BLANKS = " \t\n\v\f\r"
MIN_CHARS = 10
KEYS_PER_SHARD = 200_000
#: A key with more than this share of all repeated lines is resolved by broadcast; there are
#: at most as many such keys as the inverse of the share.
HOT_SHARE = 1e-5


def line_hashes(text: str | None, min_chars: int = MIN_CHARS) -> list[tuple[int, int] | None]:
    """Per line of the text, two 64-bit hashes of its key, or None when the key is too short."""
    out: list[tuple[int, int] | None] = []
    for line in (text or "").split("\n"):
        key = line.strip(BLANKS)
        if len(key) < min_chars:
            out.append(None)
            continue
        digest = hashlib.blake2b(key.encode().lower(), digest_size=16).digest()
        out.append((int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)))
    return out


def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The place of each key in a level of ``size`` places."""
    h = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((h ^ (h >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def build_perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of place bitmaps; a key belongs to the first level where it has a place alone.

    ``keys`` are distinct. The place's rank over all levels is the key's slot,
    from 0 to the number of keys less one.
    """
    levels = []
    while len(keys):
        size = max(8, int(1.5 * len(keys)))
        at = _slot(keys, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return levels


def perfect_hash(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key; a key outside the built set gets any slot or -1."""
    slots, open_, base = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, alone in enumerate(levels):
        at = _slot(keys[open_], level, len(alone))
        hit = alone[at]
        rank = np.cumsum(alone)
        slots[open_[hit]] = base + rank[at[hit]] - 1
        open_, base = open_[~hit], base + int(rank[-1])
    return slots


def _build_shard(table: pa.Table) -> pa.Table:
    """One index row from the keys of a shard."""
    h, f, owner, n = (table[c].to_numpy() for c in ("h", "f", "owner", "n_documents"))
    # Both hashes together place a key; the fingerprint then tells it from keys outside the index.
    levels = build_perfect_hash(np.unique(h ^ f))
    slots = perfect_hash(levels, h ^ f)
    size = slots.max() + 1
    prints, owners, counts = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int32)
    prints[slots], owners[slots], counts[slots] = f, owner, np.minimum(n, 2**31 - 1)
    return pa.table({
        "shard": table["shard"][:1],
        "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int32())),
        "places": pa.array([b"".join(np.packbits(x).tobytes() for x in levels)], pa.binary()),
        "prints": pa.array([prints.tobytes()], pa.binary()),
        "owners": pa.array([owners.tobytes()], pa.binary()),
        "counts": pa.array([counts.tobytes()], pa.binary()),
    })


def _probe_shard(probes: pa.Table, index: pa.Table) -> pa.Table:
    """The probes whose line an earlier document keeps."""
    if not len(index) or not len(probes):
        return probes.select(["id", "h", "f"]).slice(0, 0)
    row = {c: index[c][0].as_py() for c in index.column_names}
    levels, at = [], 0
    for size in row["sizes"]:
        width = -(-size // 8)
        levels.append(np.unpackbits(np.frombuffer(row["places"], np.uint8, width, at), count=size).astype(bool))
        at += width
    h, f, ids = (probes[c].to_numpy() for c in ("h", "f", "id"))
    slots = perfect_hash(levels, h ^ f)
    drop = (slots >= 0) & (np.frombuffer(row["prints"], np.int64)[slots] == f)
    drop &= np.frombuffer(row["counts"], np.int32)[slots] > 1
    drop &= np.frombuffer(row["owners"], np.int64)[slots] != ids
    return probes.select(["id", "h", "f"]).filter(pa.array(drop))


def dedupe_lines(df: DataFrame, text: str = "text", id: str = "doc_id", min_chars: int = MIN_CHARS) -> DataFrame:
    """Drop lines that another document with a smaller id also holds.

    Lines are compared without outer white space and without regard to the case
    of A-Z; only those of at least ``min_chars`` characters count. The document
    with the smallest id keeps all its copies. ``text`` becomes the kept lines,
    and ``n_lines`` (before dropping) and ``n_dropped`` are added, replacing
    columns of those names. A null or empty text is one empty line and becomes
    empty. Rows with a null id keep every line; rows that share an id count as
    one document. Ids are integers. An empty table stays empty.
    """
    ship_by_value()
    spark = df.sparkSession
    checkpoint_root(spark)
    body, key = F.col(f"`{text}`"), F.col(f"`{id}`").cast("long")

    def distinct_hashes(texts: pa.Array) -> pa.Array:
        rows = [{x for x in line_hashes(t.as_py(), min_chars) if x} for t in texts]
        return pa.array([[{"h": h, "f": f} for h, f in row] for row in rows],
                        pa.list_(pa.struct([("h", pa.int64()), ("f", pa.int64())])))

    lines = (
        df.where(key.isNotNull())
        .select(key.alias("id"), F.explode(arrow_udf(distinct_hashes, "array<struct<h:long,f:long>>")(body)).alias("x"))
        .select("id", "x.h", "x.f")
        .checkpoint()
    )
    repeated = (
        lines.groupBy("h", "f")
        .agg(F.min("id").alias("owner"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n_documents"))
        .where("owner < last").drop("last")
        .checkpoint()
    )
    n_keys, n_lines = repeated.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_documents"), F.lit(0))).first()
    shards = max(1, -(-n_keys // KEYS_PER_SHARD), spark.sparkContext.defaultParallelism)
    shard = F.pmod(F.col("f"), F.lit(shards)).cast("int")

    is_hot = F.col("n_documents") > max(1000, n_lines * HOT_SHARE)
    hot = F.broadcast(repeated.where(is_hot).select("h", "f", "owner"))
    index = (
        repeated.where(~is_hot).withColumn("shard", shard).groupBy("shard")
        .applyInArrow(_build_shard, "shard int, sizes array<int>, places binary, prints binary, owners binary, counts binary")
    )
    probed = lines.join(hot, ["h", "f"], "left")
    drops = probed.where("owner <> id").select("id", "h", "f").union(
        probed.where("owner is null").select(shard.alias("shard"), "id", "h", "f").groupBy("shard")
        .cogroup(index.groupBy("shard")).applyInArrow(_probe_shard, "id long, h long, f long")
    )
    per_document = drops.groupBy(F.col("id").alias("__id")).agg(F.collect_set("h").alias("__drop"))

    def keep(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out = []
        for t, d in zip(texts, drops):
            value, gone = t.as_py() or "", set(d.as_py() or ())
            lines = value.split("\n")
            kept = lines
            if gone:
                kept = [x for x, k in zip(lines, line_hashes(value, min_chars)) if not k or k[0] not in gone]
            out.append({"text": "\n".join(kept), "n": len(lines), "dropped": len(lines) - len(kept)})
        return pa.array(out, pa.struct([("text", pa.string()), ("n", pa.int64()), ("dropped", pa.int64())]))

    cleaned = df.join(per_document, key == F.col("__id"), "left").withColumn(
        "__kept", arrow_udf(keep, "struct<text:string,n:long,dropped:long>")(body, F.col("__drop"))
    )
    others = [F.col(f"`{c}`") for c in df.columns if c not in (text, "n_lines", "n_dropped")]
    return cleaned.select(
        *others, F.col("__kept.text").alias(text), F.col("__kept.n").alias("n_lines"),
        F.col("__kept.dropped").alias("n_dropped"),
    )


def deduped_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before, lines dropped, and a digest of the kept text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return dedupe_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
