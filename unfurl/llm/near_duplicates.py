"""Near-duplicate documents: a Jaccard join over word shingles with partition signatures.

The domain of shingle hashes is cut into partitions. Two similar sets differ in
few shingles, so on some partitions they agree entirely; a signature is the
part of a set that falls into one partition, with the partition and the band of
set sizes it was made for. Sets are compared only where they share a signature.

Each set gives 64 signatures of two to four shingles each. Short sets repeat
the partitioning with other hash functions, and long sets use 64 of their
partitions. Two sets at the lowest similarity that links (0.75) agree on each
with a chance of a third or more, so the chance to share none is below 1e-10.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.udfs import arrow_udf, ship_by_value
from unfurl.llm.bpe import drop_worker_tables, worker_state
from unfurl.llm.shingles import mix, shingle_sets
from unfurl.operators.graph import connected_components
from unfurl.session import checkpoint_root
from unfurl.sources.tables import read_table

WORDS = 5
SIGNATURES = 64
#: Similarity from which two sets link, as a fraction of whole numbers: 75 / 100.
LINK = (75, 100)

#: 64-bit words of a set's sketch, and the largest band whose sets are sketched whole.
SKETCH_WORDS = 16
WHOLE_BANDS = 9

_WORDS = [f"b{k}" for k in range(SKETCH_WORDS)]
_PREPARED = (
    f"struct<n:long,same:binary,bands:array<struct<band:int,lower:boolean,sampled:int,{','.join(w + ':long' for w in _WORDS)},"
    "keys:array<long>>>>"
)


def signatures(shingles: np.ndarray, band: int) -> np.ndarray:
    """Signatures of a sorted set for one size band.

    A band holds sizes from 2**band to below 2**(band + 1). The lowest five bits
    of a signature name its band.
    """
    parts = max(4, 1 << max(0, band - 1))
    rounds = max(1, SIGNATURES // parts)
    used = shingles
    if parts > SIGNATURES:
        used = shingles[: np.searchsorted(shingles, np.uint64(2**64 // parts * SIGNATURES))]
    turns = np.arange(rounds, dtype=np.uint64)[:, None]
    hashed = used[None, :] if rounds == 1 else np.where(turns == 0, used, mix(used + turns * np.uint64(0x9E3779B97F4A7C15)))
    place = (hashed >> np.uint64(65 - parts.bit_length())).astype(np.int64) + turns.astype(np.int64) * parts
    place = place.ravel()
    # Sums of 32-bit halves stay exact in doubles.
    low = np.bincount(place, np.tile((used & np.uint64(0xFFFFFFFF)).astype(float), rounds), SIGNATURES)
    high = np.bincount(place, np.tile((used >> np.uint64(32)).astype(float), rounds), SIGNATURES)
    filled = np.flatnonzero(np.bincount(place, minlength=SIGNATURES))
    content = low[filled].astype(np.uint64) + (high[filled].astype(np.uint64) << np.uint64(32))
    keys = mix(mix(content) + (filled + 1 + band * SIGNATURES).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return keys & np.uint64(2**64 - 32) | np.uint64(band)


def sampled(shingles: np.ndarray, band: int) -> np.ndarray:
    """The part of a sorted set that its sketch is made from: all of it, or the lowest hashes of a long set."""
    if band <= WHOLE_BANDS:
        return shingles
    return shingles[: np.searchsorted(shingles, np.uint64(2**64 >> (band - WHOLE_BANDS)))]


def sketch(sample: np.ndarray) -> list[int]:
    """1,024 bits, each the parity of how many shingles hash to it.

    The bits in which two sketches differ are at most the shingles in which the
    samples differ.
    """
    bits = 64 * SKETCH_WORDS
    parity = np.bincount((sample & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(parity.astype(bool)).view(np.int64).tolist()


def prepare(texts: list[str | None], tables: dict) -> list[dict | None]:
    """Per text: set size, a 128-bit digest of the set, and signatures for the bands it can link in."""
    out: list[dict | None] = []
    for s in shingle_sets(texts, WORDS, tables):
        n = len(s)
        if not n:
            out.append({"n": 0, "same": None, "bands": []})
            continue
        bands = []
        # A linked set has at least 0.75 times this size, so it can lie one band lower.
        for band in sorted({n.bit_length() - 1, (-(-n * LINK[0] // LINK[1])).bit_length() - 1}):
            keys, sample = signatures(s, band), sampled(s, band)
            bands.append({"band": band, "lower": band < n.bit_length() - 1, "sampled": len(sample),
                          "keys": keys.view(np.int64), **dict(zip(_WORDS, sketch(sample)))})
        same = np.array([s.sum(dtype=np.uint64), mix(s + np.uint64(n)).sum(dtype=np.uint64)])
        out.append({"n": n, "same": same.tobytes(), "bands": bands})
    return out


def _difference(a: str, b: str) -> tuple[Column, Column]:
    """The least number of shingles in which two samples differ, and the likely number."""
    bits = sum((F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in _WORDS[1:]),
               F.bit_count(F.col(f"{a}.b0").bitwiseXOR(F.col(f"{b}.b0"))))
    half = 32.0 * SKETCH_WORDS
    return bits, -half * F.log(1 - F.least(bits, F.lit(half - 1)) / half)


def _linkable(a: str, b: str) -> Column:
    """Whether two sketches allow a link.

    Linked sets differ in at most a seventh of their joint size. For sets that
    are sketched whole this rules out no link; for samples of longer sets, seven
    standard deviations are added for what differs by chance.
    """
    least, likely = _difference(a, b)
    most = (F.col(f"{a}.sampled") + F.col(f"{b}.sampled")) / 7.0
    return F.when(F.col(f"{a}.band") <= WHOLE_BANDS, least <= most).otherwise(likely <= most + 7 * F.sqrt(most))


def _likely_linked(a: str, b: str) -> Column:
    """Whether two sketches suggest a link."""
    return _difference(a, b)[1] <= (F.col(f"{a}.sampled") + F.col(f"{b}.sampled")) / 7.0


def _components(links: DataFrame, name: str) -> DataFrame:
    """(id, ``name``): the smallest id that links reach, for ids that have a link."""
    edges = links.toDF("src", "dst")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("name"))
    return connected_components(nodes, edges).withColumnsRenamed({"name": "id", "component": name})


def _pairs_across(holders: DataFrame, sketches: DataFrame, groups: str, within: str | None = None) -> DataFrame:
    """Pairs that share a signature, may link, and lie in different groups (of one larger group)."""
    same = ["key"] if within is None else ["key", within]
    mixed = holders.groupBy(*same).agg(F.min(groups).alias("g0"), F.max(groups).alias("g1")).where("g0 < g1")
    apart = holders.join(mixed.select(*same), same, "left_semi").join(sketches, ["id", "band"])
    a, b = apart.alias("a"), apart.alias("b")
    on = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in same]
    # Two sets for which this is the lower band also meet in the band above.
    on += [F.col(f"a.{groups}") < F.col(f"b.{groups}"), ~(F.col("a.lower") & F.col("b.lower")), _linkable("a", "b")]
    return a.join(b, on).select(F.least("a.id", "b.id").alias("src"), F.greatest("a.id", "b.id").alias("dst")).distinct()


def near_duplicates(df: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """(id, n_shingles, component_id) per row: groups of documents linked by similar texts.

    Two documents link when their sets of five-word shingles have a Jaccard
    similarity of at least 0.75; ``component_id`` is the smallest id reachable
    by links. Identical sets are joined first, and one document stands for
    them. Null, empty and blank texts have no shingles and link with nothing.
    Rows with a null id are left out; rows that share an id are one document
    for linking and each get their row. Ids are integers. An empty table gives
    an empty result.
    """
    ship_by_value()
    checkpoint_root(df.sparkSession)

    def prepared(texts: pa.Array) -> pa.Array:
        drop_worker_tables()
        rows = prepare(texts.to_pylist(), worker_state().setdefault("powers", {}))
        return pa.array(rows, pa.struct([
            ("n", pa.int64()), ("same", pa.binary()),
            ("bands", pa.list_(pa.struct([("band", pa.int32()), ("lower", pa.bool_()), ("sampled", pa.int32()),
                                          *[(w, pa.int64()) for w in _WORDS], ("keys", pa.list_(pa.int64()))]))),
        ]))

    rows = df.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")).where("id is not null")
    sets = rows.select("id", arrow_udf(prepared, _PREPARED)("text").alias("s")).select("id", "s.*").checkpoint()

    # One document stands for all with the same set.
    copies = sets.where("n > 0").groupBy("same").agg(F.min("id").alias("rep"))
    distinct = sets.join(copies.select(F.col("rep").alias("id")), "id", "left_semi")
    sketches = distinct.select("id", F.explode("bands").alias("x")).select("id", "x.*")
    keys = sketches.select("id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last")
    sketches = sketches.drop("keys")
    # Sketches stay in their own table; a copy for every signature would take many times the room.
    band = F.col("key").bitwiseAND(31).cast("int").alias("band")
    holders = keys.join(shared.select("key", "lead"), "key").select("id", "key", "lead", band).checkpoint()

    # First each set is compared with the leading one of each signature it shares.
    near_lead = (
        holders.where("id <> lead").select("id", "lead", "band").distinct().join(sketches, ["id", "band"]).alias("a")
        .join(sketches.alias("b"), (F.col("a.lead") == F.col("b.id")) & (F.col("a.band") == F.col("b.band")))
        .where(_linkable("a", "b"))
        .select(F.col("a.lead").alias("src"), F.col("a.id").alias("dst"), _likely_linked("a", "b").alias("likely"))
        .groupBy("src", "dst").agg(F.max("likely").alias("likely")).checkpoint()
    )
    # Then sets are compared with each other only across the groups that these pairs suggest.
    suggested = _components(near_lead.where("likely").select("src", "dst"), "suggested")
    holders = holders.join(suggested, "id", "left").withColumn("suggested", F.coalesce("suggested", "id"))
    pairs = near_lead.select("src", "dst").union(_pairs_across(holders, sketches, "suggested")).distinct().checkpoint()
    members = shingle_sets_of(rows, pairs)
    links = exact_links(pairs, members).checkpoint()
    # A suggested group that exact links do not hold together is compared across its parts.
    linked = _components(links, "linked")
    holders = holders.join(linked, "id", "left").withColumn("linked", F.coalesce("linked", "id"))
    missed = _pairs_across(holders, sketches, "linked", within="suggested").join(pairs, ["src", "dst"], "left_anti")
    # A group that is linked already counts as a star around its label, which settles in fewer rounds.
    found = _components(linked.union(exact_links(missed, members).checkpoint()), "component").withColumnRenamed("id", "rep")
    return (
        sets.select("id", "n", "same").join(copies, "same", "left").join(found, "rep", "left")
        .select(F.col("id").alias(id), F.col("n").alias("n_shingles"),
                F.coalesce("component", "rep", "id").alias("component_id"))
    )


def shingle_sets_of(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """(id, set): the whole shingle sets of the documents in ``pairs``."""

    def hashes(texts: pa.Array) -> pa.Array:
        found = shingle_sets(texts.to_pylist(), WORDS, worker_state().setdefault("powers", {}))
        return pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))

    members = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return rows.join(members, "id", "left_semi").dropDuplicates(["id"]).select(
        "id", arrow_udf(hashes, "array<long>")("text").alias("set")
    ).checkpoint()


def exact_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of documents whose whole shingle sets are similar enough."""
    least, whole = LINK
    return (
        pairs.join(sets.select(F.col("id").alias("src"), F.col("set").alias("a")), "src")
        .join(sets.select(F.col("id").alias("dst"), F.col("set").alias("b")), "dst")
        .select("src", "dst", F.size("a").alias("na"), F.size("b").alias("nb"), F.size(F.array_intersect("a", "b")).alias("both"))
        .where(whole * F.col("both") >= least * (F.col("na") + F.col("nb") - F.col("both")))
        .select("src", "dst")
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set and the group of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))
