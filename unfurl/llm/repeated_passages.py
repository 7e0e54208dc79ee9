"""Removes long passages that occur more than once anywhere in a corpus.

A passage of the given length is repeated when the same bytes also start
somewhere else. To let equal passages meet, each is filed under its anchor:
the substring of 128 bytes in it that hashes lowest. Neighbouring passages mostly
have their anchor in the same place and travel together as one context of less
than twice the length. Contexts that occur twice are repeated as a whole. Where
different contexts share an anchor, a Burrows-Wheeler transform of their text
tells which passages in them repeat (see ``prefix_intervals``).

Contexts are sorted in buckets of bounded size. An anchor with too much text for
one bucket, such as a phrase in a third of all documents, has its passages
counted one by one in a distributed aggregate, which finds the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.udfs import arrow_udf, ship_by_value
from unfurl.llm.bpe import worker_state
from unfurl.llm.prefix_intervals import repeated_starts
from unfurl.llm.shingles import mix, powers
from unfurl.session import checkpoint_root, scratch_path
from unfurl.sources.tables import read_table

#: Bytes of a passage, and of the substring it is filed under.
LENGTH = 400
ANCHOR = 128
#: Text that is sorted together, which needs about 60 times its size in memory.
BUCKET_BYTES = 2 << 20

#: Texts are hashed in slices of this size; positions within them take so many bits.
_SLICE = 1 << 18
_PLACE_BITS = np.uint64(20)
_BASE = 0x9E3779B97F4A7C15
_PARTS = "array<struct<start:long,end:long>>"


class RollingHash:
    """Hashes of any substrings of one text, equal for equal substrings of any texts."""

    def __init__(self, data: np.ndarray):
        tables = worker_state().setdefault("rolling", {})
        if tables.get("size", 0) <= len(data):
            size = max(len(data) + 1, 2 * _SLICE)
            tables.update(size=size, up=powers(_BASE, size), down=powers(pow(_BASE, -1, 2**64), size))
        letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        self.down = tables["down"]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * tables["up"][: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def all_of(self, length: int) -> np.ndarray:
        """The hashes of all substrings of one length."""
        found = self.sums[length:] - self.sums[:-length]
        return mix(found * self.down[: len(found)])


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in each run of ``width`` values."""
    filled = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    behind = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1].ravel()
    ahead = np.minimum.accumulate(filled, axis=1).ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def contexts(texts: list[bytes], length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (text, start, size, anchor, content) of the contexts that hold all passages of the texts."""
    pieces: list[bytes] = []
    owners: list[tuple[int, int]] = []
    held = 0
    for k, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, _SLICE):
            pieces.append(text[offset : offset + _SLICE + length - 1])
            owners.append((k, offset))
            held += len(pieces[-1])
            if held >= _SLICE:
                yield _contexts(pieces, np.array(owners), length, anchor)
                pieces, owners, held = [], [], 0
    if pieces:
        yield _contexts(pieces, np.array(owners), length, anchor)


def _contexts(pieces: list[bytes], owners: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    data, sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces])
    hashes = RollingHash(data)
    grams = hashes.all_of(anchor)
    # The place takes the low bits, so the leftmost of equal substrings is chosen.
    ranked = grams >> _PLACE_BITS << _PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
    chosen = window_minima(ranked, length - anchor + 1) & np.uint64((1 << int(_PLACE_BITS)) - 1)
    ends = np.cumsum(sizes)
    starts = np.flatnonzero(np.arange(len(chosen)) + length <= np.repeat(ends, sizes)[: len(chosen)])
    chosen = chosen[starts].astype(np.int64)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    last = np.append(first[1:], len(starts)) - 1
    begin, end = starts[first], starts[last] + length
    piece = np.searchsorted(ends, begin, "right")
    return (owners[piece, 0], owners[piece, 1] + begin - (ends - sizes)[piece], end - begin,
            grams[chosen[first]].view(np.int64), hashes(begin, end).view(np.int64))


def repeated_parts(texts: list[bytes], wanted: np.ndarray, length: int) -> Iterator[tuple[int, list[dict]]]:
    """Per wanted text, the parts covered by passages that also start elsewhere in these texts."""
    # Neither of the two bytes added here occurs in UTF-8.
    data = np.frombuffer(b"\xff".join(texts) + b"\xfe", np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    starts = np.flatnonzero(repeated_starts(data, length))
    owner = np.searchsorted(begins, starts, "right") - 1
    inside = wanted[owner] & (starts + length <= (begins + sizes)[owner])
    yield from _runs(owner[inside], (starts - begins[owner])[inside], length)


def _runs(owner: np.ndarray, starts: np.ndarray, length: int) -> Iterator[tuple[int, list[dict]]]:
    if not len(starts):
        return
    new_owner = np.append(True, owner[1:] != owner[:-1])
    first = np.flatnonzero(new_owner | np.append(True, np.diff(starts) != 1))
    last = np.append(first[1:], len(starts)) - 1
    parts = [{"start": a, "end": b} for a, b in zip(starts[first].tolist(), (starts[last] + length).tolist())]
    groups = np.append(np.flatnonzero(new_owner[first]), len(first)).tolist()
    for a, b in zip(groups, groups[1:]):
        yield int(owner[first[a]]), parts[a:b]


def cut_out(text: bytes, parts: list[dict]) -> tuple[list[dict], bytes]:
    """The parts united into the fewest spans, and the text without them."""
    spans: list[dict] = []
    for part in sorted(parts, key=lambda p: p["start"]):
        if spans and part["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], part["end"])
        else:
            spans.append(dict(part))
    cuts = [0, *(edge for s in spans for edge in (s["start"], s["end"])), len(text)]
    return spans, b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def _find_contexts(length: int, anchor: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() for t in batch.column("text")]
            for owner, *columns in contexts(texts, length, anchor):
                kept = batch.select(["id", "row"]).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, *map(pa.array, columns)], ["id", "row", "at", "size", "anchor", "content"]
                )

    return find


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, cuts in zip(batch.column("text"), batch.column("cuts")):
            whole, rows = text.as_buffer(), pa.RecordBatch.from_struct_array(cuts.values)
            parts = [whole[a : a + n].to_pybytes() for a, n in zip(rows["at"].to_pylist(), rows["size"].to_pylist())]
            yield rows.drop_columns(["at", "size"]).append_column("part", pa.array(parts, pa.binary()))


def _sort_bucket(length: int):
    def search(table: pa.Table) -> pa.Table:
        wanted = ~table["again"].to_numpy(zero_copy_only=False)
        found = list(repeated_parts([p.as_buffer().to_pybytes() for p in table["part"]], wanted, length))
        kept = table.select(["anchor", "content"]).take(pa.array([k for k, _ in found], pa.int64()))
        parts = pa.array([p for _, p in found], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return kept.append_column("parts", parts)

    return search


def _hash_passages(length: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, part in enumerate(batch.column("part")):
                data = np.frombuffer(part.as_buffer(), np.uint8)
                # Two hashes with different letters, 128 bits together.
                one, two = RollingHash(data).all_of(length), RollingHash(data ^ 0xFF).all_of(length)
                row = batch.select(["anchor", "content", "again"]).take(pa.array(np.full(len(one), k)))
                yield pa.RecordBatch.from_arrays(
                    [*row.columns, *map(pa.array, (np.arange(len(one)), one.view(np.int64), two.view(np.int64)))],
                    ["anchor", "content", "again", "start", "one", "two"],
                )

    return hashed


def remove_repeated_passages(
    df: DataFrame, text: str = "text", id: str = "doc_id", length: int = LENGTH, anchor: int = ANCHOR,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add ``spans`` and ``kept``: the bytes of repeated passages, and the text without them.

    Texts count as UTF-8 bytes. A byte belongs to a span when a string of
    ``length`` bytes that covers it also starts anywhere else, in the same text
    or another; all copies go, the first one too. ``kept`` is binary, because a
    span can end inside a character.

    Null and empty texts have no spans and keep no bytes, and texts shorter than
    ``length`` stay whole. Repeated rows are copies of each other. Ids may be
    null or repeat. Very long texts are hashed in slices. Other columns pass
    through; existing ones named ``spans`` or ``kept`` are replaced.
    """
    ship_by_value()
    spark = df.sparkSession
    checkpoint_root(spark)
    key, body = F.col(f"`{id}`"), F.col(f"`{text}`").cast("binary")
    keys = [key.alias("id"), F.xxhash64(key, body).alias("row")]
    texts = df.select(*keys, body.alias("text")).where(F.octet_length("text") >= length)

    def of_same_row(a: str, b: str) -> Column:
        return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.row") == F.col(f"{b}.row"))

    path = scratch_path(spark, "contexts")
    columns = f"id {df.select(key).schema[0].dataType.simpleString()}, row long, at long, size long, anchor long, content long"
    texts.mapInArrow(_find_contexts(length, anchor), columns).write.parquet(path)
    places = spark.read.parquet(path)

    # Most anchors occur once and need no further look. Stored apart, the others are shuffled
    # anew for the join, which lets Spark split an anchor that many texts share.
    path = scratch_path(spark, "shared")
    places.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("content") < F.max("content")).alias("mixed")
    ).where("n > 1").select("anchor", "mixed").write.parquet(path)
    places = places.join(spark.read.parquet(path), "anchor").checkpoint()
    distinct = places.groupBy("anchor", "content").agg(
        (F.count("*") > 1).alias("again"), F.first("mixed").alias("mixed"), F.min(F.struct("id", "row", "at", "size")).alias("e")
    ).checkpoint()
    mixed = distinct.where("mixed")
    heavy = mixed.groupBy("anchor").agg(F.sum("e.size").alias("bytes")).where(F.col("bytes") > bucket_bytes)
    mixed = mixed.join(heavy.select("anchor", F.lit(True).alias("heavy")), "anchor", "left")

    cuts = F.struct("e.at", "e.size", "anchor", "content", "again", F.coalesce("heavy", F.lit(False)).alias("heavy"))
    wanted = mixed.groupBy("e.id", "e.row").agg(F.collect_list(cuts).alias("cuts"))
    path = scratch_path(spark, "parts")
    wanted.alias("w").join(texts.alias("t"), of_same_row("w", "t")).select("t.text", "w.cuts").mapInArrow(
        _cut_contexts, "anchor long, content long, again boolean, heavy boolean, part binary"
    ).write.parquet(path)
    parts = spark.read.parquet(path)

    total = parts.where("not heavy").agg(F.sum(F.octet_length("part"))).first()[0] or 0
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(total // bucket_bytes + 1))
    result = f"anchor long, content long, parts {_PARTS}"
    sorted_ = parts.where("not heavy").drop("heavy").groupBy(bucket).applyInArrow(_sort_bucket(length), result)
    passages = parts.where("heavy").mapInArrow(
        _hash_passages(length), "anchor long, content long, again boolean, start long, one long, two long"
    )
    repeated = passages.groupBy("one", "two").count().where("count > 1")
    span = F.struct("start", (F.col("start") + length).alias("end"))
    counted = passages.where("not again").join(repeated, ["one", "two"], "left_semi").groupBy("anchor", "content").agg(
        F.collect_list(span).alias("parts")
    )
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("e.size").alias("end")))
    found = distinct.where("again").select("anchor", "content", whole.alias("parts")).union(sorted_).union(counted)

    moved = F.transform("parts", lambda p: F.struct((p.start + F.col("at")).alias("start"), (p.end + F.col("at")).alias("end")))
    spans = places.join(found, ["anchor", "content"]).groupBy("id", "row").agg(F.flatten(F.collect_list(moved)).alias("parts"))

    def cut(bodies: pa.Array, lists: pa.Array) -> pa.Array:
        rows = [cut_out(b.as_py() or b"", p.as_py() or []) for b, p in zip(bodies, lists)]
        return pa.array([{"spans": s, "kept": k} for s, k in rows], pa.struct(
            [("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]
        ))

    done = df.select(F.struct("*").alias("all"), *keys, body.alias("text")).alias("d").join(spans.alias("s"), of_same_row("d", "s"), "left")
    others = [F.col(f"all.`{c}`") for c in df.columns if c.lower() not in ("spans", "kept")]
    return done.select("all", arrow_udf(cut, f"struct<spans:{_PARTS},kept:binary>")("d.text", "s.parts").alias("out")).select(
        *others, "out.spans", "out.kept"
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it is repeated passages, and a digest of the rest."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return remove_repeated_passages(documents).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
