"""Exact top-k search by integer inner product over a bit-sliced index.

Each quantised attribute is stored as bitmaps, one per binary digit, with one
bit per row. A query's scores for all rows are added up with bitmap arithmetic,
which leaves the scores as bitmaps too. The top rows are then selected from the
most significant digit downwards; rows that tie at the boundary are resolved by
id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm.vector_cells import search_in_cells
from unfurl.sources.tables import read_table

SCALE = 256
#: Vectors with a quantised component of this size or more get slices of their own, made from unbounded integers.
LARGE = 2**52
#: The highest score that is told; no inner product of doubles reaches 2**BITS.
LAST, BITS = 2**63 - 1, 2200


def quantise(vectors: np.ndarray) -> np.ndarray:
    """floor(256 * x) of every component, as unbounded integers where 64 bits may not do."""
    if np.abs(vectors).max(initial=0) < LARGE / SCALE:
        return np.floor(vectors * SCALE).astype(np.int64)
    # From 2**52 on, every double is a whole number.
    whole = [int(x) * SCALE if abs(x) >= 2**52 else int(np.floor(x * SCALE)) for x in vectors.ravel().tolist()]
    return np.array(whole, object).reshape(vectors.shape)


def bitmaps(values: np.ndarray) -> list[np.ndarray]:
    """One bitmap per binary digit of non-negative integers, lowest first."""
    digits = int(values.max(initial=0)).bit_length()
    padded = np.zeros(-(-len(values) // 64) * 64, values.dtype)
    padded[: len(values)] = values
    return [np.packbits((padded >> d & 1).astype(bool)).view(np.uint64) for d in range(digits)]


def add_up(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """The sum of bitmaps that are grouped by their digit, as one bitmap per digit."""
    out, digit = [], 0
    while any(columns.values()):
        held = columns.pop(digit, [])
        carries = columns.setdefault(digit + 1, [])
        while len(held) > 2:
            a, b, c = held.pop(), held.pop(), held.pop()
            either = a ^ b
            held.insert(0, either ^ c)
            carries.append((a & b) | (either & c))
        if len(held) == 2:
            carries.append(held[0] & held[1])
            held = [held[0] ^ held[1]]
        out.append(held[0] if held else None)
        digit += 1
    return out


def select_top(digits: list[np.ndarray], rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the rows surely among the top k, and of those that tie for the places left."""
    sure, tied = np.zeros_like(rows), rows
    for digit in reversed(digits):
        high = tied & digit if digit is not None else np.zeros_like(rows)
        found = int(np.bitwise_count(sure | high).sum())
        if found > k:
            tied = high
        else:
            sure, tied = sure | high, tied & ~high
    return sure, tied


def rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8)))


def top_products(df: DataFrame, is_query: Column, k: int = 5, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): each query's k highest integer inner products, highest first.

    Components x count as floor(256 * x). Ties go to the smaller id, and a
    query's own id is left out. Null vectors and those with a null or non-finite
    component take no part. Products beyond 64 bits are ranked by their exact
    value and told as the nearest of -(2**63 - 1) and 2**63 - 1. With fewer
    candidates than k, all are returned; an empty table gives an empty result.
    """

    def best(query_ids, queries, ids, vectors):
        low, high = vectors.min(0), vectors.max(0)
        up = [bitmaps(c) for c in (vectors - low).T]
        down = [bitmaps(c) for c in (high - vectors).T]
        everyone = bitmaps(np.ones(len(ids), np.int64))[0]
        out = [[], [], []]
        for query_id, query in zip(query_ids, queries):
            # A negative factor times a value is the factor's size times the distance from the
            # highest value, less a constant; so every addend is non-negative.
            columns: dict[int, list[np.ndarray]] = {}
            for d, factor in enumerate(query.tolist()):
                slices = up[d] if factor > 0 else down[d]
                size = abs(factor)
                while size:
                    shift = (size & -size).bit_length() - 1
                    for digit, bitmap in enumerate(slices):
                        columns.setdefault(shift + digit, []).append(bitmap)
                    size &= size - 1
            rows = everyone
            own = np.flatnonzero(ids == query_id)
            if len(own):
                mask = np.ones(len(everyone) * 64, bool)
                mask[own] = False
                rows = everyone & np.packbits(mask).view(np.uint64)
            sure, tied = select_top(add_up(columns), rows, k)
            at = rows_of(sure)
            at = np.concatenate([at, rows_of(tied)[: k - len(at)]])
            out[0].append(np.full(len(at), query_id))
            out[1].append(ids[at])
            out[2].append(vectors[at].astype(object) @ query.astype(object))
        return [np.concatenate(x) if x else np.empty(0, np.int64) for x in out]

    def in_slices(query_ids, queries, ids, vectors):
        large = np.abs(vectors).max(1) >= LARGE / SCALE
        asked = [quantise(q) for q in queries]
        found = [best(query_ids, asked, ids[part], quantise(vectors[part])) for part in (~large, large) if part.any()]
        query_id, id, score = (np.concatenate(x) for x in zip(*found))
        within = [(2**BITS - s).to_bytes(BITS // 8 + 1) if abs(s) >= LAST else None for s in score]
        return query_id, id, np.array([max(-LAST, min(LAST, s)) for s in score], np.int64), within

    return search_in_cells(df, is_query, in_slices, "long", k, id, vector)


def top_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five highest integer inner products with others."""
    return top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
