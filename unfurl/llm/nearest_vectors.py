"""Nearest vectors by cosine, found through randomly rotated one-bit codes.

Unit vectors are rotated at random and stored as one sign bit per dimension
with one correction scalar. Packed bits and a four-bit form of the query give
an estimate of each inner product and a bound on its error; only vectors whose
bound reaches the best ones are compared exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm.vector_cells import search_in_cells
from unfurl.sources.tables import read_table

#: Standard deviations of the estimate's error that the bound allows for.
DEVIATIONS = 4.0
QUERY_BITS = 4


def rotation(dim: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def one_bit_codes(unit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated vectors, and each vector's inner product with its code."""
    turned = unit @ turn
    fit = np.abs(turned).sum(1) / np.sqrt(unit.shape[1])
    return np.packbits(turned > 0, axis=1), fit


def estimates(query: np.ndarray, codes: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of a rotated unit query with the coded vectors, and error bounds."""
    dim = len(query)
    low, step = query.min(), max(np.ptp(query) / ((1 << QUERY_BITS) - 1), 1e-12)
    levels = np.rint((query - low) / step).astype(np.uint8)
    # The sum of the query over the code's one bits, from one population count per query bit.
    ones = sum(np.bitwise_count(codes & np.packbits(levels >> b & 1)).sum(1, dtype=np.int64) << b for b in range(QUERY_BITS))
    size = np.bitwise_count(codes).sum(1, dtype=np.int64)
    over_ones = low * size + step * ones
    total = low * dim + step * int(levels.sum())
    estimate = (2 * over_ones - total) / np.sqrt(dim) / fit
    spread = np.sqrt(np.maximum(0, 1 - fit**2)) / fit / np.sqrt(max(1, dim - 1))
    return estimate, DEVIATIONS * spread + step * np.sqrt(dim) / 2 / fit / np.sqrt(dim)


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors with their largest component near 1, so that no square is lost; powers of two leave cosines exact."""
    _, power = np.frexp(np.abs(vectors).max(1))
    return np.ldexp(vectors, -power[:, None])


def nearest(df: DataFrame, is_query: Column, k: int = 5, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): each query's k nearest other rows by cosine, nearest first.

    ``score`` is the exact cosine of the original vectors in double precision;
    ties go to the smaller id. A query's own id is never its neighbour. Zero
    vectors, null vectors and those with a null or non-finite component take no
    part. With fewer candidates than k, all are returned; an empty table gives
    an empty result.
    """

    def best(query_ids, queries, ids, vectors):
        turn = rotation(vectors.shape[1])
        queries, vectors = scaled(queries), scaled(vectors)
        lengths = np.linalg.norm(vectors, axis=1)
        ids, vectors, lengths = ids[lengths > 0], vectors[lengths > 0], lengths[lengths > 0]
        codes, fit = one_bit_codes(vectors / lengths[:, None], turn)
        out = [[], [], []]
        for query_id, query in zip(query_ids, queries):
            length = np.linalg.norm(query)
            if not length:
                continue
            estimate, error = estimates(query / length @ turn, codes, fit)
            other = ids != query_id
            sure = (estimate - error)[other]
            if not len(sure):
                continue
            least = np.partition(sure, -k)[-k] if len(sure) > k else -np.inf
            at = np.flatnonzero(other & (estimate + error >= least))
            score = (vectors[at] * query).sum(1) / (lengths[at] * length)
            first = np.lexsort((ids[at], -score))[:k]
            out[0].append(np.full(len(first), query_id))
            out[1].append(ids[at][first])
            out[2].append(score[first])
        return [np.concatenate(x) if x else np.empty(0, t) for x, t in zip(out, (np.int64, np.int64, float))]

    return search_in_cells(df, is_query, best, "double", k, id, vector)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five nearest others by cosine."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
