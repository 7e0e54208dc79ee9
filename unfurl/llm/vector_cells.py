"""Pairing a set of query vectors with all vectors, in cells of bounded size.

Queries and candidates are dealt into blocks by a hash of their ids. Each pair
of a query block and a candidate block is one cell, which finds the cell's best
candidates; a last aggregate keeps the best of all cells. No block grows with
the table, only their number does.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unfurl.functions.udfs import ship_by_value

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 16_384


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a cell's side, sorted by id."""
    ids = table["id"].to_numpy()
    flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], flat.reshape(len(ids), -1)[order]


def search_in_cells(
    df: DataFrame,
    is_query: Column,
    best: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple],
    score_type: str,
    k: int,
    id: str,
    vector: str,
) -> DataFrame:
    """(query_id, rank, id, score): the k best candidates of each query, ties to smaller ids.

    ``best`` gets query ids, query vectors, candidate ids and candidate vectors
    of a cell and returns arrays of query id, candidate id and score. It may add
    a list of bytes that order candidates of the same score, lowest first.
    Vectors meet only vectors of the same length; rows with a null id, a null
    vector or a component that is null or not finite take no part.
    """
    ship_by_value()
    values = F.col(f"`{vector}`").cast("array<double>")
    usable = df.select(F.col(f"`{id}`").cast("long").alias("id"), values.alias("v"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & (F.size("v") > 0)
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    asked, total = usable.agg(F.count_if("asks"), F.count(F.lit(1))).first()
    sides = []
    for rows, own, blocks, other, others in (
        (usable.where("asks"), "qb", -(-asked // QUERY_BLOCK), "cb", -(-total // CANDIDATE_BLOCK)),
        (usable, "cb", -(-total // CANDIDATE_BLOCK), "qb", -(-asked // QUERY_BLOCK)),
    ):
        dealt = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))))
        every = F.explode(F.sequence(F.lit(0), F.lit(max(1, others) - 1)).cast("array<long>"))
        sides.append(dealt.withColumn(other, every).select(F.size("v").alias("dim"), "qb", "cb", "id", "v"))

    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()),
                        ("score", pa.int64() if score_type == "long" else pa.float64()),
                        ("within", pa.binary())])

    def cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return schema.empty_table()
        columns = list(best(*matrix(queries), *matrix(candidates)))
        if len(columns) < len(schema):
            columns.append(pa.nulls(len(columns[0]), pa.binary()))
        return pa.table(columns, schema=schema)

    keys = ["dim", "qb", "cb"]
    found = sides[0].groupBy(*keys).cogroup(sides[1].groupBy(*keys)).applyInArrow(
        cell, f"query_id long, id long, score {score_type}, within binary"
    )
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("worse"), "within", "id", "score")))
    return (
        found.groupBy("query_id").agg(F.slice(ordered, 1, k).alias("top"))
        .select("query_id", F.posexplode("top").alias("at", "x"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("x.id").alias(id), F.col("x.score").alias("score"))
    )
