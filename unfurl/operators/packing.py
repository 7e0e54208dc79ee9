"""Packing typed rows into payloads: the inverse of extraction.

``pack_records`` makes one payload per row. ``pack_groups`` makes one
payload per group holding a JSON array of the group's records in key order;
it range-partitions by (group, order key) so a hot group is spread over many
tasks, each task compresses its slice into gzip members, and the members are
joined in order. Joined gzip members are one valid gzip stream, so no task
ever holds a whole group's rows.
"""

from __future__ import annotations

import gzip as _gzip

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unfurl.functions.payload import compressed
from unfurl.functions.udfs import ship_by_value
from unfurl.sources.files import JSON_TIME_OPTIONS

# to_json options that make packing lossless: nulls written as null,
# timestamps as ISO-8601 UTC with six fraction digits.
PACK_JSON_OPTIONS = {"ignoreNullFields": "false", **JSON_TIME_OPTIONS}


def record_json(columns) -> Column:
    """Compact JSON object of the given columns, nulls kept, timestamps in microseconds UTC."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), PACK_JSON_OPTIONS)


def pack_records(df: DataFrame, columns, output: str = "gzip", keep=()) -> DataFrame:
    """Keep ``keep`` and add ``output``: the chosen columns as a JSON object, UTF-8, gzip, base64."""
    return df.select(*[F.col(c) for c in keep], compressed(record_json(columns)).alias(output))


def _member(text: str) -> bytes:
    return _gzip.compress(text.encode("utf-8"), compresslevel=6, mtime=0)


def pack_groups(
    df: DataFrame,
    key: Column,
    order: str,
    columns,
    key_name: str = "group_key",
    output: str = "gzip",
    chunk_rows: int = 5000,
) -> DataFrame:
    """One payload per non-null key: a JSON array of the group's records ordered by ``order``."""
    ship_by_value()
    spark = df.sparkSession
    rows = df.where(key.isNotNull()).select(
        key.alias("__k"), F.col(order).alias("__o"), record_json(columns).alias("__j")
    )
    n = max(spark.sparkContext.defaultParallelism, 1)
    ranged = rows.repartitionByRange(n, "__k", "__o").sortWithinPartitions("__k", "__o")

    def chunks(batches):
        key_now, first, buf = None, None, []

        def flush():
            return {"__k": key_now, "__first": first, "__n": len(buf), "member": _member(",".join(buf))}

        out = []
        for pdf in batches:
            for k, o, j in zip(pdf["__k"], pdf["__o"], pdf["__j"]):
                if buf and (k != key_now or len(buf) >= chunk_rows):
                    out.append(flush())
                    buf = []
                if not buf:
                    key_now, first = k, o
                buf.append(j)
            if out:
                yield pd.DataFrame(out)
                out = []
        if buf:
            yield pd.DataFrame([flush()])

    members = ranged.mapInPandas(chunks, "__k string, __first bigint, __n bigint, member binary")
    opening, separator, closing = _member("["), _member(","), _member("]")
    grouped = members.groupBy("__k").agg(F.array_sort(F.collect_list(F.struct("__first", "member"))).alias("ms"))
    body = F.aggregate(
        F.col("ms"),
        F.lit(b"").cast("binary"),
        lambda acc, m: F.when(F.length(acc) == 0, m["member"]).otherwise(F.concat(acc, F.lit(separator), m["member"])),
    )
    payload = F.translate(F.base64(F.concat(F.lit(opening), body, F.lit(closing))), "\r\n", "")
    return grouped.select(F.col("__k").alias(key_name), payload.alias(output))
