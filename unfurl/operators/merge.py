"""Upserting batches into a stored current table keyed by record id.

The store is a folder of numbered parts. ``table=000008`` holds the whole table
after eight batches, one row per key; ``changes=000009`` holds the newest row
per key of the ninth batch alone. The current table is the latest whole
table merged with the changes after it. A batch writes its changes only,
until they are as large as the table; then it writes the whole table anew. So
all parts together stay within a few times the table's size, however many
batches there are.

A part counts only once its write has committed (Spark's ``_SUCCESS``
marker), so a batch that fails midway leaves the table as it was and can simply
be rerun. Re-applying a batch yields the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl import session
from unfurl.operators.versions import latest_per_key


def committed_parts(spark: SparkSession, store: str) -> list[str]:
    """The parts that make up the current table: its latest whole copy, if any, and the changes after it."""
    numbered = []
    for name in session.list_names(spark, store):
        kind, _, number = name.partition("=")
        if kind in ("table", "changes"):
            numbered.append((int(number), kind == "table", name))
    parts = []
    for _, whole, name in sorted(numbered, reverse=True):
        if session.exists(spark, f"{store}/{name}/_SUCCESS"):
            parts.insert(0, name)
            if whole:
                break
    return parts


def _merged(spark: SparkSession, store: str, parts: list[str], key: str, order) -> DataFrame:
    rows = spark.read.parquet(*[f"{store}/{name}" for name in parts])
    return rows if len(parts) == 1 else latest_per_key(rows, key, order, versions_col=None)


def current(spark: SparkSession, store: str, key: str, order) -> DataFrame | None:
    """The current table, one row per key, or None when no batch has been merged."""
    parts = committed_parts(spark, store)
    return _merged(spark, store, parts, key, order) if parts else None


def upsert(spark: SparkSession, store: str, batch: DataFrame, key: str, order) -> None:
    """Merge ``batch`` into the store; a key's row is replaced only by one greater in ``order``."""
    parts = committed_parts(spark, store)
    number = int(parts[-1].partition("=")[2]) + 1 if parts else 1
    newest = latest_per_key(batch, key, order, versions_col=None)
    if not parts:
        return _write(newest, f"{store}/table={number:06d}")
    _write(newest, f"{store}/changes={number:06d}")
    parts.append(f"changes={number:06d}")
    table, *changes = [session.folder_bytes(spark, f"{store}/{name}") for name in parts]
    if sum(changes) >= table:
        _write(_merged(spark, store, parts, key, order), f"{store}/table={number:06d}")


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)
