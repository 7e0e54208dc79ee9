"""Routing rows by payload health: a clean nested table and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unfurl.functions import udfs
from unfurl.functions.payload import BAD_STATUSES, compressed
from unfurl.operators import nesting
from unfurl.operators.payload import payload_status
from unfurl.sources import files

CLEAN_STATUSES = ("ok", "null_payload")


def split_by_payload(df: DataFrame, column: str = "gzip", output: str = "extractedJson", schema=None):
    """(clean, quarantine) DataFrames; every input row lands in exactly one.

    Rows whose payload is usable (status ok) or absent (null) form the clean
    table, extracted like ``nesting.extract_nested``. All others keep their
    original columns, payload exactly as received, plus ``status``.
    """
    routed = payload_status(df, column)
    clean_in = routed.where(F.col("status").isin(*CLEAN_STATUSES)).select(*[F.col(f"`{c}`") for c in df.columns])
    quarantine = routed.where(~F.col("status").isin(*CLEAN_STATUSES)).select(
        *[F.col(f"`{c}`") for c in df.columns], "status"
    )
    clean = nesting.extract_nested(clean_in, column, output, schema=schema, on_error="null")
    return clean, quarantine


def write_split(df: DataFrame, clean_path: str, quarantine_path: str, column: str = "gzip", schema=None) -> None:
    """Write the clean nested table and the quarantine as Parquet folders (overwriting)."""
    clean, quarantine = split_by_payload(df, column, schema=schema)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    clean.write.mode("overwrite").parquet(clean_path)


def write_rescued(df: DataFrame, path: str, column: str = "gzip") -> None:
    """Write the rows with an unusable payload as JSON-lines envelopes, rescued ones apart from the rest.

    Rows whose document is still whole go to ``outcome=rescued`` with a sound
    payload, all others unchanged to ``outcome=unusable``; each folder is divided by
    ``rejected_as``, the status that kept the payload out. One pass writes both.
    """
    rejected = payload_status(df, column).where(F.col("status").isin(*BAD_STATUSES))
    found = rejected.withColumn("__doc", udfs.rescued_object(F.col(f"`{column}`")))
    rows = found.select(
        *[F.coalesce(compressed(F.col("__doc")), F.col(f"`{c}`")).alias(c) if c == column else F.col(f"`{c}`") for c in df.columns],
        F.when(F.col("__doc").isNull(), "unusable").otherwise("rescued").alias("outcome"),
        F.col("status").alias("rejected_as"),
    )
    rows.write.partitionBy("outcome", "rejected_as").options(**files.NO_MARKERS, **files.JSON_TIME_OPTIONS).json(path)
