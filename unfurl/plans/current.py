"""Keeping a current nested table of records, and the packing job that feeds the extract job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl import job
from unfurl.functions.times import utc_date
from unfurl.operators import merge, nesting, packing
from unfurl.plans.documents import registered_ddl
from unfurl.plans.packing import PACKED_FIELDS, PACKING_SCHEMA
from unfurl.session import scratch_path
from unfurl.sources import files
from unfurl.sources.tables import read_table

ORDER = ("received_at", "src_file", "gzip")


def merge_into_current(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert envelope batches, one per UTC receive date in date order, into a stored current table.

    Documents are decoded and parsed once for all batches into a staged
    table partitioned by receive date; each daily merge then reads only its
    date's folder (partition pruning) and runs no Python.
    """
    ddl = registered_ddl(spark, folder, 3)
    env = read_table(spark, folder, "envelopes")
    staged_path = scratch_path(spark, "batches")
    staged = _batch(env, ddl).withColumn("received_date", utc_date(F.col("received_at")))
    # Dates are brought together for few files per folder, and a large date is split over tasks.
    files.write_parquet(staged.hint("rebalance", "received_date"), staged_path, partition_by="received_date")
    batches = spark.read.parquet(staged_path)
    days = [r["received_date"] for r in batches.select("received_date").distinct().orderBy("received_date").collect()]
    store = scratch_path(spark, "current")
    # Applying the last batch again must leave the table as it is.
    for d in [*days, *days[-1:]]:
        batch = batches.where(F.col("received_date") == F.lit(d)).drop("received_date")
        merge.upsert(spark, store, batch, "env_id", ORDER)
    cur = merge.current(spark, store, "env_id", ORDER)
    return cur.select(
        "env_id", "src_file", "received_at",
        F.col("doc.nm").alias("doc_nm"), F.col("doc.hse").alias("doc_hse"), F.col("doc.yrs").alias("doc_yrs"),
    )


def _batch(rows: DataFrame, ddl: str) -> DataFrame:
    """Batch rows with the payload kept (it breaks ties) and the document parsed leniently."""
    keep = rows.withColumn("doc_payload", F.col("gzip"))
    nested = nesting.extract_nested(keep, "doc_payload", "doc", schema=ddl, on_error="null")
    return nested.select("env_id", "src_file", "received_at", "gzip", "cty", "nm", "yrs", "sent_at", "doc")


def pack_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack registry rows into envelopes, write them as JSON lines, and run the extract job over that folder."""
    reg = read_table(spark, folder, "registry_entries")
    env = packing.pack_records(reg, PACKED_FIELDS, "gzip", keep=("entry_id", "cty", "nm", "yrs"))
    src = scratch_path(spark, "packed")
    files.write_json(env, src, single_file=False)
    dest = scratch_path(spark, "unpacked")
    result = job.extract_job(spark, src, dest, "parquet", payload_schema=PACKING_SCHEMA)
    back = job.read_output(spark, result)
    return back.select("entry_id", *[F.col(f"extractedJson.{c}").alias(c) for c in PACKED_FIELDS])
