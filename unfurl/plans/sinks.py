"""Queries that write the extracted envelope table and read it back.

Each run writes to a fresh folder under the session's checkpoint folder
(shared storage on a cluster) and returns what the folder holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.times import utc_date
from unfurl.operators import nesting
from unfurl.session import exact_names, scratch_path
from unfurl.sources import files
from unfurl.sources.tables import read_table


def extracted(spark: SparkSession, folder: str) -> DataFrame:
    """The nested table; what it is written to must be read through its own session, which tells names apart by case."""
    return nesting.extract_nested(read_table(exact_names(spark), folder, "envelopes"), "gzip", "extractedJson", on_error="null")


def _json_round_trip(spark: SparkSession, folder: str, single_file: bool):
    df = extracted(spark, folder)
    path = scratch_path(spark, "json")
    files.write_json(df, path, single_file=single_file)
    back = df.sparkSession.read.schema(df.schema).options(**files.JSON_TIME_OPTIONS).json(path)
    return back.select(
        "env_id", "received_at", "nm", "cty",
        F.col("extractedJson.nm").alias("doc_nm"), F.col("extractedJson.titles").alias("doc_titles"),
    ), path


def sink_json_single_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write the extracted table as exactly one JSON-lines part file and read it back."""
    back, path = _json_round_trip(spark, folder, single_file=True)
    return back.withColumn("part_files", F.lit(len(files.data_files(spark, path))).cast("bigint"))


def sink_json_parallel(spark: SparkSession, folder: str) -> DataFrame:
    """Write the extracted table as JSON lines from every task in parallel and read it back."""
    back, _ = _json_round_trip(spark, folder, single_file=False)
    return back


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the extracted table as Parquet (nested types kept) and read the nested fields back."""
    df = extracted(spark, folder)
    path = scratch_path(spark, "parquet")
    files.write_parquet(df, path)
    back = df.sparkSession.read.parquet(path)
    return back.select(
        "env_id", "received_at",
        F.col("extractedJson.hse").alias("doc_hse"), F.col("extractedJson.v").alias("doc_v"),
        F.col("extractedJson.titles").alias("doc_titles"), F.col("extractedJson.spouses").alias("doc_spouses"),
    )


def sink_parquet_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Write the extracted table as Parquet in received_date=YYYY-MM-DD folders; count rows per folder."""
    df = extracted(spark, folder).withColumn("received_date", utc_date(F.col("received_at")))
    path = scratch_path(spark, "by_day")
    files.write_parquet(df.hint("rebalance", "received_date"), path, partition_by="received_date")
    back = df.sparkSession.read.parquet(path)
    return back.groupBy("received_date").agg(
        F.count(F.lit(1)).alias("n"), F.count("extractedJson").alias("n_doc")
    )


def sink_no_marker_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the extracted table as JSON and as Parquet; report rows read back and marker files left."""
    df = extracted(spark, folder)
    base = scratch_path(spark, "markers")
    files.write_json(df, f"{base}/json", single_file=False)
    files.write_parquet(df, f"{base}/parquet")
    n_json = df.sparkSession.read.schema(df.schema).json(f"{base}/json").count()
    n_parquet = df.sparkSession.read.parquet(f"{base}/parquet").count()
    rows = [
        ("json", n_json, len(files.marker_files(spark, f"{base}/json"))),
        ("parquet", n_parquet, len(files.marker_files(spark, f"{base}/parquet"))),
    ]
    return spark.createDataFrame(rows, "fmt string, n bigint, markers bigint")
