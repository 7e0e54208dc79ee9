"""Queries over extracts that are written and then put to further use."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.functions.times import utc_date
from unfurl.operators import combine, nesting, quality
from unfurl.plans.documents import with_documents
from unfurl.session import exact_names, scratch_path
from unfurl.sources import files
from unfurl.sources.tables import read_table

#: The document fields of the combined table that its users read.
COMBINED_FIELDS = "hse STRING, born STRING, v BIGINT, titles ARRAY<STRING>, spouses ARRAY<STRUCT<nm: STRING, yrs: STRING>>"

#: So many small daily jobs run at the same time.
PARALLEL_DAYS = 8


def combine_daily_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each UTC receive date on its own, then combine the outputs into one stored table and read it.

    Every day's documents get the type that they alone suggest, as in a daily job.
    """
    spark = exact_names(spark)
    env = read_table(spark, folder, "envelopes")
    base = scratch_path(spark, "daily")
    dated = env.withColumn("received_date", utc_date(F.col("received_at")))
    files.write_parquet(dated.hint("rebalance", "received_date"), f"{base}/batches", partition_by="received_date")
    batches = spark.read.schema(dated.schema).parquet(f"{base}/batches")
    days = [r["received_date"] for r in batches.select("received_date").distinct().collect()]

    def extract(day) -> str:
        path = f"{base}/extracts/{day}"
        combine.write_extract(batches.where(F.col("received_date") == F.lit(day)).drop("received_date"), path)
        return path

    with ThreadPoolExecutor(PARALLEL_DAYS) as pool:
        # Without any rows, one empty extract stands for all days.
        extracts = list(pool.map(extract, days or [None]))
    files.write_parquet(combine.combine_extracts(spark, extracts), f"{base}/combined")
    back = spark.read.parquet(f"{base}/combined")
    doc = combine.retyped(F.col("extractedJson"), back.schema["extractedJson"].dataType, nesting.as_type(COMBINED_FIELDS))
    fields = ("hse", "born", "v", "titles", "spouses")
    return back.select("env_id", "received_at", doc.alias("doc")).select(
        "env_id", "received_at", *[F.col(f"doc.{name}").alias(f"doc_{name}") for name in fields]
    )


def recover_damaged_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver documents again that are still whole inside unusable payloads; one row per unusable payload."""
    env = read_table(spark, folder, "envelopes")
    path = scratch_path(spark, "recovered")
    quality.write_rescued(env, path)
    schema = T.StructType([*env.schema, T.StructField("outcome", T.StringType()), T.StructField("rejected_as", T.StringType())])
    back = with_documents(spark.read.schema(schema).options(**files.JSON_TIME_OPTIONS).json(path))
    return back.select("env_id", "received_at", F.col("rejected_as").alias("status"), "doc")
