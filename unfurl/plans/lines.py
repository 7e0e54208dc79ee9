"""Queries over the raw lines of the second feed (``envelope_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions import udfs
from unfurl.operators import nesting
from unfurl.operators.payload import DECODED, with_decoded
from unfurl.plans.documents import registered_ddl
from unfurl.sources.lines import envelope_fields, line_class, payload_of, text_of
from unfurl.sources.tables import read_table


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "envelope_lines")


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that are neither blank nor exactly one JSON object, with their file and position."""
    df = lines(spark, folder)
    return df.where(line_class(F.col("line")) == "malformed").select("file_name", "line_no", "line")


def envelope_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level key of record lines: how many hold it, by JSON kind, and first and last arrival."""
    df = lines(spark, folder).select("line", "arrived_at")
    e = df.select("arrived_at", F.explode(udfs.object_entries(F.col("line"))).alias("e"))

    def n(kind: str):
        return F.count_if(F.col("e.kind") == kind)

    return e.groupBy(F.col("e.key").alias("key")).agg(
        F.count(F.lit(1)).alias("n"),
        n("string").alias("n_string"), n("number").alias("n_number"), n("object").alias("n_object"),
        n("array").alias("n_array"), n("boolean").alias("n_bool"), n("null").alias("n_null"),
        F.min("arrived_at").alias("first_arrived"), F.max("arrived_at").alias("last_arrived"),
    )


def _documents(df: DataFrame) -> DataFrame:
    """Add ``payload_doc`` (the gzip string's document when it is one JSON object) and ``hse_doc``."""
    fields = envelope_fields(F.col("line"))
    base = df.withColumn("__f", fields).withColumn("__payload", payload_of(F.col("__f")))
    d = with_decoded(base, "__payload", text=True, kind=True)
    dec = F.col(DECODED)
    hse = F.col("__f")["hse"]
    return d.withColumn("payload_doc", F.when(dec["kind"] == "object", dec["text"])).withColumn(
        "hse_doc", F.when(F.schema_of_variant(hse).startswith("OBJECT"), F.to_json(hse))
    ).drop(DECODED)


def unify_nested_and_compressed(spark: SparkSession, folder: str) -> DataFrame:
    """One typed document per record line, from its compressed payload or else its already nested hse object."""
    ddl = registered_ddl(spark, folder, 3)
    dtype = nesting.as_type(ddl)
    df = lines(spark, folder).where(line_class(F.col("line")) == "record").select("file_name", "line_no", "line")
    d = _documents(df)
    origin = F.when(F.col("payload_doc").isNotNull(), F.lit("payload")).when(
        F.col("hse_doc").isNotNull(), F.lit("nested")
    ).otherwise(F.lit("none"))
    doc = nesting.parse_json(F.coalesce("payload_doc", "hse_doc"), dtype)["value"]
    return d.select(
        "file_name", "line_no", origin.alias("origin"),
        doc["nm"].alias("doc_nm"), doc["hse"].alias("doc_hse"), doc["born"].alias("doc_born"), doc["v"].alias("doc_v"),
    )


def extract_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds as one nested table with provenance (source, ref) and the payload's document fields."""
    dtype = nesting.as_type(registered_ddl(spark, folder, 3))
    env = read_table(spark, folder, "envelopes").select(
        F.lit("envelopes").alias("source"), F.col("env_id").cast("string").alias("ref"),
        "cty", "nm", "yrs", F.col("gzip").alias("__payload"),
    )
    ln = lines(spark, folder).where(line_class(F.col("line")) == "record").withColumn("__f", envelope_fields(F.col("line")))
    ln = ln.select(
        F.lit("envelope_lines").alias("source"),
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("ref"),
        text_of(F.col("__f")["cty"]).alias("cty"), text_of(F.col("__f")["nm"]).alias("nm"),
        text_of(F.col("__f")["yrs"]).alias("yrs"), payload_of(F.col("__f")).alias("__payload"),
    )
    both = env.unionByName(ln)
    d = with_decoded(both, "__payload", text=True, kind=True)
    dec = F.col(DECODED)
    doc = nesting.parse_json(F.when(dec["kind"] == "object", dec["text"]), dtype)["value"]
    return d.select(
        "source", "ref", "cty", "nm", "yrs",
        doc["nm"].alias("doc_nm"), doc["hse"].alias("doc_hse"), doc["v"].alias("doc_v"),
    )
