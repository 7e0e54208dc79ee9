"""Queries that pack the typed ``registry_entries`` rows into payloads and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions import udfs
from unfurl.functions.fields import string_fields
from unfurl.functions.payload import compressed, member_facts
from unfurl.operators import nesting, packing
from unfurl.operators.payload import (
    DECODED, decompress_or_null, replace_in_place, roundtrip_audit as audit_op, with_decoded,
)
from unfurl.plans.documents import object_doc, with_documents
from unfurl.session import scratch_path, small_batches
from unfurl.sources import files
from unfurl.sources.tables import read_table

PACKED_FIELDS = ("nm", "cty", "hse", "yrs", "born", "titles", "notes", "updated_at")
PACKING_SCHEMA = (
    "nm STRING, cty STRING, hse STRING, yrs STRING, born BIGINT, titles ARRAY<STRING>, "
    "notes STRING, updated_at TIMESTAMP"
)
GROUPED_FIELDS = ("entry_id",) + PACKED_FIELDS


def registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registry_entries")


def compress_column(spark: SparkSession, folder: str) -> DataFrame:
    """Compress registry notes into payloads and check their form: base64, one gzip member, size trailer."""
    df = registry(spark, folder).select("entry_id", "notes")
    packed = df.withColumn("payload", compressed(F.col("notes")))
    back = decompress_or_null(packed.select("entry_id", "notes", "payload", F.col("payload").alias("p2")), "p2", "restored")
    facts = member_facts(F.col("payload"))
    well_formed = F.col("payload").rlike("^[A-Za-z0-9+/]*={0,2}$") & (F.length("payload") % 4 == 0)
    return back.select(
        "entry_id",
        F.when(F.col("payload").isNotNull(), well_formed & F.coalesce(facts["single_member"], F.lit(False))).alias("payload_ok"),
        facts["magic"].alias("magic"),
        facts["isize"].alias("isize"),
        F.when(F.col("notes").isNotNull(), F.coalesce(F.col("restored") == F.col("notes"), F.lit(False))).alias("restored_equal"),
    )


def pack_records(spark: SparkSession, folder: str) -> DataFrame:
    """Pack eight typed registry columns into a payload per row, then extract them back with the packing schema."""
    packed = packing.pack_records(registry(spark, folder), PACKED_FIELDS, "gzip", keep=("entry_id",))
    d = with_decoded(packed, "gzip", text=True, kind=True)
    text = F.when(F.col(DECODED)["kind"] == "object", F.col(DECODED)["text"])
    doc = nesting.parse_json(text, nesting.as_type(PACKING_SCHEMA))["value"]
    return d.select(
        "entry_id",
        F.size(F.json_object_keys(text)).cast("bigint").alias("n_keys"),
        *[doc[c].alias(c) for c in PACKED_FIELDS],
    )


def roundtrip_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored realm: notes that survive compression and decompression unchanged."""
    return audit_op(registry(spark, folder).select("cty", "notes"), "notes", ["cty"])


def grouped_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """One envelope per trimmed house name, its payload a JSON array of the house's records by entry_id."""
    df = registry(small_batches(spark), folder)
    key = F.regexp_replace(F.col("hse"), r"(?U)^\s+|\s+$", "")
    return packing.pack_groups(df, key, "entry_id", GROUPED_FIELDS, key_name="hse_key", output="gzip")


GROUPED_SCHEMA = (
    "ARRAY<STRUCT<entry_id: BIGINT, nm: STRING, cty: STRING, hse: STRING, yrs: STRING, born: BIGINT, "
    "titles: ARRAY<STRING>, notes: STRING, updated_at: TIMESTAMP>>"
)


def pack_grouped_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per house: entries in its packed array, first and last entry_id, and whether the payload is one JSON array."""
    env = grouped_envelopes(spark, folder)
    d = with_decoded(env, "gzip", text=True, kind=True)
    dec = F.col(DECODED)
    ids = F.from_json(F.when(dec["kind"] == "array", dec["text"]), "array<struct<entry_id:bigint>>")
    return d.select(
        "hse_key",
        F.size(ids).cast("bigint").alias("n_entries"),
        F.element_at(ids, 1)["entry_id"].alias("min_entry_id"),
        F.element_at(ids, -1)["entry_id"].alias("max_entry_id"),
        F.coalesce(dec["kind"] == "array", F.lit(False)).alias("payload_ok"),
    )


def unpack_array_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Expand per-house array payloads back into one typed row per record."""
    env = grouped_envelopes(spark, folder)
    nested = nesting.extract_nested(env, "gzip", "records", schema=GROUPED_SCHEMA, on_error="null")
    return nested.select("hse_key", F.explode("records").alias("r")).select(
        "hse_key", "r.entry_id", "r.nm", "r.born", "r.titles", "r.updated_at"
    )


def sink_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write all registry rows, then overwrite the folder with even entry_ids only, and read it back.

    Writing a plan that reads the folder back into it is refused before
    anything is deleted.
    """
    path = scratch_path(spark, "overwrite")
    df = registry(spark, folder).select("entry_id", "nm")
    files.write_parquet(df, path)
    files.write_parquet(df.where(F.col("entry_id") % 2 == 0), path)
    try:
        files.write_parquet(spark.read.parquet(path), path)
    except files.UnsafeOutputPath:
        pass
    else:
        raise AssertionError("overwriting a folder with a read of itself was not refused")
    return spark.read.parquet(path)


#: Document keys that outside partners must not see.
PRIVATE_KEYS = ("notes", "spouses")


def redact_payloads(df: DataFrame, column: str = "gzip", names=PRIVATE_KEYS) -> DataFrame:
    """Rewrite each payload without some top-level keys, in any letter case; other values stay digit for digit.

    Payloads that hold no JSON object cannot be checked and become null.
    """
    docs = with_documents(df, column)
    return replace_in_place(docs, column, compressed(udfs.without_keys(object_doc(docs), names)), column).select(*df.columns)


def share_redacted_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed for outside partners as envelope files without private keys, and read the documents back."""
    env = read_table(spark, folder, "envelopes")
    path = scratch_path(spark, "shared_feed")
    files.write_json(redact_payloads(env), path, single_file=False)
    back = with_documents(spark.read.schema(env.schema).options(**files.JSON_TIME_OPTIONS).json(path))
    keys = F.transform(udfs.object_entries(F.col("doc"), values=False), lambda e: e["key"])
    return back.select(
        "env_id", "received_at", "nm", "doc", F.array_sort(F.array_distinct(keys)).alias("keys"),
        string_fields(F.col("doc"), ["nm"])["nm"].alias("doc_nm"),
    )
