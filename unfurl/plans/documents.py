"""Queries over the documents inside envelope payloads: nesting, schemas and profiles.

A document is "usable" when its payload has status ok (decodes to exactly
one JSON value). Typed reads use ``from_json``; profiles of keys and JSON
kinds use the small ``object_entries`` helper, whose output Spark then
explodes and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.functions import udfs
from unfurl.functions.fields import (
    array_items,
    array_length,
    integer_value,
    is_respelled,
    object_field,
    string_value,
    value_text,
    variant_fields,
)
from unfurl.functions.payload import status_of
from unfurl.functions.times import utc_date
from unfurl.operators import nesting
from unfurl.operators.payload import DECODED, with_decoded
from unfurl.session import exact_names
from unfurl.sources.tables import read_table


def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "envelopes")


def registered_ddl(spark: SparkSession, folder: str, version: int, doc_kind: str = "ruler") -> str:
    """The DDL registered for (doc_kind, version) in payload_schemas."""
    row = (
        read_table(spark, folder, "payload_schemas")
        .where((F.col("doc_kind") == doc_kind) & (F.col("version") == version))
        .select("ddl")
        .first()
    )
    if row is None:
        raise ValueError(f"no {doc_kind} schema registered for version {version}")
    return row["ddl"]


def with_documents(df: DataFrame, column: str = "gzip") -> DataFrame:
    """Add ``status``, ``kind`` and ``doc``: the text of documents with status ok, else null."""
    d = with_decoded(df, column, text=True, kind=True)
    dec = F.col(DECODED)
    return (
        d.withColumn("status", status_of(dec))
        .withColumn("kind", dec["kind"])
        .withColumn("doc", F.when(dec["kind"].isNotNull(), dec["text"]))
        .drop(DECODED)
    )


def doc_strings(df: DataFrame, names, column: str = "gzip") -> DataFrame:
    """``df`` plus ``doc_<name>``: each named top-level value of the usable object document, when a JSON string."""
    from unfurl.functions.fields import string_fields

    docs = with_documents(df, column)
    fields = string_fields(object_doc(docs), names)
    return docs.select(*df.columns, *[fields[n].alias(f"doc_{n}") for n in names])


def object_doc(df: DataFrame) -> Column:
    """The document text when it is a JSON object, else null (after ``with_documents``)."""
    return F.when(F.col("kind") == "object", F.col("doc"))


# ---------------------------------------------------------------- nesting


def extract_nested(spark: SparkSession, folder: str) -> DataFrame:
    """The envelope table with gzip replaced in place by its parsed document (inferred schema)."""
    return nesting.extract_nested(envelopes(exact_names(spark), folder), "gzip", "extractedJson", on_error="null")


def extract_nested_given_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The envelope table extracted with the registered ruler version 3 schema; no inference pass."""
    ddl = registered_ddl(spark, folder, 3)
    return nesting.extract_nested(envelopes(spark, folder), "gzip", "extractedJson", schema=ddl, on_error="null")


def _type_rows(spark: SparkSession, dtype) -> DataFrame:
    rows = nesting.schema_rows(dtype, "") if isinstance(dtype, T.StructType) else []
    return spark.createDataFrame([(p, t) for _, p, t, _ in rows], "path string, data_type string")


def infer_payload_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Merged payload schema, one row per field path."""
    dtype = nesting.infer_payload_schema(envelopes(spark, folder), "gzip")
    return _type_rows(spark, dtype)


def infer_payload_schema_sampled(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int | None = 17
) -> DataFrame:
    """Payload schema inferred from a Bernoulli sample of rows, for a cheaper pass over a huge feed."""
    sample = envelopes(spark, folder).select("gzip").sample(withReplacement=False, fraction=fraction, seed=seed)
    return _type_rows(spark, nesting.infer_payload_schema(sample, "gzip"))


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run: source and destination schemas of extracting the envelope table; writes nothing."""
    src = envelopes(exact_names(spark), folder)
    dest = nesting.extract_nested(src, "gzip", "extractedJson", on_error="null")
    rows = nesting.schema_rows(src.schema, "source") + nesting.schema_rows(dest.schema, "dest")
    return nesting.schema_frame(spark, rows)


def parse_nested_json(spark: SparkSession, folder: str) -> DataFrame:
    """Documents parsed with the registered ruler version 2 schema, read field by field."""
    dtype = nesting.as_type(registered_ddl(spark, folder, 2))
    df = with_documents(envelopes(spark, folder).select("env_id", "received_at", "gzip"))
    p = nesting.parse_json(object_doc(df), dtype)["value"]
    return df.select(
        "env_id", "received_at",
        p["nm"].alias("nm"), p["hse"].alias("hse"), p["yrs"].alias("yrs"),
        p["born"].alias("born"), p["v"].alias("v"), p["titles"].alias("titles"),
    )


def assemble_nested_json(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document per envelope with the payload's document embedded as a JSON value."""
    df = envelopes(spark, folder).select("env_id", "cty", "nm", "yrs", "gzip")
    out = nesting.assemble_nested_json(df, "gzip", keep=("env_id", "cty", "nm", "yrs"))
    return out.select("env_id", "doc")


# ---------------------------------------------------------------- fields and profiles


def payload_field_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored realm: envelopes, usable object documents, titles held and range of integer birth years."""
    df = with_documents(envelopes(spark, folder).select("cty", "gzip"))
    # One JVM parse per document (VARIANT fields keep JSON kinds exact); the
    # parsed struct is its own column so later expressions do not re-parse.
    parsed = df.select(
        "cty", object_doc(df).isNotNull().alias("has_doc"),
        variant_fields(object_doc(df), ["titles", "born"]).alias("p"),
    )
    values = parsed.select(
        "cty", "has_doc",
        array_length(F.col("p.titles")).alias("n_titles"),
        integer_value(F.col("p.born")).alias("born"),
    )
    return values.groupBy("cty").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("has_doc").alias("n_doc"),
        F.coalesce(F.sum("n_titles"), F.lit(0)).cast("bigint").alias("sum_titles"),
        F.min("born").alias("min_born"),
        F.max("born").alias("max_born"),
    )


TEXT_FIELDS = ["nm", "cty", "hse", "yrs", "born"]
FLAT_FIELDS = [*TEXT_FIELDS, "v", "titles", "spouses", "notes"]


def flatten_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each envelope's object document flattened into plain top-level columns."""
    df = with_documents(envelopes(spark, folder).select("env_id", "received_at", "cty", "nm", "gzip"))
    parsed = df.select(
        "env_id", "received_at", "cty", "nm", object_doc(df).alias("obj"), object_doc(df).isNotNull().alias("has_doc"),
        variant_fields(object_doc(df), FLAT_FIELDS).alias("p"),
    )

    def f(name: str) -> Column:
        return F.col(f"p.{name}")

    # Only documents that hold a number of another spelling go through Python again.
    respelled = reduce(Column.__or__, [is_respelled(f(c)) for c in TEXT_FIELDS])
    parsed = parsed.withColumn("numbers", udfs.number_texts(F.when(respelled, F.col("obj")), TEXT_FIELDS))
    doc_v = (
        F.when(~F.col("has_doc"), F.lit(None).cast("bigint"))
        .when(f("v").isNull(), F.lit(1).cast("bigint"))
        .otherwise(integer_value(f("v")))
    )
    return parsed.select(
        "env_id", "received_at", "cty", "nm",
        *[F.when(is_respelled(f(c)), F.col(f"numbers.{c}")).otherwise(value_text(f(c))).alias(f"doc_{c}") for c in TEXT_FIELDS],
        doc_v.alias("doc_v"),
        array_length(f("titles")).alias("n_titles"),
        array_length(f("spouses")).alias("n_spouses"),
        F.length(string_value(f("notes"))).cast("bigint").alias("notes_chars"),
    )


def explode_titles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each usable document's titles array, with its position."""
    df = with_documents(envelopes(spark, folder).select("env_id", "received_at", "gzip"))
    parsed = df.select("env_id", "received_at", variant_fields(object_doc(df), ["titles"]).alias("p"))
    items = parsed.select("env_id", "received_at", F.posexplode(array_items(F.col("p.titles"))).alias("pos", "t"))
    return items.select(
        "env_id", "received_at", F.col("pos").cast("int").alias("pos"), string_value(F.col("t")).alias("title")
    )


def explode_spouses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each usable document's spouses array, with its nm and yrs."""
    df = with_documents(envelopes(spark, folder).select("env_id", "received_at", "gzip"))
    parsed = df.select("env_id", "received_at", variant_fields(object_doc(df), ["spouses"]).alias("p"))
    items = parsed.select("env_id", "received_at", F.posexplode(array_items(F.col("p.spouses"))).alias("pos", "s"))
    return items.select(
        "env_id", "received_at", F.col("pos").cast("int").alias("pos"),
        string_value(object_field(F.col("s"), "nm")).alias("spouse_nm"),
        string_value(object_field(F.col("s"), "yrs")).alias("spouse_yrs"),
    )


def _doc_entries(spark: SparkSession, folder: str, *cols: str, canon: bool = False, values: bool = True) -> DataFrame:
    df = with_documents(envelopes(spark, folder).select(*cols, "gzip"))
    return df.withColumn("entries", udfs.object_entries(object_doc(df), canon=canon, values=values))


def _doc_keys(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Usable object documents with ``keys`` (distinct top-level keys) and ``v`` (declared version), in the JVM."""
    df = with_documents(envelopes(spark, folder).select(*cols, "gzip"))
    obj = object_doc(df)
    parsed = df.where(obj.isNotNull()).select(
        *cols, "doc", F.array_distinct(F.json_object_keys("doc")).alias("keys"),
        variant_fields(F.col("doc"), ["v"]).alias("p"),
    )
    return parsed.select(*cols, "doc", "keys", declared_version(F.col("p.v")).alias("v"))


def declared_version(v: Column) -> Column:
    """A document's version: its integer v, 1 when v is absent, null when v is not an integer."""
    return F.when(v.isNull(), F.lit(1).cast("bigint")).otherwise(integer_value(v))


def field_presence_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level key of usable object documents: how many hold it, by JSON kind, and its share."""
    df = _doc_entries(spark, folder, values=False)
    # One pass: every document also contributes a marker entry (null key) that counts the documents.
    marker = F.array(F.struct(
        F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("string").alias("fine"), F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("string").alias("canon"),
    ))
    e = df.select(F.explode(F.when(F.col("entries").isNotNull(), F.concat(marker, F.col("entries")))).alias("e"))
    per_key = e.groupBy(F.col("e.key").alias("key")).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("e.fine") == "string").alias("n_string"),
        F.count_if(F.col("e.fine") == "integer").alias("n_integer"),
        F.count_if(F.col("e.fine") == "fraction").alias("n_fraction"),
        F.count_if(F.col("e.fine") == "object").alias("n_object"),
        F.count_if(F.col("e.fine") == "array").alias("n_array"),
        F.count_if(F.col("e.fine") == "boolean").alias("n_bool"),
        F.count_if(F.col("e.fine") == "null").alias("n_null"),
    )
    # The aggregate has one row per distinct key, so a global window over it is small.
    total = F.max(F.when(F.col("key").isNull(), F.col("n_docs"))).over(Window.partitionBy())
    return per_key.withColumn("share", F.col("n_docs") / total).where(F.col("key").isNotNull())


def schema_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC receive day and top-level key: documents holding it, and whether the key is new that day."""
    df = _doc_keys(spark, folder, "received_at")
    per_day = df.select(
        utc_date(F.col("received_at")).alias("received_date"), F.explode("keys").alias("key")
    ).groupBy("received_date", "key").agg(F.count(F.lit(1)).alias("n_docs"))
    # One row per (day, key) here, so the window per key is small.
    first = F.min("received_date").over(Window.partitionBy("key"))
    return per_day.withColumn("first_seen", F.col("received_date") == first)


def payload_key_case_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Usable object documents with a top-level key holding a letter that changes under lower-casing."""
    df = _doc_keys(spark, folder, "env_id", "received_at")
    upper = F.array_sort(F.filter(F.col("keys"), lambda k: udf_lower_differs(k)))
    return df.select(
        "env_id", "received_at", upper.alias("keys"), F.size("keys").cast("bigint").alias("n_keys")
    ).where(F.size("keys") > 0)


def udf_lower_differs(k: Column) -> Column:
    """True when lower-casing changes the key (Spark's lower() is Unicode-aware)."""
    return F.lower(k) != k


def schema_conformance_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Check each usable object document against the registered schema of its declared version."""
    docs = _doc_keys(spark, folder, "env_id", "received_at")
    registry = ruler_schemas(spark, folder)
    specs = {version: dtype.jsonValue() for version, (_, dtype) in registry.items()}
    table = spark.createDataFrame(
        [(version, sid, [f.name for f in dtype.fields]) for version, (sid, dtype) in registry.items()],
        "version bigint, schema_id int, field_names array<string>",
    )
    # The registry is checked to be small in ruler_schemas, so it is broadcast.
    joined = docs.join(F.broadcast(table), docs["v"] == table["version"], "left")
    extra = F.when(
        F.col("schema_id").isNotNull(),
        F.array_sort(F.filter(F.col("keys"), lambda k: ~F.array_contains(F.col("field_names"), k))),
    )
    ok = udfs.conforms_to_version(F.col("doc"), F.col("v"), specs)
    return joined.select(
        "env_id", "received_at", "v", "schema_id",
        extra.alias("extra_keys"),
        F.when(F.col("schema_id").isNotNull(), (F.size(extra) == 0) & F.coalesce(ok, F.lit(False))).alias("conforms"),
    )


MAX_REGISTERED_SCHEMAS = 10_000


def ruler_schemas(spark: SparkSession, folder: str) -> dict:
    """version -> (schema_id, StructType) for the registered ruler schemas.

    The registry is a small dimension table; its size is checked before it
    is brought to the driver.
    """
    reg = read_table(spark, folder, "payload_schemas").where(F.col("doc_kind") == "ruler")
    n = reg.count()
    if n > MAX_REGISTERED_SCHEMAS:
        raise ValueError(f"payload_schemas holds {n} ruler rows; expected a small registry")
    return {
        int(r["version"]): (int(r["schema_id"]), nesting.as_type(r["ddl"]))
        for r in reg.select("version", "schema_id", "ddl").collect()
    }


def parse_with_registered_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each document with the schema registered for its own version; expose the common fields."""
    df = with_documents(envelopes(spark, folder).select("env_id", "received_at", "gzip"))
    docs = df.select(
        "env_id", "received_at", object_doc(df).alias("obj"), variant_fields(object_doc(df), ["v"]).alias("p")
    ).select("env_id", "received_at", "obj", F.when(F.col("obj").isNotNull(), declared_version(F.col("p.v"))).alias("v"))
    versions = [(version, dtype) for version, (_, dtype) in ruler_schemas(spark, folder).items()]
    wanted = ("nm", "hse", "yrs", "born")
    cols = {c: F.lit(None).cast("string") for c in wanted}
    n_titles = F.lit(None).cast("int")
    for version, dtype in versions:
        parsed = nesting.parse_json(F.when(F.col("v") == version, F.col("obj")), dtype)["value"]
        names = {f.name: f for f in dtype.fields}
        for c in wanted:
            if c in names:
                cols[c] = F.when(F.col("v") == version, parsed[c].cast("string")).otherwise(cols[c])
        if "titles" in names:
            n_titles = F.when(F.col("v") == version, F.size(parsed["titles"])).otherwise(n_titles)
    n_titles = F.when(n_titles >= 0, n_titles)
    return docs.select(
        "env_id", "received_at", "v", *[cols[c].alias(c) for c in wanted], n_titles.cast("int").alias("n_titles")
    )


def repack_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Usable documents rewritten in RFC 8785 canonical form and recompressed; the new payload is checked."""
    df = with_documents(envelopes(spark, folder).select("env_id", "received_at", "gzip"))
    out = df.withColumn("new", udfs.repacked(F.col("doc")))
    return out.select("env_id", "received_at", F.col("new.canonical"), F.col("new.restored").alias("payload_ok"))


def quarantine_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Split envelopes into a clean nested table and a quarantine; return the quarantine as written."""
    from unfurl.operators import quality
    from unfurl.session import scratch_path

    base = scratch_path(spark, "quarantine")
    quality.write_split(envelopes(exact_names(spark), folder), f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def payload_schema_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared document version (v, 1 when absent, null when not an integer): usable documents and receive range."""
    docs = _doc_keys(spark, folder, "env_id", "received_at")
    return docs.groupBy("v").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_distinct("env_id").alias("n_ids"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
