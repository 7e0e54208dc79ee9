"""Queries comparing the names and fields on the envelope with those inside its document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions import udfs
from unfurl.functions.fields import string_fields
from unfurl.operators import graph
from unfurl.plans.documents import doc_strings, with_documents
from unfurl.sources.tables import read_table


def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "envelopes")


def outer_inner_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes whose document names a different ruler than the envelope (NFKC, case-folded, trimmed)."""
    env = envelopes(spark, folder).select("env_id", "received_at", "nm", "gzip").where(F.col("nm").isNotNull())
    docs = doc_strings(env, ["nm"]).where(F.col("doc_nm").isNotNull())
    return docs.where(udfs.name_key(F.col("nm")) != udfs.name_key(F.col("doc_nm"))).select(
        "env_id", "received_at", F.col("nm").alias("outer_nm"), F.col("doc_nm").alias("inner_nm")
    )


def outer_inner_agreement_by_realm(spark: SparkSession, folder: str) -> DataFrame:
    """Per realm (trimmed, lower-cased outer cty): rows, usable documents, and agreement of nm, cty and yrs."""
    env = envelopes(spark, folder).select("cty", "nm", "yrs", "gzip")

    def agree(c: str):
        return (
            F.col(c).isNotNull() & F.col(f"doc_{c}").isNotNull()
            & (udfs.name_key(F.col(c)) == udfs.name_key(F.col(f"doc_{c}")))
        )

    has_doc = F.col("__kind") == "object"
    d = with_documents(env).select("cty", "nm", "yrs", F.col("kind").alias("__kind"), "doc")
    f = string_fields(F.when(F.col("__kind") == "object", F.col("doc")), ["nm", "cty", "yrs"])
    d = d.select("cty", "nm", "yrs", "__kind", *[f[n].alias(f"doc_{n}") for n in ("nm", "cty", "yrs")])
    realm = F.lower(F.regexp_replace(F.col("cty"), r"(?U)^\s+|\s+$", ""))
    flags = d.select(
        realm.alias("realm"),
        has_doc.alias("has_doc"),
        *[(has_doc & agree(c)).alias(f"agree_{c}") for c in ("nm", "cty", "yrs")],
    )
    return flags.groupBy("realm").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("has_doc").alias("n_doc"),
        F.count_if("agree_nm").alias("agree_nm"),
        F.count_if("agree_cty").alias("agree_cty"),
        F.count_if("agree_yrs").alias("agree_yrs"),
    )


def name_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of ruler names linked by envelopes whose document uses another name."""
    env = envelopes(spark, folder).select("nm", "gzip")
    docs = doc_strings(env, ["nm"])
    keyed = docs.select(
        udfs.name_key(F.col("nm")).alias("a"), udfs.name_key(F.col("doc_nm")).alias("b")
    ).select(
        F.when(F.col("a") != "", F.col("a")).alias("a"), F.when(F.col("b") != "", F.col("b")).alias("b")
    )
    nodes = keyed.select(F.col("a").alias("name")).union(keyed.select(F.col("b").alias("name"))).where(
        F.col("name").isNotNull()
    ).distinct()
    edges = keyed.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    labels = graph.connected_components(nodes, edges.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("name", "component", "size")
