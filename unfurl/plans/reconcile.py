"""Queries that hold the feed's documents against what people reviewed and what the registry says."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unfurl.functions import udfs
from unfurl.plans.documents import doc_strings, with_documents
from unfurl.plans.houses import current_records
from unfurl.session import checkpoint_root
from unfurl.sources.tables import read_table


def outdated_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Each review with the record version its reviewer saw, and whether the document has changed since.

    Documents are compared as JSON values, and unusable payloads are all alike.
    outdated is null when no version had arrived before the review.
    """
    reviews = read_table(spark, folder, "review_labels").select("label_id", "env_id", "reviewed_at")
    env = read_table(spark, folder, "envelopes").select("env_id", "received_at", "src_file", "gzip")
    # Of versions that came at the same time one counts, so copies are gone before documents are decoded.
    newest = env.join(reviews, "env_id", "left_semi").groupBy("env_id", "received_at").agg(
        F.max(F.struct("src_file", "gzip")).alias("v")
    )
    docs = with_documents(newest.select("env_id", "received_at", "v.*"))
    version = F.struct("received_at", "src_file", F.sha2(udfs.json_value_key(F.col("doc")), 256).alias("doc"))
    events = docs.select("env_id", F.col("received_at").alias("at"), version.alias("seen")).unionByName(
        reviews.withColumnRenamed("reviewed_at", "at"), allowMissingColumns=True
    )
    record = Window.partitionBy("env_id")
    # A version that came at the very moment of the review was seen.
    so_far = record.orderBy("at", F.col("label_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    seen = events.select(
        "label_id", "env_id", F.last("seen", ignorenulls=True).over(so_far).alias("seen"), F.max("seen").over(record).alias("now")
    ).where(F.col("label_id").isNotNull())
    return seen.select(
        "label_id", "env_id", F.col("seen.received_at").alias("seen_received_at"), F.col("seen.src_file").alias("seen_src_file"),
        F.when(F.col("seen").isNotNull(), ~F.col("seen.doc").eqNullSafe(F.col("now.doc"))).alias("outdated"),
    )


def reconcile_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry entries and current documents, each with how many of the other describe the same ruler.

    They correspond when name and realm match; n_agree counts those with the same
    years. Only counts per ruler are joined, never entries with documents.
    """
    checkpoint_root(spark)
    keys = ["nm", "cty", "yrs"]
    docs = doc_strings(current_records(spark, folder).select("env_id", "gzip"), keys).dropna(subset=[f"doc_{k}" for k in keys])
    feed = docs.select(F.lit("feed").alias("source"), F.col("env_id").alias("id"), *[F.col(f"doc_{k}").alias(k) for k in keys])
    entries = read_table(spark, folder, "registry_entries").select(F.lit("registry").alias("source"), F.col("entry_id").alias("id"), *keys)
    rulers = entries.dropna(subset=keys).union(feed).select(
        "source", "id", udfs.name_key(F.col("nm")).alias("nm"), udfs.name_key(F.col("cty")).alias("cty"),
        F.regexp_replace("yrs", r"(?U)[\s\x1c-\x1f]+", "").alias("yrs"),
    ).checkpoint()
    sources = ["registry", "feed"]
    agree = rulers.groupBy(keys).agg(*[F.count_if(F.col("source") == s).alias(f"{s}_agree") for s in sources])
    match = agree.groupBy("nm", "cty").agg(*[F.sum(f"{s}_agree").alias(f"{s}_match") for s in sources])
    counted = rulers.join(agree.join(match, ["nm", "cty"]), keys)
    other = lambda n: F.when(F.col("source") == "feed", F.col(f"registry_{n}")).otherwise(F.col(f"feed_{n}"))
    outcome = F.when(other("match") == 0, "absent").when(other("agree") > 0, "confirmed").otherwise("contradicted")
    incomplete = entries.where(" or ".join(f"{k} is null" for k in keys))
    none = F.lit(0).cast("bigint")
    return counted.select(
        "source", "id", outcome.alias("outcome"), other("match").alias("n_matches"), other("agree").alias("n_agree")
    ).union(incomplete.select("source", "id", F.lit("incomplete"), none, none))
