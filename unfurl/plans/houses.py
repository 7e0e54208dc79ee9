"""Queries joining the houses named inside documents to the ``houses`` dimension table.

``houses`` is a small, fixed dimension (its row count is checked before it
is broadcast). House names match after trimming, collapsing white space and
Unicode case folding on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions import udfs
from unfurl.operators import versions
from unfurl.operators.intervals import count_overlaps
from unfurl.plans.documents import doc_strings
from unfurl.session import checkpoint_root
from unfurl.sources.tables import read_table

REIGN_PATTERN = r"^\s*(\d{1,4})\s*-\s*(\d{1,4})\s*$"


def houses(spark: SparkSession, folder: str) -> DataFrame:
    """The houses table with its match key; Spark picks the join by the table's size."""
    return read_table(spark, folder, "houses").select(
        "house_id", "house_name", "realm",
        udfs.house_key(F.col("house_name")).alias("house_key"),
        udfs.casefold(F.col("realm")).alias("realm_fold"),
    )


def current_records(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every record (see latest_envelope_per_id)."""
    return versions.latest_per_key(read_table(spark, folder, "envelopes"))


def records_per_house(spark: SparkSession, folder: str) -> DataFrame:
    """Per house (all houses, even without records): current records naming it, and those whose realm agrees."""
    recs = doc_strings(current_records(spark, folder).select("env_id", "cty", "gzip"), ["hse"])
    keyed = recs.where(F.col("doc_hse").isNotNull()).select(
        udfs.house_key(F.col("doc_hse")).alias("house_key"),
        udfs.realm_key(F.col("cty")).alias("realm_key"),
    )
    h = houses(spark, folder)
    matched = keyed.join(h, "house_key").groupBy("house_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("realm_key") == F.col("realm_fold")).alias("n_realm_match"),
    )
    return h.join(matched, "house_id", "left").select(
        "house_id", "house_name", "realm",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_realm_match", F.lit(0)).cast("bigint").alias("n_realm_match"),
    )


def unknown_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised house names found in documents that match no known house."""
    env = read_table(spark, folder, "envelopes").select("env_id", "gzip")
    recs = doc_strings(env, ["hse"]).where(F.col("doc_hse").isNotNull())
    keyed = recs.select("env_id", udfs.house_key(F.col("doc_hse")).alias("hse_norm"))
    unknown = keyed.join(houses(spark, folder), keyed["hse_norm"] == F.col("house_key"), "left_anti")
    return unknown.groupBy("hse_norm").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("env_id").alias("n_ids")
    )


def reign_length_by_house(spark: SparkSession, folder: str) -> DataFrame:
    """Per known house: reigns (yrs like 1102-1127) of its current records, and their mean, least and greatest length."""
    recs = doc_strings(current_records(spark, folder).select("env_id", "gzip"), ["hse", "yrs"])
    start = F.regexp_extract(F.col("doc_yrs"), REIGN_PATTERN, 1)
    end = F.regexp_extract(F.col("doc_yrs"), REIGN_PATTERN, 2)
    reigns = recs.where(F.col("doc_hse").isNotNull() & F.col("doc_yrs").rlike(REIGN_PATTERN)).select(
        udfs.house_key(F.col("doc_hse")).alias("house_key"),
        (end.cast("bigint") - start.cast("bigint")).alias("len"),
    )
    return reigns.join(houses(spark, folder), "house_key").groupBy("house_id").agg(
        F.count(F.lit(1)).alias("n_reigns"),
        F.avg("len").alias("avg_len"),
        F.min("len").alias("min_len"),
        F.max("len").alias("max_len"),
    )


def house_realm_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per known house: documents naming it, and those placing it in another realm than the houses table."""
    env = read_table(spark, folder, "envelopes").select("gzip")
    docs = doc_strings(env, ["hse", "cty"]).where(F.col("doc_hse").isNotNull() & F.col("doc_cty").isNotNull())
    keyed = docs.select(
        udfs.house_key(F.col("doc_hse")).alias("house_key"), udfs.realm_key(F.col("doc_cty")).alias("doc_realm")
    )
    return keyed.join(houses(spark, folder), "house_key").groupBy("house_id").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("doc_realm") != F.col("realm_fold")).alias("n_conflicts"),
    )


def house_reign_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Current records of a house whose reigns share a year with another's, to find one ruler under two names.

    n_other_names counts the overlapping records with another name; it leaves
    out records without a name. Reigns that end before they begin take no part.
    """
    checkpoint_root(spark)
    recs = doc_strings(current_records(spark, folder).select("env_id", "gzip"), ["hse", "yrs", "nm"])
    year = lambda k: F.regexp_extract("doc_yrs", REIGN_PATTERN, k).cast("bigint")
    reigns = recs.where(F.col("doc_hse").isNotNull() & F.col("doc_yrs").rlike(REIGN_PATTERN)).select(
        "env_id", udfs.house_key(F.col("doc_hse")).alias("house_key"), year(1).alias("first_year"), year(2).alias("last_year"),
        "doc_nm", udfs.name_key(F.col("doc_nm")).alias("name"),
    ).where("first_year <= last_year")
    placed = reigns.join(houses(spark, folder).select("house_id", "house_key"), "house_key").drop("house_key").checkpoint()
    years = "first_year", "last_year"
    overlapping = count_overlaps(placed, ["house_id"], *years, "n_overlaps").where("n_overlaps > 0")
    # Only records that overlap some other can overlap one with another name.
    named = count_overlaps(overlapping.where("name is not null"), ["house_id"], *years, "n_named")
    named = count_overlaps(named, ["house_id", "name"], *years, "n_same").withColumn("n_other_names", F.col("n_named") - F.col("n_same"))
    unnamed = overlapping.where("name is null").withColumn("n_other_names", F.lit(0).cast("bigint"))
    columns = ["env_id", "house_id", *years, "doc_nm", "n_overlaps", "n_other_names"]
    return named.select(*columns).union(unnamed.select(*columns))
