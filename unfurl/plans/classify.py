"""Learning from human reviews whether a payload describes its own envelope.

Features come from the envelope and its document only: agreement of the
normalised names (exact, edit distance, shared words), of realm and years,
and whether a usable document exists at all. A logistic regression from
Spark ML is trained on the majority label of each reviewed record, using
only records whose env_id is not divisible by 5, and then scores the
current version of every record.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions import udfs
from unfurl.functions.fields import string_fields
from unfurl.operators import versions
from unfurl.plans.documents import object_doc, with_documents
from unfurl.sources.tables import read_table

FEATURES = ("has_doc", "nm_equal", "nm_similarity", "nm_shared_words", "cty_equal", "yrs_equal")


def features(env: DataFrame) -> DataFrame:
    """env_id plus numeric features comparing the envelope with its document."""
    docs = with_documents(env.select("env_id", "cty", "nm", "yrs", "gzip"))
    f = string_fields(object_doc(docs), ["nm", "cty", "yrs"])
    d = docs.select(
        "env_id",
        (F.col("kind") == "object").alias("has_doc"),
        udfs.name_key(F.col("nm")).alias("a"), udfs.name_key(f["nm"]).alias("b"),
        udfs.name_key(F.col("cty")).alias("ca"), udfs.name_key(f["cty"]).alias("cb"),
        udfs.name_key(F.col("yrs")).alias("ya"), udfs.name_key(f["yrs"]).alias("yb"),
    )
    longest = F.greatest(F.length("a"), F.length("b"), F.lit(1))
    wa, wb = F.split("a", " "), F.split("b", " ")
    shared = F.size(F.array_intersect(wa, wb)) / F.greatest(F.size(F.array_union(wa, wb)), F.lit(1))
    return d.select(
        "env_id",
        F.coalesce(F.col("has_doc"), F.lit(False)).cast("double").alias("has_doc"),
        F.coalesce(F.col("a") == F.col("b"), F.lit(False)).cast("double").alias("nm_equal"),
        F.coalesce(1 - F.levenshtein("a", "b") / longest, F.lit(0.0)).cast("double").alias("nm_similarity"),
        F.coalesce(shared, F.lit(0.0)).cast("double").alias("nm_shared_words"),
        F.coalesce(F.col("ca") == F.col("cb"), F.lit(False)).cast("double").alias("cty_equal"),
        F.coalesce(F.col("ya") == F.col("yb"), F.lit(False)).cast("double").alias("yrs_equal"),
    )


def review_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Majority label per reviewed env_id; ties give no label."""
    rev = read_table(spark, folder, "review_labels")
    votes = rev.groupBy("env_id").agg(
        F.count_if("payload_matches").alias("yes"), F.count_if(~F.col("payload_matches")).alias("no")
    )
    return votes.where(F.col("yes") != F.col("no")).select(
        "env_id", (F.col("yes") > F.col("no")).cast("double").alias("label")
    )


def payload_match_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """p_match and predicted for the current version of every record."""
    current = versions.latest_per_key(read_table(spark, folder, "envelopes"), versions_col=None)
    labels = review_labels(spark, folder).where(F.col("env_id") % 5 != 0)
    # Training decodes only the reviewed records: the semi join runs before the features.
    reviewed = current.join(labels.select("env_id"), "env_id", "left_semi")
    train = features(reviewed).join(labels, "env_id")
    feats = features(current)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ]).fit(train)
    scored = model.transform(feats)
    p = vector_to_array("probability")[1]
    return scored.select("env_id", p.alias("p_match"), (p >= 0.5).alias("predicted"))
