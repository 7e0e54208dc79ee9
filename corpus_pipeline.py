"""Turns a table of documents into a tokenized training corpus, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, so a lost executor costs at most one stage's work. Stages that
hand texts to Python do so a few MB at a time, whatever the length of the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm import encoding, language_id, line_dedup, mixing, near_duplicates
from unfurl.session import in_small_batches, scratch_path
from unfurl.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label every document with the language of its text; texts without a letter go.

    When no document has a language to learn from, the others keep theirs unset.
    """
    docs = in_small_batches(docs)
    model = language_id.learn(docs)
    if not model["names"]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.with_language(docs, model)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of all documents but the first that holds them."""
    return line_dedup.dedupe_lines(in_small_batches(docs)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows with equal id and text become one row; a null id equals another. Rows
    that share an id but not the text all stay, as do null ids with other texts.
    """
    docs = in_small_batches(docs)
    groups = near_duplicates.near_duplicates(docs)
    kept = docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
    others = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")])
    return kept.groupBy("doc_id", "text").agg(F.min(others).alias("others")).select("doc_id", "text", "others.*").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of the corpus, repeating documents of wanted sources.

    The files hold shard after shard, each shuffled.
    """
    order = ["shard", "position"]
    return mixing.mixed_documents(docs).repartitionByRange(*order).sortWithinPartitions(*order).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with a check that they decode to the same text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = encoding.decode(encoding.encode(in_small_batches(docs), vocabulary), vocabulary)
    return decoded.select(
        "doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes"),
    )


STAGES = [
    ("language identification", identify_language),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
