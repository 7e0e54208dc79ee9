"""Stages of the corpus pipeline on small made-up tables."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, identify_language, mix_sources
from unfurl.llm import near_duplicates
from unfurl.llm.mixing import mixed_documents
from unfurl.llm.shingles import shingle_sets
from unfurl.session import in_small_batches


def test_mixed_corpus_is_ordered_by_shard_and_shuffled(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), (F.col("id") % 2).cast("string").alias("source"))
    expected = mixed_documents(docs).orderBy("shard", "position").select("doc_id").collect()
    found = mix_sources(spark, docs, "").select("doc_id").collect()
    assert found == expected
    assert found != sorted(found)


def test_documents_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 ?!", None), (3, None, None), (4, "日本", None)], "doc_id long, text string, lang string")
    assert sorted(map(tuple, identify_language(spark, docs, "").collect())) == [(1, "some text", None), (4, "日本", None)]


def test_repeated_rows_become_one(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (1, "other words", "x"), (2, "A b c d e f", "y"), (None, "k", "x"), (None, "k", "x"), (None, "m", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = sorted(map(tuple, drop_near_duplicates(spark, docs, "").collect()), key=str)
    assert found == [(1, "a b c d e f", "x"), (1, "other words", "x"), (None, "k", "x"), (None, "m", "x")]


def test_hashing_many_texts_takes_little_memory():
    texts = [" ".join(f"w{k * n}" for k in range(300)) for n in range(2000)]
    tracemalloc.start()
    sizes = [len(s) for s in shingle_sets(texts, 5, {})]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [1] + [296] * 1999
    assert peak < 30e6


def test_python_gets_long_texts_a_few_at_a_time(spark):
    docs = spark.range(0, 60, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("long text "), 20_000).alias("text"))
    rows = F.arrow_udf(lambda texts: pa.array([len(texts)] * len(texts), pa.int64()), "long")
    found = in_small_batches(docs).select("doc_id", rows("text").alias("n")).collect()
    assert sorted(r.doc_id for r in found) == list(range(60))
    assert max(r.n for r in found) < 30


def test_near_duplicates_are_sought_in_small_batches(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(near_duplicates, "near_duplicates", lambda df: seen.append(df) or df.withColumn("component_id", F.col("doc_id")))
    drop_near_duplicates(spark, spark.createDataFrame([(1, "one text", "x")], "doc_id long, text string, source string"), "")
    assert [df.sparkSession.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") for df in seen] == ["2m"]
