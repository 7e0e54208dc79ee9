"""Memory and shuffles that must stay small however large the tables and their single values are."""

import pyarrow as pa
from pyspark.sql import functions as F

from unfurl import session
from unfurl.functions import udfs
from unfurl.plans import documents, packing
from unfurl.sources import files


def test_helpers_see_short_slices_of_a_batch(spark):
    def seen(values: pa.Array) -> pa.Array:
        return pa.array([f"{v} {len(values) <= 256}" for v in values.to_pylist()], pa.string())

    df = spark.range(0, 1000, 1, 1)
    got = df.select("id", udfs.arrow_udf(seen, "string")(F.col("id")).alias("s")).collect()
    assert [r["s"] for r in got] == [f"{r['id']} True" for r in got] and len(got) == 1000


def test_canonical_payloads_take_one_python_step_after_decoding(spark, sf001):
    plan = documents.repack_canonical(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2


def test_grouped_payloads_reach_python_a_few_at_a_time(spark, sf001):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    assert packing.grouped_envelopes(spark, sf001).sparkSession.conf.get(key) == "2m"
    assert spark.conf.get(key) == before


def test_single_json_file_is_written_without_shuffling_rows(spark, monkeypatch):
    df = spark.range(0, 100, 1, 4).select("id", F.struct(F.col("id").alias("n")).alias("doc"))
    path = session.scratch_path(spark, "test_single")

    def refused(*_):
        raise AssertionError("rows are shuffled to the one writer")

    monkeypatch.setattr(type(df), "repartition", refused)
    files.write_json(df, path)
    assert len(files.data_files(spark, path)) == 1
    assert sorted(r["doc"]["n"] for r in spark.read.json(path).collect()) == list(range(100))
