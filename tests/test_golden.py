"""Golden tests from the documented sample: two envelope files, one known payload, the expected nested output."""

import json
import os

import pytest
from pyspark.sql import functions as F
from unfurl.operators import nesting
from unfurl.operators.payload import payload_status
from unfurl.sources import files

SAMPLE_PAYLOAD = (
    "H4sIAAAAAAAAAKtWystVslJQcs4rLVHSUUouqQTxQvMyS1JTFLwz89JT8nOB4hnFqSBxj/zS4lSF/DQFl9S83MSibKBMZVExSMbQ"
    "wNBM19DA2FSpFgDvJUGVUwAAAA=="
)
RECORDS = [
    {"cty": "United Kingdom", "gzip": SAMPLE_PAYLOAD, "nm": "Cnut", "yrs": "1016-1035"},
    {"cty": "United Kingdom", "gzip": SAMPLE_PAYLOAD, "nm": "Edmund lronside", "yrs": "1016"},
]
EXPECTED = {
    '{"cty":"United Kingdom","extractedJson":{"cty":"United Kingdom","hse":"House of Denmark","nm":"Cnut",'
    '"yrs":"1016-1035"},"nm":"Cnut","yrs":"1016-1035"}',
    '{"cty":"United Kingdom","extractedJson":{"cty":"United Kingdom","hse":"House of Denmark","nm":"Cnut",'
    '"yrs":"1016-1035"},"nm":"Edmund lronside","yrs":"1016"}',
}
DEST_SCHEMA = "struct<cty:string,extractedJson:struct<cty:string,hse:string,nm:string,yrs:string>,nm:string,yrs:string>"


@pytest.fixture()
def sample_dir(tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    for i, rec in enumerate(RECORDS, start=1):
        (src / f"sample{i}.json").write_text(json.dumps(rec, separators=(",", ":")) + "\n")
    return str(src)


def test_nested_record_and_payload_column_checks(spark, tmp_path):
    nested = {"cty": "United Kingdom", "hse": {"cty": "United Kingdom", "hse": "House of Denmark", "nm": "Cnut",
                                               "yrs": "1016-1035"}, "nm": "Edmund lronside", "yrs": "1016"}
    src = tmp_path / "nested"
    src.mkdir()
    (src / "sample3.json").write_text(json.dumps(nested) + "\n")
    df = files.scan_json_dir(spark, str(src))
    assert df.schema.simpleString() == "struct<_corrupt_record:string,cty:string,hse:struct<cty:string,hse:string,nm:string,yrs:string>,nm:string,yrs:string>"
    with pytest.raises(ValueError, match="not found"):
        nesting.extract_nested(df, "gzip")
    with pytest.raises(ValueError, match="must be a string"):
        nesting.extract_nested(df, "hse")


def test_scan_fails_on_malformed_line_when_strict(spark, tmp_path):
    src = tmp_path / "mal"
    src.mkdir()
    (src / "a.json").write_text('{"a":1}\n{bad\n')
    with pytest.raises(Exception):
        files.scan_json_dir(spark, str(src), schema="a BIGINT", mode="FAILFAST").collect()
    rows = files.scan_json_dir(spark, str(src)).collect()
    assert sorted(str(r["_corrupt_record"]) for r in rows) == ["None", "{bad"]


def test_scan_takes_only_lines_that_are_one_object(spark, tmp_path):
    lines = ['{"a":2} trailing', "{'a':5}", '[{"a":1},{"a":2}]', '{"a":7,"b":1102}', '{"b":"x"}', ""]
    (tmp_path / "a.json").write_text("\n".join(lines))
    rows = files.scan_json_dir(spark, str(tmp_path)).collect()
    assert {r["_corrupt_record"] for r in rows} == {*lines[:3], None}
    assert sorted((r["a"] or 0, r["b"]) for r in rows if r["_corrupt_record"] is None) == [(0, "x"), (7, "1102")]
    assert len(rows) == 5


def test_plan_decodes_once_prunes_and_pushes_filters(spark, tmp_path):
    path = str(tmp_path / "env")
    spark.createDataFrame(
        [(i, f"c{i % 3}", SAMPLE_PAYLOAD, "x" * 10) for i in range(64)], "id bigint, cty string, gzip string, other string"
    ).repartition(16).write.parquet(path)
    df = spark.read.parquet(path).where(F.col("cty") == "c1").select("id", "gzip")
    out = nesting.extract_nested(df, schema="nm STRING, hse STRING", on_error="null").where(
        F.col("extractedJson.nm") == "Cnut")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "PushedFilters: [IsNotNull(cty), EqualTo(cty,c1)]" in plan
    assert "ReadSchema: struct<id:bigint,cty:string,gzip:string>" in plan
    assert "hashpartitioning" not in plan
    assert out.count() == len([i for i in range(64) if i % 3 == 1])
    status = payload_status(df).where(F.col("status") == "ok")
    assert status._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_skewed_realm_count_shuffles_on_realm_and_id_first(spark, data_root):
    from unfurl.plans import records

    plan = records.top_realms(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    first = plan.rfind("hashpartitioning(")
    assert "env_id" in plan[first:first + 80] and "realm" in plan[first:first + 80]
