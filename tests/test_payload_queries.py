import base64
import gzip
import hashlib
import io
import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute
from unfurl.operators import nesting
from unfurl.operators.payload import decompress_column, payload_status, replace_in_place

SAMPLE_PAYLOAD = (
    "H4sIAAAAAAAAAKtWystVslJQcs4rLVHSUUouqQTxQvMyS1JTFLwz89JT8nOB4hnFqSBxj/zS4lSF/DQFl9S83MSibKBMZVExSMbQ"
    "wNBM19DA2FSpFgDvJUGVUwAAAA=="
)
SAMPLE_TEXT = '{"nm": "Cnut","cty": "United Kingdom","hse": "House of Denmark","yrs": "1016-1035"}'


def gz(data: bytes) -> bytes:
    buf = io.BytesIO()
    with gzip.GzipFile(fileobj=buf, mode="wb", mtime=0) as f:
        f.write(data)
    return buf.getvalue()


def pack(text: str) -> str:
    return base64.b64encode(gz(text.encode("utf-8"))).decode()


# Deliberately damaged payloads, made up for the test.
EDGE = [
    ("e1a", "note", "YW!Jj"),
    ("e1b", "note", "Y"),
    ("e1c", "note", "-_-_"),
    ("e1d", "note", SAMPLE_PAYLOAD[:76] + "\r\n" + SAMPLE_PAYLOAD[76:]),
    ("e2", "note", SAMPLE_PAYLOAD.rstrip("=")),
    ("e3a", "note", "YWJj"),
    ("e3b", "note", ""),
    ("e3c", "note", base64.b64encode(__import__("zlib").compress(b"{}")).decode()),
    ("e4a", "note", base64.b64encode(gz(b'{"a":1}')[:-3]).decode()),
    ("e4b", "note", base64.b64encode(gz(b'{"a":1}')[:-8] + b"\0\0\0\0" + gz(b'{"a":1}')[-4:]).decode()),
    ("e5a", "note", base64.b64encode(gz(b'"ab') + gz(b'cd"')).decode()),
    ("e5b", "note", base64.b64encode(gz(b'"ab"') + b"junk").decode()),
    ("e6", "note", pack("")),
    ("e7", "note", None),
    ("e8", None, pack('{"a":1}')),
    ("e11", 'q"b\\n\nx', pack('{"a":2}')),
    ("e12", "note", pack("{bad")),
    ("e13", "note", pack('{"a":1},"z":2')),
    ("e17a", "note", pack('"é漢\U0001F600"')),
    ("e17b", "note", base64.b64encode(gz(b"a\xff")).decode()),
    ("ws", "note", "  " + SAMPLE_PAYLOAD + " \n"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE, "case_id string, note string, gzip string")


def test_status_matches_brute_force_on_edge_cases(edge):
    got = {r["case_id"]: (r["status"], r["text_bytes"]) for r in payload_status(edge).collect()}
    for case_id, _, payload in EDGE:
        status, _, out, _ = brute.classify(payload)
        text_bytes = len(out) if status in ("bad_utf8", "not_json", "ok") else None
        assert got[case_id] == (status, text_bytes), case_id


def test_lenient_decode_keeps_rows_and_columns(edge):
    out = decompress_column(edge, "gzip", "text", on_error="null")
    assert out.columns == ["case_id", "note", "text"]
    rows = {r["case_id"]: r for r in out.collect()}
    assert len(rows) == len(EDGE)
    assert rows["e1d"]["text"] == SAMPLE_TEXT
    assert rows["e2"]["text"] == SAMPLE_TEXT
    assert rows["ws"]["text"] == SAMPLE_TEXT
    assert rows["e5a"]["text"] == '"abcd"'
    assert rows["e5b"]["text"] == '"ab"'
    assert rows["e6"]["text"] == ""
    assert rows["e7"]["text"] is None
    assert rows["e8"]["note"] is None
    assert rows["e11"]["note"] == 'q"b\\n\nx'
    assert rows["e17a"]["text"] == '"é漢\U0001F600"'
    for bad in ("e1a", "e1b", "e1c", "e3a", "e3b", "e3c", "e4a", "e4b", "e17b"):
        assert rows[bad]["text"] is None, bad


def test_strict_decode_fails_only_when_text_is_read(spark, edge):
    strict = decompress_column(edge, "gzip", "text", on_error="fail")
    assert strict.count() == len(EDGE)
    with pytest.raises(Exception, match="undecodable payload in column gzip"):
        strict.collect()
    good = edge.where(F.col("case_id").isin("e1d", "e2", "e7"))
    assert sorted(r["case_id"] for r in decompress_column(good, "gzip", "t", on_error="fail").collect()) == [
        "e1d", "e2", "e7"]


def test_payload_column_must_be_string(spark):
    df = spark.createDataFrame([(1, 2)], "a int, gzip int")
    with pytest.raises(ValueError, match="must be a string"):
        payload_status(df)
    with pytest.raises(ValueError, match="not found"):
        payload_status(df, "zip")


def test_extract_keeps_outer_columns_and_merges_types(spark):
    # Made-up envelopes with extra typed columns and ragged payloads.
    rows = [
        (1, ["x"], pack('{"b":1,"a":"x"}'), '{"z":1}'),
        (2, [], pack('{"b":1.5,"c":[1]}'), None),
        (3, None, pack('{"a":1},"z":2'), "q\"\\\n"),
        (4, ["y"], None, "n"),
    ]
    df = spark.createDataFrame(rows, "aaa bigint, zzz array<string>, gzip string, note string")
    out = nesting.extract_nested(df, "gzip", "extractedJson", on_error="null")
    assert out.columns == ["aaa", "zzz", "extractedJson", "note"]
    assert out.schema["extractedJson"].dataType.simpleString() == "struct<a:string,b:double,c:array<bigint>>"
    got = {r["aaa"]: r for r in out.collect()}
    assert got[1]["extractedJson"].asDict() == {"a": "x", "b": 1.0, "c": None}
    assert got[2]["extractedJson"].asDict() == {"a": None, "b": 1.5, "c": [1]}
    assert got[3]["extractedJson"] is None and got[3]["note"] == "q\"\\\n"
    assert got[4]["extractedJson"] is None and got[4]["zzz"] == ["y"]


def test_extract_arrays_scalars_and_conflicts(spark):
    arr = spark.createDataFrame([(pack('[{"a":1},{"a":2}]'),)], "gzip string")
    assert nesting.extract_nested(arr, on_error="null").schema["extractedJson"].dataType.simpleString() == "array<struct<a:bigint>>"
    num = spark.createDataFrame([(pack("5"),)], "gzip string")
    assert nesting.extract_nested(num, on_error="null").collect()[0][0] == 5
    mixed = spark.createDataFrame([(pack('{"a":1}'),), (pack('{"a":"x"}'),)], "gzip string")
    out = nesting.extract_nested(mixed, on_error="null")
    assert out.schema["extractedJson"].dataType.simpleString() == "struct<a:string>"
    assert sorted(r[0]["a"] for r in out.collect()) == ["1", "x"]


def test_given_schema_rejects_values_that_do_not_fit(spark):
    df = spark.createDataFrame(
        [(1, pack('{"born":990,"v":2}')), (2, pack('{"born":"c. 990","v":"x"}')), (3, pack("[1]"))],
        "id int, gzip string",
    )
    out = {r["id"]: r["extractedJson"] for r in nesting.extract_nested(df, schema="born STRING, v BIGINT", on_error="null").collect()}
    assert out[1].asDict() == {"born": "990", "v": 2}
    assert out[2] is None and out[3] is None


def test_replace_in_place_preserves_position(spark):
    df = spark.createDataFrame([(1, "a", 2)], "x int, y string, z int")
    assert replace_in_place(df, "y", F.lit("b"), "w").columns == ["x", "w", "z"]


# ---------------------------------------------------------------- whole tables


def envelopes_pd(folder):
    return pd.read_parquet(f"{folder}/envelopes.parquet")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def classified(folder):
    env = envelopes_pd(folder)
    return env, [brute.classify(None if pd.isna(g) else g) for g in env["gzip"]]


def test_max_bytes_guard_in_extraction(spark):
    big = '{"notes":"' + "x" * 5000 + '"}'
    df = spark.createDataFrame([(1, pack(big)), (2, pack('{"notes":"y"}'))], "id int, gzip string")
    out = {r["id"]: r["extractedJson"] for r in nesting.extract_nested(df, max_bytes=1000, on_error="null").collect()}
    assert out[1] is None and out[2]["notes"] == "y"
    with pytest.raises(Exception, match="undecodable payload"):
        nesting.extract_nested(df, max_bytes=1000, on_error="fail").collect()


def test_pack_groups_splits_a_hot_group_into_ordered_members(spark):
    from unfurl.functions import codec
    from unfurl.operators.packing import pack_groups

    rows = [(i, "hot" if i % 10 else f"cold{i}", f"n{i}") for i in range(1, 501)]
    df = spark.createDataFrame(rows, "entry_id bigint, grp string, nm string").repartition(8)
    out = {r["group_key"]: r["gzip"] for r in pack_groups(df, F.col("grp"), "entry_id", ["entry_id", "nm"], chunk_rows=7).collect()}
    hot = base64.b64decode(out["hot"])
    # Several gzip members were joined: more than one header in the stream.
    assert hot.count(b"\x1f\x8b\x08") > 1
    text = codec.gunzip_payload(out["hot"])
    items = json.loads(text)
    assert [x["entry_id"] for x in items] == [i for i in range(1, 501) if i % 10]
    assert items[0] == {"entry_id": 1, "nm": "n1"}
    assert json.loads(codec.gunzip_payload(out["cold10"])) == [{"entry_id": 10, "nm": "n10"}]


def test_decompress_cap_and_strict_assembly(spark):
    df = spark.createDataFrame([(1, pack('"' + "z" * 3000 + '"')), (2, pack('{"a":1}')), (3, "YWJj")],
                               "id int, gzip string")
    capped = {r["id"]: r["t"] for r in decompress_column(df, "gzip", "t", on_error="null", max_bytes=100).collect()}
    assert capped == {1: None, 2: '{"a":1}', 3: None}
    docs = {r["id"]: json.loads(r["doc"]) for r in nesting.assemble_nested_json(df, "gzip", keep=("id",)).collect()}
    assert docs[2] == {"id": 2, "extractedJson": {"a": 1}} and docs[3] == {"id": 3, "extractedJson": None}
    with pytest.raises(Exception, match="undecodable payload in column gzip"):
        nesting.assemble_nested_json(df, "gzip", keep=("id",), on_error="fail").collect()
