"""Combining extracts of different types, and rescuing documents from damaged payloads."""

import base64
import gzip
import json
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tests import brute
from unfurl.functions import codec
from unfurl.operators import combine, nesting
from unfurl.plans import extracts
from unfurl.session import exact_names


def test_combining_equals_extracting_at_once(spark, tmp_path):
    # Made-up days whose fields are absent, null, empty or of another type than on other days.
    days = [
        ['{"n":1,"l":[],"o":{},"s":null,"Nm":"a"}', '{"n":null,"l":[null]}'],
        ['{"n":2,"l":[{"a":1}],"o":{"x":[]},"s":["t"]}', None],
        ['{"n":2.5,"l":[{"b":"c","a":null},null],"o":{"x":[true]},"nm":"b"}'],
        ['{"n":12345678901234567890,"t":7}', "not a document"],
        ['{"t":"u","o":null}'], ["{}"], [None],
    ]
    exact = exact_names(spark)
    rows = [(10 * d + i, t and codec.gzip_text(t)) for d, texts in enumerate(days) for i, t in enumerate(texts)]
    df = exact.createDataFrame(rows, "id long, gzip string")
    paths = [f"{tmp_path}/{d}" for d in range(len(days))]
    for d, path in enumerate(paths):
        combine.write_extract(df.where(F.floor(df.id / 10) == d), path)
    found = combine.combine_extracts(exact, paths)
    want = nesting.extract_nested(df, on_error="null")
    assert found.schema["extractedJson"].dataType == want.schema["extractedJson"].dataType
    texts = lambda t: {r.id: r.doc and r.doc.replace('"2.0"', '"2"') for r in t.select("id", F.to_json("extractedJson").alias("doc")).collect()}
    assert texts(found) == texts(want)
    # A combined table can be combined again.
    found.write.parquet(f"{tmp_path}/all")
    again = combine.combine_extracts(exact, [f"{tmp_path}/all", paths[0]])
    assert again.schema["extractedJson"].dataType == want.schema["extractedJson"].dataType


def test_combining_extracts_of_other_writers(spark, tmp_path):
    exact = exact_names(spark)
    exact.sql("SELECT 1L id, named_struct('a', 1L, 'b', CAST(NULL AS STRING)) doc").write.parquet(f"{tmp_path}/1")
    exact.sql("SELECT 2L id, named_struct('b', array(2L)) doc").write.parquet(f"{tmp_path}/2")
    found = combine.combine_extracts(exact, [f"{tmp_path}/1", f"{tmp_path}/2"], "doc")
    assert {(r.id, r.doc.a, r.doc.b and tuple(r.doc.b)) for r in found.collect()} == {(1, 1, None), (2, None, (2,))}


def test_combine_daily_extracts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    whole = nesting.extract_nested(exact_names(spark).read.parquet(f"{folder}/envelopes.parquet"), on_error="null")

    def number(text):
        try:
            return float(text)
        except (TypeError, ValueError):
            return text

    want = Counter(repr((r.env_id, r.received_at, d and d.hse, d and number(d.born), d and d.v, d and d.titles, d and d.spouses))
                   for r in whole.collect() for d in [r.extractedJson])
    found = extracts.combine_daily_extracts(spark, folder).collect()
    assert Counter(repr((*r[:3], number(r.doc_born), *r[4:])) for r in found) == want


DOC = '{"nm": "Åse", "born": 1.50}'


def damaged():
    """(payload, whether its document can be rescued): payloads deliberately damaged for the test."""
    b64 = lambda raw: base64.b64encode(raw).decode()
    gz, half = gzip.compress(DOC.encode(), mtime=0), len(DOC.encode()) // 2
    first, second = (gzip.compress(part, mtime=0) for part in (DOC.encode()[:half], DOC.encode()[half:]))
    named = gz[:3] + b"\x1e" + gz[4:10] + b"\x02\x00xy" + b"name\0" + b"note\0" + b"hc" + gz[10:-8]
    return [
        (DOC, True), (f" {DOC}\n", True), (b64(gz).rstrip("=") + "=====", True), (b64(gz[:-8]), True), (b64(gz[:-3]), True),
        (b64(gz[:-8] + b"\0" * 8), True), (b64(named), True), (b64(first[:-8] + second), True), (b64(first[:-5] + second[:-1]), True),
        (b64(zlib.compress(DOC.encode())), True), (b64(zlib.compress(DOC.encode())[:-4]), True),
        (base64.urlsafe_b64encode(gzip.compress(DOC.encode() + b" " * 9, 0, mtime=0)).decode() + "==", True),
        (b64(gz[:-12]), False), (b64(gz[:10]), False), (b64(first + second[:-12]), False), (b64(DOC.encode()), False), ("", False), ("=", False),
        (DOC[:-1], False), (DOC + "x", False), ("[1]", False), (codec.gzip_text(DOC + DOC), False), (codec.gzip_text(DOC[:-1]), False),
        (b64(gzip.compress(b'{"a":"\xff"}')), False), (b64(b"\x1f\x8b"), False), ("ab*d", False), ("abcde", False),
    ]


def test_rescued_documents():
    for payload, whole in damaged():
        found = codec.rescued_object(payload)
        assert (found is not None) == whole and (not whole or json.loads(found) == json.loads(DOC)), payload


def test_recover_damaged_payloads(spark, data_root):
    for name in ("odd", "sf0.001"):
        env = spark.read.parquet(f"{data_root}/{name}/envelopes.parquet").collect()
        bad = [(r, brute.classify(r.gzip)[0]) for r in env]
        want = Counter((r.env_id, r.received_at, s, codec.rescued_object(r.gzip)) for r, s in bad if s not in ("ok", "null_payload"))
        assert Counter(map(tuple, extracts.recover_damaged_payloads(spark, f"{data_root}/{name}").collect())) == want
