"""The extract job keeps earlier output when it fails, and loses no line or value. All input is made up."""

import json

import pytest

from unfurl.functions import codec
from unfurl.sources.files import scan_json_dir


def land(folder, *lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "feed.jsonl").write_bytes(b"\n".join(x if isinstance(x, bytes) else x.encode() for x in lines) + b"\n")
    return str(folder)


def envelope(document, **more):
    return json.dumps({"gzip": codec.gzip_text(document), **more})


def quiet(*_):
    pass


def test_scanned_folder_has_a_row_per_line(spark, tmp_path):
    source = land(tmp_path / "in", '{"a":\r2,"A":"x"}', "", "  ", '{"a":3}\r', "\r")
    rows = sorted(((r["_corrupt_record"], r["a"], r["A"]) for r in scan_json_dir(spark, source).collect()), key=str)
    assert rows == [("  ", None, None), (None, 2, "x"), (None, 3, None)]
    clean = scan_json_dir(spark, land(tmp_path / "clean", '{"a":1}'))
    assert [tuple(r) for r in clean.collect()] == [(None, 1)]
    assert [r.a for r in scan_json_dir(spark, source, schema="a long").where("a is not null").orderBy("a").collect()] == [2, 3]
