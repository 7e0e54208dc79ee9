import base64
import gzip
import io
import json

import pytest
from hypothesis import given, settings, strategies as st

from unfurl.functions import codec
from tests import brute

# The documented sample text and its payload (level 6, mtime 0, OS byte 0).
SAMPLE_TEXT = '{"nm": "Cnut","cty": "United Kingdom","hse": "House of Denmark","yrs": "1016-1035"}'
SAMPLE_PAYLOAD = (
    "H4sIAAAAAAAAAKtWystVslJQcs4rLVHSUUouqQTxQvMyS1JTFLwz89JT8nOB4hnFqSBxj/zS4lSF/DQFl9S83MSibKBMZVExSMbQ"
    "wNBM19DA2FSpFgDvJUGVUwAAAA=="
)


def gz(data: bytes) -> bytes:
    buf = io.BytesIO()
    with gzip.GzipFile(fileobj=buf, mode="wb", mtime=0) as f:
        f.write(data)
    return buf.getvalue()


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def decode(payload):
    clean = "".join(ch for ch in payload if ch not in codec.ASCII_WHITESPACE)
    out = codec.inflate_members(codec.b64decode_clean(clean))
    return None if out is None else out.decode("utf-8")


def test_sample_payload_decodes_to_sample_text():
    assert decode(SAMPLE_PAYLOAD) == SAMPLE_TEXT
    assert codec.gunzip_payload(SAMPLE_PAYLOAD) == SAMPLE_TEXT


def test_encoding_gives_sample_bytes_up_to_os_byte():
    raw = base64.b64decode(codec.gzip_text(SAMPLE_TEXT))
    expected = base64.b64decode(SAMPLE_PAYLOAD)
    assert raw[:9] == expected[:9] and raw[10:] == expected[10:]


def test_line_breaks_and_missing_padding_accepted():
    wrapped = SAMPLE_PAYLOAD[:76] + "\r\n" + SAMPLE_PAYLOAD[76:]
    assert decode(wrapped) == SAMPLE_TEXT
    assert decode(SAMPLE_PAYLOAD.rstrip("=")) == SAMPLE_TEXT


def test_members_joined_and_trailing_bytes_ignored():
    assert codec.inflate_members(gz(b"ab") + gz(b"cd")) == b"abcd"
    assert codec.inflate_members(gz(b"ab") + b"junk") == b"ab"


@pytest.mark.parametrize(
    "raw",
    [
        b"abc",
        b"",
        gz(b"hello world")[:-3],
        gz(b"hello")[:-8] + b"\x00\x00\x00\x00" + gz(b"hello")[-4:],
        __import__("zlib").compress(b"x"),
        gz(b"ab") + b"\x1f\x8bjunk",
    ],
)
def test_bad_gzip_rejected(raw):
    assert codec.inflate_members(raw) is None


def test_max_bytes_guard():
    raw = gz(b"x" * 5000)
    assert codec.inflate_members(raw, max_bytes=4999) is None
    assert codec.inflate_members(raw, max_bytes=5000) == b"x" * 5000


@pytest.mark.parametrize(
    "text,kind",
    [
        ('{"a":1}', "object"), (" [1, 2] ", "array"), ("5", "number"), ('"s"', "string"),
        ("null", "null"), ("true", "boolean"), ('{"a":1} x', None), ('{"a":1},"z":2', None),
        ("NaN", None), ("", None), ("{bad", None), ("{'a':1}", None),
    ],
)
def test_json_kind(text, kind):
    assert codec.json_kind(text) == kind


def test_trailing_split():
    assert codec.first_value_split('{"a":1},"z":2') == ("object", ',"z":2')
    assert codec.first_value_split('  [1] \n') is None
    assert codec.first_value_split("{bad") is None


@pytest.mark.parametrize(
    "value,expected",
    [
        ({"b": 1, "a": [1.0, 2.5, 1e21, 1e-7, 0.000001]}, '{"a":[1,2.5,1e+21,1e-7,0.000001],"b":1}'),
        ({"\u20ac": 1, "\r": 2, "1": 3}, '{"\\r":2,"1":3,"\u20ac":1}'),
        ("\u0001\"\\", '"\\u0001\\"\\\\"'),
        (-0.0, "0"),
        (123456789012, "123456789012"),
    ],
)
def test_canonical_json(value, expected):
    assert codec.canonical(value) == expected


def test_type_leaves():
    leaves = codec.type_leaves({"a": [{"b": 1}, {"b": 1.5}], "c": None})
    assert ((), "object") in leaves
    assert (("a", "[]", "b"), "integer") in leaves
    assert (("a", "[]", "b"), "fraction") in leaves
    assert (("c",), "null") in leaves


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_roundtrip_any_text(text):
    payload = codec.gzip_text(text)
    assert "\n" not in payload and "\r" not in payload
    assert codec.gunzip_payload(payload) == text
    # Cross-check each direction against the standard library and the brute-force reader.
    assert gzip.decompress(base64.b64decode(payload)).decode("utf-8") == text
    assert brute.classify(b64(gz(text.encode("utf-8"))))[3] == text


@settings(max_examples=100, deadline=None)
@given(st.recursive(
    st.none() | st.booleans() | st.integers() | st.text() | st.floats(allow_nan=False, allow_infinity=False),
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner), max_leaves=10))
def test_canonical_is_stable_json(value):
    text = codec.canonical(value)
    again = codec.canonical(json.loads(text))
    assert again == text


def test_names():
    assert codec.house_key("  House   of\tArvel ") == "house of arvel"
    assert codec.name_key("\uff21LFRED  Strau\u00df") == "alfred strauss"
    assert codec.fold("STRASSE") == codec.fold("stra\u00dfe")


def test_value_keys_compare_numbers_exactly():
    key = codec.value_key_text
    assert key("9007199254740993") != key("9007199254740992") != key("9007199254740993.0")
    assert key('{"b":100,"a":[0,-0.0]}') == key('{"a":[0.0,0],"b":1e2}') == key('{"a":[0,0],"b":100.00}')
    assert key("-1.5") != key("1.5") and key("true") != key("1") and key('"1"') != key("1") and key("{") is None
