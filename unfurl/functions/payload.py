"""Column expressions for compressed payloads.

The cheap checks stay in the JVM: white space is removed with ``translate``
and the base64 alphabet and padding are checked with ``rlike``, inside
whole-stage code generation. Only payloads that pass those checks cross
into Python, where one Arrow-batched UDF decodes base64, inflates the gzip
members, checks UTF-8 and, when asked, checks that the text is one JSON
value. The UDF never sees other columns, so pass-through data stays in the
JVM.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from unfurl.functions import codec
from unfurl.functions.udfs import arrow_udf, ship_by_value

# Outcome of decoding a payload, in the order the checks run.
STATUSES = ("null_payload", "empty", "bad_base64", "not_gzip", "bad_utf8", "not_json", "ok")
BAD_STATUSES = ("empty", "bad_base64", "not_gzip", "bad_utf8", "not_json")

DECODED_TYPE = "state int, gz_bytes bigint, out_bytes bigint, utf8 boolean, text string, kind string"
LEAVES_TYPE = "array<struct<path:array<string>,kind:string>>"

_B64_PATTERN = r"^[A-Za-z0-9+/]*={0,2}\z"


def cleaned(payload: Column) -> Column:
    """The payload with ASCII white space removed."""
    return F.translate(payload, codec.ASCII_WHITESPACE, "")


def base64_ok(clean: Column) -> Column:
    """Standard alphabet, '=' only as final padding that completes a 4-character unit."""
    n = F.length(clean)
    return (
        clean.rlike(_B64_PATTERN)
        & ((n % 4) != 1)
        & (~clean.contains("=") | ((n % 4) == 0))
    )


@functools.cache
def _decoder(want_text: bool, want_kind: bool, max_bytes: int | None, want_leaves: bool = False):
    ship_by_value()
    leaf_type = pa.list_(pa.struct([("path", pa.list_(pa.string())), ("kind", pa.string())]))

    def decode(values: pa.Array, states: pa.Array) -> pa.Array:
        gz_bytes, out_bytes, utf8, texts, kinds, leaves = [], [], [], [], [], []
        for clean in values.to_pylist():
            leaves.append(None)
            if clean is None:
                gz_bytes.append(None)
                out_bytes.append(None)
                utf8.append(None)
                texts.append(None)
                kinds.append(None)
                continue
            raw = codec.b64decode_clean(clean)
            out = codec.inflate_members(raw, max_bytes)
            gz_bytes.append(len(raw))
            if out is None:
                out_bytes.append(None)
                utf8.append(None)
                texts.append(None)
                kinds.append(None)
                continue
            out_bytes.append(len(out))
            try:
                text = out.decode("utf-8")
            except UnicodeDecodeError:
                utf8.append(False)
                texts.append(None)
                kinds.append(None)
                continue
            utf8.append(True)
            texts.append(text if want_text else None)
            if want_leaves:
                try:
                    doc = codec.loads_strict(text)
                except (ValueError, RecursionError):
                    kinds.append(None)
                    continue
                kinds.append(codec.kind_of(doc))
                leaves[-1] = [{"path": list(p), "kind": k} for p, k in codec.type_leaves(doc)]
            else:
                kinds.append(codec.json_kind(text) if want_kind else None)
        arrays = [
            states.cast(pa.int32()),
            pa.array(gz_bytes, pa.int64()),
            pa.array(out_bytes, pa.int64()),
            pa.array(utf8, pa.bool_()),
            pa.array(texts, pa.string()),
            pa.array(kinds, pa.string()),
        ]
        names = ["state", "gz_bytes", "out_bytes", "utf8", "text", "kind"]
        if want_leaves:
            arrays.append(pa.array(leaves, leaf_type))
            names.append("leaves")
        return pa.StructArray.from_arrays(arrays, names=names)

    return arrow_udf(decode, DECODED_TYPE + (f", leaves {LEAVES_TYPE}" if want_leaves else ""))


# Payload states computed in the JVM before decoding.
STATE_NULL, STATE_EMPTY, STATE_BAD_BASE64, STATE_BASE64 = 0, 1, 2, 3


def state_of(payload: Column, clean: Column | None = None) -> Column:
    """0 null, 1 empty (white space only), 2 not valid base64, 3 valid base64 to decode.

    Pass ``clean`` as a column already holding ``cleaned(payload)``: Spark
    does not share a sub-expression between the branches of a CASE WHEN, so
    an inline ``cleaned`` would be recomputed for every check.
    """
    if clean is None:
        clean = cleaned(payload)
    return (
        F.when(payload.isNull(), F.lit(STATE_NULL))
        .when(clean == "", F.lit(STATE_EMPTY))
        .when(~base64_ok(clean), F.lit(STATE_BAD_BASE64))
        .otherwise(F.lit(STATE_BASE64))
    )


def decoded(
    payload: Column,
    *,
    text: bool = True,
    kind: bool = True,
    max_bytes: int | None = None,
    state: Column | None = None,
    leaves: bool = False,
    clean: Column | None = None,
) -> Column:
    """Struct ``state, gz_bytes, out_bytes, utf8, text, kind`` for a payload column.

    state is the JVM-side check (see ``state_of``; pass a precomputed one to
    avoid a second pass over the text), gz_bytes the base64-decoded byte
    count, out_bytes the inflated byte count (null unless every gzip member
    is complete and valid), utf8 whether the inflated bytes are UTF-8, text
    the decoded text (with ``text=True``) and kind the JSON kind when the
    text is exactly one JSON value (with ``kind=True``).
    """
    if clean is None:
        clean = cleaned(payload)
    if state is None:
        state = state_of(payload, clean)
    return _decoder(text, kind or leaves, max_bytes, leaves)(F.when(state == STATE_BASE64, clean), state)


def status_of(d: Column) -> Column:
    """Payload status from a ``decoded(..., kind=True)`` struct: the first check that fails, or ok."""
    state = d["state"]
    return (
        F.when(state == STATE_NULL, F.lit("null_payload"))
        .when(state == STATE_EMPTY, F.lit("empty"))
        .when(state == STATE_BAD_BASE64, F.lit("bad_base64"))
        .when(d["out_bytes"].isNull(), F.lit("not_gzip"))
        .when(~d["utf8"], F.lit("bad_utf8"))
        .when(d["kind"].isNull(), F.lit("not_json"))
        .otherwise(F.lit("ok"))
    )


@functools.cache
def _encoder():
    ship_by_value()

    def encode(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if v is None else codec.gzip_text(v) for v in values.to_pylist()], pa.string()
        )

    return arrow_udf(encode, "string")


def compressed(text: Column) -> Column:
    """Payload of a text column: UTF-8 bytes, one gzip member, base64 without line breaks."""
    return _encoder()(text)


@functools.cache
def _member_facts():
    ship_by_value()

    def facts(values: pa.Array) -> pa.Array:
        single, magic, isize = [], [], []
        for v in values.to_pylist():
            f = None if v is None else codec.gzip_member_facts(v)
            single.append(None if f is None else f[0])
            magic.append(None if f is None else f[1])
            isize.append(None if f is None else f[2])
        return pa.StructArray.from_arrays(
            [pa.array(single, pa.bool_()), pa.array(magic, pa.string()), pa.array(isize, pa.int64())],
            names=["single_member", "magic", "isize"],
        )

    return arrow_udf(facts, "single_member boolean, magic string, isize bigint")


def member_facts(payload: Column) -> Column:
    """Struct ``single_member, magic, isize`` read from the gzip bytes of a clean payload."""
    return _member_facts()(payload)
