"""Arrow UDFs over decoded documents and names.

Each UDF is a thin, batched wrapper around one helper in ``codec``. They
return flat or nested Spark types so that the cross-row work (exploding,
grouping, joining) happens in Spark afterwards.
"""

from __future__ import annotations

import decimal
import functools
import sys

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


@functools.cache
def ship_by_value() -> None:
    """Pickle this package into UDF closures so workers need not import it."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["unfurl"])


#: So many rows of a batch are Python objects at a time.
SLICE_ROWS = 256


def _in_slices(fn):
    """``fn`` applied to short slices of a batch, so that only their values are held as Python objects."""

    @functools.wraps(fn)
    def apply(*columns):
        starts = range(0, len(columns[0]), SLICE_ROWS)
        if len(starts) < 2:
            return fn(*columns)
        return pa.concat_arrays([fn(*[c.slice(at, SLICE_ROWS) for c in columns]) for at in starts])

    return apply


def arrow_udf(fn, return_type: str):
    """An Arrow-batched UDF that the optimizer treats as an opaque, run-once step.

    The helpers are pure functions, but marking them non-deterministic stops
    Catalyst from copying a filter on their output below the projection that
    computes them, which would run the Python step twice (once for the
    filter, once for the value) and before any repartition that spreads the
    work. Filters on other columns should therefore be applied before these
    steps, as every query in this library does.
    """
    return F.arrow_udf(_in_slices(fn), return_type).asNondeterministic()


def _strings(fn, values: pa.Array) -> pa.Array:
    return pa.array([None if v is None else fn(v) for v in values.to_pylist()], pa.string())


@functools.cache
def _string_udf(name: str):
    ship_by_value()
    from unfurl.functions import codec

    fn = getattr(codec, name)

    def apply(values: pa.Array) -> pa.Array:
        return _strings(fn, values)

    return arrow_udf(apply, "string")


# For pure-ASCII text the Unicode rules reduce to built-ins: NFKC changes
# nothing, case folding is lower-casing, and Python's white space is
# space, tab, line feed, carriage return, vertical tab, form feed and the
# separators 0x1c-0x1f. Only other text is sent to Python.
_ASCII = r"^[\x00-\x7F]*\z"
_WS = r"[\s\x1c-\x1f]"


def _ascii_or_python(c: Column, jvm: Column, helper: str) -> Column:
    ascii_text = c.rlike(_ASCII)
    return F.when(ascii_text, jvm).otherwise(_string_udf(helper)(F.when(~ascii_text, c)))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def _squash(c: Column) -> Column:
    return F.regexp_replace(_strip(c), f"{_WS}+", " ")


def casefold(c: Column) -> Column:
    """Unicode case folding (not only lower-casing: 'ß' folds to 'ss')."""
    return _ascii_or_python(c, F.lower(c), "fold")


def house_key(c: Column) -> Column:
    """Trim, collapse white-space runs to one space, case-fold."""
    return _ascii_or_python(c, F.lower(_squash(c)), "house_key")


def name_key(c: Column) -> Column:
    """NFKC, case-fold, trim, collapse white-space runs to one space."""
    return _ascii_or_python(c, F.lower(_squash(c)), "name_key")


@functools.cache
def _repacked():
    ship_by_value()
    from unfurl.functions import codec

    def apply(values: pa.Array) -> pa.Array:
        canonical = [None if v is None else codec.canonical_text(v) for v in values.to_pylist()]
        payloads = [None if c is None else codec.gzip_text(c) for c in canonical]
        restored = [
            None if p is None else codec.inflate_members(codec.b64decode_clean(p)) == c.encode("utf-8")
            for c, p in zip(canonical, payloads)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(canonical, pa.string()), pa.array(payloads, pa.string()), pa.array(restored, pa.bool_())],
            names=["canonical", "payload", "restored"],
        )

    return arrow_udf(apply, "canonical string, payload string, restored boolean")


def repacked(text: Column) -> Column:
    """Struct of a JSON text's RFC 8785 form, its payload, and whether that payload decodes to it again.

    One step for all three keeps one Python worker busy for each task instead of three.
    """
    return _repacked()(text)


def rescued_object(payload: Column) -> Column:
    """The JSON object text that a damaged payload still holds whole; null if there is none."""
    return _string_udf("rescued_object")(payload)


def json_value_key(c: Column) -> Column:
    """Text that equal JSON values share, numbers compared exactly; null when not exactly one value."""
    return _string_udf("value_key_text")(c)


def without_keys(text: Column, names) -> Column:
    """A JSON object text without some top-level keys, in any letter case; other values stay as they are spelled."""
    ship_by_value()
    from unfurl.functions import codec

    folded = frozenset(n.casefold() for n in names)

    def apply(values: pa.Array) -> pa.Array:
        return _strings(lambda v: codec.without_keys(v, folded), values)

    return arrow_udf(apply, "string")(text)


def number_texts(text: Column, names) -> Column:
    """Struct of the named top-level numbers of a JSON object text as they are spelled; null for other values."""
    ship_by_value()
    from unfurl.functions import codec

    def apply(values: pa.Array) -> pa.Array:
        found = [None if v is None else codec.number_texts(v, names) for v in values.to_pylist()]
        return pa.array(found, pa.struct([(n, pa.string()) for n in names]))

    return arrow_udf(apply, ", ".join(f"`{n}` string" for n in names))(text)


ENTRY_TYPE = "array<struct<key:string,kind:string,fine:string,text:string,canon:string>>"


@functools.cache
def _entries(with_canon: bool, with_text: bool = True):
    ship_by_value()
    from unfurl.functions import codec

    def apply(values: pa.Array) -> pa.Array:
        out = []
        for text in values.to_pylist():
            if text is None:
                out.append(None)
                continue
            try:
                doc = codec.loads_strict(text)
            except (ValueError, RecursionError):
                out.append(None)
                continue
            if not isinstance(doc, dict):
                out.append(None)
                continue
            exact = codec.loads_strict(text, decimal.Decimal) if with_canon else doc
            out.append(
                [
                    {
                        "key": k,
                        "kind": codec.kind_of(v),
                        "fine": codec.fine_kind(v),
                        "text": codec.value_as_text(v) if with_text else None,
                        "canon": codec.value_key(exact[k]) if with_canon else None,
                    }
                    for k, v in doc.items()
                ]
            )
        return pa.array(
            out,
            pa.list_(
                pa.struct(
                    [("key", pa.string()), ("kind", pa.string()), ("fine", pa.string()),
                     ("text", pa.string()), ("canon", pa.string())]
                )
            ),
        )

    return arrow_udf(apply, ENTRY_TYPE)


def object_entries(text: Column, canon: bool = False, values: bool = True) -> Column:
    """Top-level entries of a JSON object text, in document order.

    Each entry has key, kind (object, array, string, number, boolean, null),
    fine (numbers split into integer and fraction by spelling), text (a
    string as is, other values as compact JSON) and, with ``canon=True``, the
    value's comparison text, equal for equal values. With ``values=False`` only keys and
    kinds are returned, which keeps large values in the JVM. Null when the
    text is not one JSON object.
    """
    return _entries(canon, values)(text)


LEAF_TYPE = "array<struct<path:array<string>,kind:string>>"


@functools.cache
def _leaves():
    ship_by_value()
    from unfurl.functions import codec

    def apply(values: pa.Array) -> pa.Array:
        out = []
        for text in values.to_pylist():
            if text is None:
                out.append(None)
                continue
            try:
                doc = codec.loads_strict(text)
            except (ValueError, RecursionError):
                out.append(None)
                continue
            out.append([{"path": list(p), "kind": k} for p, k in codec.type_leaves(doc)])
        return pa.array(
            out, pa.list_(pa.struct([("path", pa.list_(pa.string())), ("kind", pa.string())]))
        )

    return arrow_udf(apply, LEAF_TYPE)


def type_leaves(text: Column) -> Column:
    """Distinct (path, kind) pairs of a JSON document, for distributed schema inference."""
    return _leaves()(text)


@functools.cache
def _trailing():
    ship_by_value()
    from unfurl.functions import codec

    def apply(values: pa.Array) -> pa.Array:
        kinds, rests = [], []
        for text in values.to_pylist():
            r = None if text is None else codec.first_value_split(text)
            kinds.append(None if r is None else r[0])
            rests.append(None if r is None else r[1])
        return pa.StructArray.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(rests, pa.string())], names=["first_kind", "trailing"]
        )

    return arrow_udf(apply, "first_kind string, trailing string")


def trailing_content(text: Column) -> Column:
    """Struct ``first_kind, trailing`` when text is one JSON value followed by more text."""
    return _trailing()(text)


@functools.cache
def _count_folded(term: str):
    ship_by_value()
    from unfurl.functions import codec

    needle = codec.fold(term)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if t is None else codec.fold(t).count(needle) for t in values.to_pylist()], pa.int64()
        )

    return arrow_udf(apply, "bigint")


def count_folded(text: Column, term: str) -> Column:
    """Non-overlapping occurrences of term in text, both case-folded, counted from the left.

    For ASCII text and term this is lower-casing and a count by ``replace``
    in the JVM; other text is folded in Python.
    """
    from unfurl.functions import codec

    needle = codec.fold(term)
    ascii_text = text.rlike(_ASCII)
    if not needle or not needle.isascii():
        return _count_folded(term)(text)
    lowered = F.lower(text)
    jvm = ((F.length(lowered) - F.length(F.replace(lowered, F.lit(needle), F.lit("")))) / len(needle)).cast("bigint")
    return F.when(ascii_text, jvm).otherwise(_count_folded(term)(F.when(~ascii_text, text)))


def conforms_to_version(doc: Column, version: Column, specs: dict) -> Column:
    """Whether an object document conforms to the type registered for its version.

    ``specs`` maps a version to a struct type's ``jsonValue()``; it comes
    from the small schema registry and travels in the UDF's closure. Null
    when the version has no registered type or the document is not an object.
    """
    ship_by_value()
    from unfurl.functions import codec

    def apply(docs: pa.Array, versions: pa.Array) -> pa.Array:
        out = []
        for text, v in zip(docs.to_pylist(), versions.to_pylist()):
            spec = specs.get(v)
            if text is None or spec is None:
                out.append(None)
                continue
            try:
                value = codec.loads_strict(text)
            except (ValueError, RecursionError):
                out.append(None)
                continue
            out.append(codec.conforms(value, spec) if isinstance(value, dict) else None)
        return pa.array(out, pa.bool_())

    return arrow_udf(apply, "boolean")(doc, version)


def realm_key(c: Column) -> Column:
    """Trim and Unicode case-fold a realm name."""
    return _ascii_or_python(c, F.lower(_strip(c)), "realm_key")


def json_kind(text: Column) -> Column:
    """JSON kind of the single value in a text (object, array, string, number, boolean, null); null otherwise."""
    return _string_udf("json_kind")(text)
