"""Per-value helpers behind the Arrow UDFs.

Everything here works on one Python value at a time and needs only the
standard library, so the functions ship to Python workers unchanged. Spark
does the partitioning, batching and all cross-row work; these helpers only
cover the byte-level steps Spark has no SQL function for (gzip, strict JSON
validation, JSON canonical form, Unicode case folding).
"""

from __future__ import annotations

import base64
import binascii
import decimal
import gzip
import io
import json
import re
import unicodedata
import zlib

# ASCII white space that payloads may carry around or inside the base64 text
# (space, tab, line feed, carriage return, vertical tab, form feed).
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"

# White space allowed around a JSON value (RFC 8259).
JSON_WHITESPACE = " \t\n\r"

GZIP_MAGIC = b"\x1f\x8b"


def b64decode_clean(cleaned: str) -> bytes:
    """Decode base64 text that was already stripped and validated."""
    return base64.b64decode(cleaned + "=" * (-len(cleaned) % 4))


def inflate_members(raw: bytes, max_bytes: int | None = None) -> bytes | None:
    """Gunzip one or more complete gzip members joined together.

    Returns None unless ``raw`` starts with a member and every member that
    follows is complete with a valid CRC and size. Bytes after a member that
    do not begin with the gzip magic are ignored. With ``max_bytes`` set, an
    output longer than that also gives None.
    """
    if raw[:2] != GZIP_MAGIC:
        return None
    out = []
    size = 0
    rest = raw
    while True:
        d = zlib.decompressobj(31)
        try:
            if max_bytes is None:
                chunk = d.decompress(rest)
            else:
                chunk = d.decompress(rest, max_bytes - size + 1)
                if len(chunk) > max_bytes - size:
                    return None
        except zlib.error:
            return None
        if not d.eof:
            return None
        out.append(chunk)
        size += len(chunk)
        rest = d.unused_data
        if rest[:2] != GZIP_MAGIC:
            return b"".join(out)


def _gzip_header_size(raw: bytes) -> int | None:
    """Length of the gzip header (RFC 1952) that ``raw`` starts with, None if it is cut off."""
    if len(raw) < 10 or raw[2] != 8:
        return None
    flags, at = raw[3], 10
    if flags & 4:
        at += 2 + int.from_bytes(raw[at : at + 2], "little")
    for named in (8, 16):
        if flags & named:
            at = raw.find(b"\0", at) + 1
            if not at:
                return None
    return at + (flags & 2)


def _inflate_raw(data: bytes) -> tuple[bytes, bytes] | None:
    """(output, bytes after it) of a complete deflate stream."""
    stream = zlib.decompressobj(-15)
    try:
        out = stream.decompress(data)
    except zlib.error:
        return None
    return (out, stream.unused_data) if stream.eof else None


def inflate_damaged(raw: bytes) -> bytes | None:
    """Inflate gzip members, or one zlib stream, whose data is complete; checksums and sizes don't count.

    They may be wrong, cut off or missing, also between two members.
    """
    if raw[:2] != GZIP_MAGIC:
        is_zlib = len(raw) > 2 and raw[0] & 15 == 8 and not raw[1] & 32 and int.from_bytes(raw[:2], "big") % 31 == 0
        found = _inflate_raw(raw[2:]) if is_zlib else None
        return None if found is None else found[0]
    out, rest, certain = b"", raw, True
    while True:
        header = _gzip_header_size(rest)
        found = None if header is None else _inflate_raw(rest[header:])
        if found is None:
            # What looked like a member in place of a checksum was part of the checksum.
            return None if certain else out
        out, tail = out + found[0], found[1]
        certain = tail[8:10] == GZIP_MAGIC
        at = 8 if certain else tail.find(GZIP_MAGIC + b"\x08", 0, 10)
        if at < 0:
            return out
        rest = tail[at:]


def rescued_object(payload: str) -> str | None:
    """The JSON object that a damaged payload still holds whole, as its text; null if there is none.

    The payload may be the object itself, or be encoded in URL-safe base64, with any
    padding, as gzip or zlib data without valid checksums. Nothing is guessed.
    """
    if json_kind(payload) == "object":
        return payload
    letters = payload.translate({ord(c): None for c in ASCII_WHITESPACE} | {ord("-"): "+", ord("_"): "/"}).rstrip("=")
    if len(letters) % 4 == 1 or not re.fullmatch("[A-Za-z0-9+/]+", letters):
        return None
    out = inflate_damaged(b64decode_clean(letters))
    try:
        text = None if out is None else out.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text if text is not None and json_kind(text) == "object" else None


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def loads_strict(text: str, parse_float=float):
    """Parse text that must hold exactly one JSON value (RFC 8259).

    NaN and Infinity are rejected; white space around the value is allowed.
    An escaped surrogate without its partner, as cut-off emoji leave behind,
    becomes U+FFFD, because no UTF-8 text can hold it. Raises ValueError (or
    RecursionError for absurd nesting) otherwise.
    """
    value = json.loads(text, parse_constant=_reject_constant, parse_float=parse_float)
    return _without_lone_surrogates(value) if "\\ud" in text or "\\uD" in text else value


def _without_lone_surrogates(value):
    if isinstance(value, str):
        return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    if isinstance(value, list):
        return [_without_lone_surrogates(v) for v in value]
    if isinstance(value, dict):
        return {_without_lone_surrogates(k): _without_lone_surrogates(v) for k, v in value.items()}
    return value


def kind_of(value) -> str:
    """JSON kind of a parsed value."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def fine_kind(value) -> str:
    """Kind with numbers split by spelling: integer (no fraction or exponent) or fraction."""
    if isinstance(value, bool) or value is None:
        return kind_of(value)
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "fraction"
    return kind_of(value)


def json_kind(text: str) -> str | None:
    """Kind of the single JSON value in ``text``, or None when it is not exactly one value."""
    try:
        return kind_of(loads_strict(text))
    except (ValueError, RecursionError):
        return None


def first_value_split(text: str) -> tuple[str, str] | None:
    """(kind, trailing) when text holds one complete JSON value followed by more non-white text."""
    i = len(text) - len(text.lstrip(JSON_WHITESPACE))
    try:
        value, end = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(text, i)
    except (ValueError, RecursionError):
        return None
    rest = text[end:]
    if rest.strip(JSON_WHITESPACE) == "":
        return None
    return kind_of(value), rest


def without_keys(text: str, names: frozenset) -> str | None:
    """The JSON object without top-level keys that case-fold to one of ``names``; null for other texts.

    What stays is copied from the text, so numbers keep their digits and repeated keys all stay.
    """
    try:
        if not isinstance(loads_strict(text), dict):
            return None
    except (ValueError, RecursionError):
        return None
    blanks, decode = re.compile(r"[ \t\n\r]*"), json.JSONDecoder().raw_decode
    kept = []
    at = blanks.match(text, text.index("{") + 1).end()
    while text[at] != "}":
        begin = blanks.match(text, at + (text[at] == ",")).end()
        key, at = decode(text, begin)
        colon = blanks.match(text, at).end()
        _, end = decode(text, blanks.match(text, colon + 1).end())
        if key.casefold() not in names:
            kept.append(text[begin:end])
        at = blanks.match(text, end).end()
    return "{" + ",".join(kept) + "}"


def gzip_text(text: str) -> str:
    """UTF-8 bytes, one gzip member (level 6, mtime 0), standard base64 without line breaks."""
    buf = io.BytesIO()
    with gzip.GzipFile(fileobj=buf, mode="wb", compresslevel=6, mtime=0) as gz:
        gz.write(text.encode("utf-8"))
    return base64.b64encode(buf.getvalue()).decode("ascii")


def gunzip_payload(payload: str) -> str | None:
    """Inverse of gzip_text for clean payloads; None when it does not decode."""
    try:
        raw = base64.b64decode(payload, validate=True)
    except (binascii.Error, ValueError):
        return None
    out = inflate_members(raw)
    if out is None:
        return None
    try:
        return out.decode("utf-8")
    except UnicodeDecodeError:
        return None


def gzip_member_facts(payload: str) -> tuple[bool, str, int] | None:
    """(exactly one member, first three bytes as hex, size trailer) of a clean payload."""
    try:
        raw = base64.b64decode(payload, validate=True)
    except (binascii.Error, ValueError):
        return None
    d = zlib.decompressobj(31)
    try:
        d.decompress(raw)
    except zlib.error:
        return False, raw[:3].hex(), None
    single = d.eof and d.unused_data == b""
    isize = int.from_bytes(raw[-4:], "little") if len(raw) >= 4 else None
    return single, raw[:3].hex(), isize


# ---------------------------------------------------------------- canonical JSON


def _es_number(x: float) -> str:
    """ECMAScript Number-to-String, as RFC 8785 requires for JSON numbers."""
    if x != x or x in (float("inf"), float("-inf")):
        raise ValueError("number not representable in JSON")
    if x == 0:
        return "0"
    sign = "-" if x < 0 else ""
    d = decimal.Decimal(repr(abs(x))).normalize()
    _, digits, exp = d.as_tuple()
    s = "".join(map(str, digits))
    k = len(s)
    n = exp + k
    if k <= n <= 21:
        body = s + "0" * (n - k)
    elif 0 < n <= 21:
        body = s[:n] + "." + s[n:]
    elif -6 < n <= 0:
        body = "0." + "0" * (-n) + s
    else:
        e = n - 1
        mant = s[0] + ("." + s[1:] if k > 1 else "")
        body = mant + "e" + ("+" if e >= 0 else "-") + str(abs(e))
    return sign + body


def _exact_number(x) -> str:
    """Digits and exponent of an int or Decimal; numbers of equal value give equal text."""
    sign, digits, exponent = decimal.Decimal(x).as_tuple()
    spelled = "".join(map(str, digits)).lstrip("0")
    kept = spelled.rstrip("0")
    return f"{'-' * sign}{kept}e{exponent + len(spelled) - len(kept)}" if kept else "0"


def _canon(value, out: list, number=None) -> None:
    if value is None:
        out.append("null")
    elif value is True:
        out.append("true")
    elif value is False:
        out.append("false")
    elif isinstance(value, str):
        out.append(json.dumps(value, ensure_ascii=False))
    elif number is not None and isinstance(value, (int, decimal.Decimal)):
        out.append(number(value))
    elif isinstance(value, (int, float)):
        try:
            out.append(_es_number(float(value)))
        except OverflowError:
            out.append(str(value))
    elif isinstance(value, list):
        out.append("[")
        for i, item in enumerate(value):
            if i:
                out.append(",")
            _canon(item, out, number)
        out.append("]")
    else:
        out.append("{")
        for i, key in enumerate(sorted(value, key=lambda k: k.encode("utf-16-be", "surrogatepass"))):
            if i:
                out.append(",")
            out.append(json.dumps(key, ensure_ascii=False))
            out.append(":")
            _canon(value[key], out, number)
        out.append("}")


def canonical(value) -> str:
    """Serialise a parsed JSON value by the JSON Canonicalization Scheme (RFC 8785)."""
    out: list = []
    _canon(value, out)
    return "".join(out)


def canonical_text(text: str) -> str | None:
    """Canonical form of the single JSON value in text, or None when it is not one value."""
    try:
        return canonical(loads_strict(text))
    except (ValueError, RecursionError):
        return None


def value_key(value) -> str:
    """Text that two values parsed with Decimal fractions share exactly when they are equal."""
    out: list = []
    _canon(value, out, _exact_number)
    return "".join(out)


def value_key_text(text: str) -> str | None:
    """Comparison text of the single JSON value in text, or None when it is not one value."""
    try:
        return value_key(loads_strict(text, decimal.Decimal))
    except (ValueError, RecursionError):
        return None


def compact(value) -> str:
    """Compact JSON text of a parsed value, non-ASCII kept."""
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def value_as_text(value) -> str | None:
    """A string as is, null as None, anything else as compact JSON text."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return compact(value)


class _Spelled(str):
    """A JSON number as its text."""


def number_texts(text: str, names) -> dict:
    """The named top-level numbers of a valid JSON object text as they are spelled; None for other values."""
    doc = json.loads(text, parse_float=_Spelled, parse_int=_Spelled)
    return {n: str(doc[n]) if isinstance(doc.get(n), _Spelled) else None for n in names}


# ---------------------------------------------------------------- type leaves


def type_leaves(value, prefix: tuple = (), acc: set | None = None) -> set:
    """Distinct (path, kind) pairs of a parsed JSON value, for schema inference.

    Object fields add their name to the path and array elements add the
    marker ``[]``. Kinds: null, boolean, integer, fraction, string, object,
    array; an integer outside 64 bits is ``wide`` up to 38 digits, and ``huge``
    beyond.
    """
    if acc is None:
        acc = set()
    k = fine_kind(value)
    if k == "integer" and not -(2**63) <= value < 2**63:
        k = "wide" if abs(value) < 10**38 else "huge"
    acc.add((prefix, k))
    if k == "object":
        for key, item in value.items():
            type_leaves(item, prefix + (key,), acc)
    elif k == "array":
        for item in value:
            type_leaves(item, prefix + ("[]",), acc)
    return acc


# ---------------------------------------------------------------- names


def fold(text: str) -> str:
    """Unicode case folding."""
    return text.casefold()


def squash(text: str) -> str:
    """Trim and collapse white-space runs to one space."""
    return " ".join(text.split())


def house_key(text: str) -> str:
    """Key for matching house names: trimmed, white space collapsed, case-folded."""
    return squash(text).casefold()


def name_key(text: str) -> str:
    """Key for matching ruler names: NFKC, case-folded, trimmed, white space collapsed."""
    return squash(unicodedata.normalize("NFKC", text).casefold())


# ---------------------------------------------------------------- conformance


def conforms(value, spec) -> bool:
    """Whether a parsed JSON value has the kind a Spark type (as ``DataType.jsonValue()``) declares.

    Null conforms to anything. string needs a JSON string, long an integer
    within 64 bits, integer within 32 bits, double any number, boolean a
    boolean, arrays need every element to conform, structs need an object
    whose keys are all declared and whose values conform.
    """
    if value is None:
        return True
    if isinstance(spec, str):
        if spec == "string":
            return isinstance(value, str)
        if spec in ("long", "integer", "short", "byte"):
            bits = {"long": 64, "integer": 32, "short": 16, "byte": 8}[spec]
            return (
                isinstance(value, int)
                and not isinstance(value, bool)
                and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
            )
        if spec in ("double", "float") or spec.startswith("decimal"):
            return isinstance(value, (int, float)) and not isinstance(value, bool)
        if spec == "boolean":
            return isinstance(value, bool)
        return False
    kind = spec.get("type")
    if kind == "array":
        return isinstance(value, list) and all(conforms(v, spec["elementType"]) for v in value)
    if kind == "struct":
        if not isinstance(value, dict):
            return False
        fields = {f["name"]: f["type"] for f in spec["fields"]}
        return all(k in fields and conforms(v, fields[k]) for k, v in value.items())
    return False


def realm_key(text: str) -> str:
    """Key for grouping realm names: trimmed and case-folded."""
    return text.strip().casefold()
