"""Independent, slow plain-Python implementations used to check the Spark queries.

The gzip reader parses the RFC 1952 header by hand and checks CRC-32 and
size itself, so it shares no code path with the library's codec.
"""

from __future__ import annotations

import binascii
import json
import re
import struct
import zlib

B64 = re.compile(r"[A-Za-z0-9+/]*={0,2}")


def strip_ws(s: str) -> str:
    return "".join(ch for ch in s if ch not in " \t\n\r\x0b\x0c")


def b64_ok(s: str) -> bool:
    if not B64.fullmatch(s):
        return False
    if len(s) % 4 == 1:
        return False
    if "=" in s and len(s) % 4:
        return False
    return True


def read_member(data: bytes, pos: int):
    """(output, next position) of the gzip member at pos, or None if it is not a valid member."""
    if data[pos:pos + 2] != b"\x1f\x8b" or len(data) < pos + 10 or data[pos + 2] != 8:
        return None
    flg = data[pos + 3]
    i = pos + 10
    if flg & 4:
        if len(data) < i + 2:
            return None
        xlen = struct.unpack("<H", data[i:i + 2])[0]
        i += 2 + xlen
    for bit in (8, 16):
        if flg & bit:
            end = data.find(b"\x00", i)
            if end < 0:
                return None
            i = end + 1
    if flg & 2:
        i += 2
    if i > len(data):
        return None
    d = zlib.decompressobj(-15)
    try:
        out = d.decompress(data[i:])
    except zlib.error:
        return None
    if not d.eof:
        return None
    tail = d.unused_data
    if len(tail) < 8:
        return None
    crc, size = struct.unpack("<II", tail[:8])
    if crc != (binascii.crc32(out) & 0xFFFFFFFF) or size != (len(out) & 0xFFFFFFFF):
        return None
    return out, len(data) - len(tail) + 8


def inflate(data: bytes):
    first = read_member(data, 0)
    if first is None:
        return None
    out, pos = first
    parts = [out]
    while data[pos:pos + 2] == b"\x1f\x8b":
        nxt = read_member(data, pos)
        if nxt is None:
            return None
        parts.append(nxt[0])
        pos = nxt[1]
    return b"".join(parts)


def classify(payload):
    """(status, raw bytes, output bytes, text) of a payload, checking in the documented order."""
    if payload is None:
        return "null_payload", None, None, None
    s = strip_ws(payload)
    if s == "":
        return "empty", None, None, None
    if not b64_ok(s):
        return "bad_base64", None, None, None
    raw = binascii.a2b_base64(s + "=" * (-len(s) % 4))
    out = inflate(raw)
    if out is None:
        return "not_gzip", raw, None, None
    try:
        text = out.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", raw, out, None
    try:
        json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json", raw, out, text
    return "ok", raw, out, text
