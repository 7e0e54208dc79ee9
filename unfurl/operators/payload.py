"""Payload column operators: decode, classify, encode and audit.

All operators are narrow DataFrame transforms (no shuffle). The payload
column is decoded once per row by the Arrow UDF in
``unfurl.functions.payload``; every other column passes through in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unfurl.functions.payload import cleaned, compressed, decoded, state_of, status_of

DECODED = "__decoded"


def check_payload_column(df: DataFrame, column: str) -> None:
    """Reject a payload column that is missing or not a string, before any Spark work."""
    if column not in df.columns:
        raise ValueError(f"payload column {column!r} not found; columns are {df.columns}")
    dtype = df.schema[column].dataType.simpleString()
    if dtype != "string":
        raise ValueError(f"payload column {column!r} must be a string, not {dtype}")


def with_decoded(
    df: DataFrame,
    column: str = "gzip",
    *,
    text: bool = True,
    kind: bool = True,
    max_bytes: int | None = None,
    into: str = DECODED,
    leaves: bool = False,
) -> DataFrame:
    """Add the decoded struct (state, gz_bytes, out_bytes, utf8, text, kind) as column ``into``.

    The payload's JVM-side state (null, empty, bad base64, valid base64) is
    computed once in its own projection and reused by ``status_of``.
    """
    check_payload_column(df, column)
    col = F.col(f"`{column}`")
    # White space is removed once, into its own column, and the state is
    # computed from it once; both are reused by the decode step.
    staged = df.withColumn("__clean", cleaned(col))
    staged = staged.withColumn("__state", state_of(col, F.col("__clean")))
    return staged.withColumn(
        into,
        decoded(col, text=text, kind=kind, max_bytes=max_bytes, state=F.col("__state"), leaves=leaves,
                clean=F.col("__clean")),
    ).drop("__state", "__clean")


def replace_in_place(df: DataFrame, column: str, value: Column, output: str) -> DataFrame:
    """Swap ``column`` for ``value`` named ``output``, keeping the column position."""
    return df.select(*[value.alias(output) if c == column else F.col(f"`{c}`") for c in df.columns])


def decompress_column(
    df: DataFrame,
    column: str = "gzip",
    output: str | None = None,
    on_error: str = "fail",
    max_bytes: int | None = None,
) -> DataFrame:
    """Replace a payload column by its decoded text, in the same position.

    A payload decodes when, ignoring ASCII white space, it is standard base64
    (padding optional) of complete gzip members with valid CRCs, joined, that
    form valid UTF-8. ``on_error="fail"`` (the default, the job's policy)
    raises an error naming the column as soon as such a value is read;
    ``on_error="null"`` turns such payloads into null and keeps the row. Null
    payloads give null under both policies. With ``max_bytes``, a payload
    that inflates beyond it counts as undecodable.
    """
    if on_error not in ("null", "fail"):
        raise ValueError("on_error must be 'null' or 'fail'")
    d = with_decoded(df, column, kind=False, max_bytes=max_bytes)
    text = F.col(DECODED)["text"]
    if on_error == "fail":
        text = F.when(
            F.col(f"`{column}`").isNotNull() & text.isNull(),
            F.raise_error(F.lit(f"undecodable payload in column {column}")),
        ).otherwise(text)
    return replace_in_place(d, column, text, output or column).drop(DECODED)


def decompress_or_null(df: DataFrame, column: str = "gzip", output: str | None = None) -> DataFrame:
    """Lenient decoding: undecodable payloads become null and every row stays."""
    return decompress_column(df, column, output, on_error="null")


def decompress_strict(df: DataFrame, column: str = "gzip", output: str | None = None) -> DataFrame:
    """Strict decoding: the query fails on the first undecodable payload it reads."""
    return decompress_column(df, column, output, on_error="fail")


def payload_status(df: DataFrame, column: str = "gzip", keep_text: bool = False) -> DataFrame:
    """Add ``status`` (first failed check, or ok), ``text_bytes`` and, optionally, ``text`` and ``kind``.

    Statuses in check order: null_payload, empty, bad_base64, not_gzip,
    bad_utf8, not_json, ok. text_bytes is the UTF-8 length of the decoded
    output for bad_utf8, not_json and ok.
    """
    d = with_decoded(df, column, text=keep_text, kind=True)
    dec = F.col(DECODED)
    status = status_of(dec)
    out = d.withColumn("status", status).withColumn(
        "text_bytes",
        F.when(F.col("status").isin("bad_utf8", "not_json", "ok"), dec["out_bytes"]),
    )
    if keep_text:
        out = out.withColumn("text", dec["text"]).withColumn("kind", dec["kind"])
    return out.drop(DECODED)


def compress_column(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """Replace a text column by its payload (UTF-8, gzip, base64 without line breaks)."""
    return replace_in_place(df, column, compressed(F.col(f"`{column}`")), output or column)


def roundtrip_audit(df: DataFrame, column: str, by: list[str]) -> DataFrame:
    """Per group: rows, null values and values restored exactly by compress then decompress."""
    packed = df.select(*[F.col(c) for c in by], F.col(column).alias("__orig"), compressed(F.col(column)).alias("__p"))
    restored = decompress_or_null(packed, "__p", "__back")
    return restored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("__orig").isNull()).alias("n_null"),
        F.count_if(F.col("__orig").isNotNull() & (F.col("__orig") == F.col("__back"))).alias("n_equal"),
    )
