"""Turning decoded payload text into typed nested columns, and back.

Schema inference is distributed: each task lists the distinct (path, kind)
pairs of its documents, Spark de-duplicates them with a map-side partial
aggregate, and only the merged set, whose size is bounded by the schema and
not by the data, reaches the driver to become a ``StructType``. Parsing then
uses the built-in ``from_json`` with a corrupt-record field, so values that
do not fit the schema are detected rather than silently nulled field by
field.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.functions import udfs
from unfurl.operators.payload import DECODED, check_payload_column, replace_in_place, with_decoded
from unfurl.sources.lines import BLANK

CORRUPT = "__corrupt"
ARRAY_ELEMENT = "[]"


def _resolve(kinds_by_path: dict, children: dict, path: tuple) -> T.DataType:
    kinds = kinds_by_path.get(path, set()) - {"null"}
    if not kinds:
        return T.StringType()
    if kinds <= {"integer"}:
        return T.LongType()
    if kinds <= {"integer", "wide"}:
        return T.DecimalType(38, 0)
    if kinds <= {"integer", "fraction"}:
        return T.DoubleType()
    if kinds == {"boolean"}:
        return T.BooleanType()
    if kinds == {"string"}:
        return T.StringType()
    if kinds == {"object"}:
        names = sorted(n for n in children.get(path, ()) if n != ARRAY_ELEMENT)
        if path and not names:
            # Parquet has no empty structs; the text keeps the value.
            return T.StringType()
        return T.StructType(
            [T.StructField(n, _resolve(kinds_by_path, children, path + (n,)), True) for n in names]
        )
    if kinds == {"array"}:
        return T.ArrayType(_resolve(kinds_by_path, children, path + (ARRAY_ELEMENT,)), True)
    return T.StringType()


def merge_type_leaves(pairs) -> T.DataType | None:
    """Merge (path, kind) pairs into one Spark type.

    Rules: objects merge by field name into structs with fields sorted by
    name; arrays merge their elements; integers are bigint, or
    decimal(38,0) when one exceeds 64 bits; integers mixed with fractions are
    double; any other conflict, an object that is always empty, and a value
    that is only ever null, is string. Returns None when there are no documents.

    Names that differ only in case (``Nm`` and ``nm``) are different fields, as
    in JSON. Spark writes and reads such types in a session from
    ``session.exact_names``.
    """
    kinds_by_path: dict = defaultdict(set)
    children: dict = defaultdict(set)
    for path, kind in pairs:
        path = tuple(path)
        kinds_by_path[path].add(kind)
        if path:
            children[path[:-1]].add(path[-1])
    if () not in kinds_by_path:
        return None
    return _resolve(kinds_by_path, children, ())


def _distinct_leaves(leaves: DataFrame) -> list[tuple]:
    # distinct() is a hash aggregate with a map-side partial step; its output
    # is bounded by the number of distinct paths in the schema.
    pairs = leaves.select(F.col("l.path").alias("path"), F.col("l.kind").alias("kind")).distinct().collect()
    return [(r["path"], r["kind"]) for r in pairs]


def json_leaves(df: DataFrame, text: Column) -> list[tuple]:
    """Distinct (path, kind) pairs of the JSON documents in a text column (texts that are not one JSON value are skipped)."""
    return _distinct_leaves(df.select(F.explode(udfs.type_leaves(text)).alias("l")))


def infer_json_type(df: DataFrame, text: Column) -> T.DataType | None:
    """Merged type of the JSON documents in a text column."""
    return merge_type_leaves(json_leaves(df, text))


def payload_leaves(df: DataFrame, column: str = "gzip", max_bytes: int | None = None) -> list[tuple]:
    """Distinct (path, kind) pairs of every payload that decodes to exactly one JSON value.

    The decode step emits each document's pairs from the same parse that
    validates it, so no decoded text travels back to the JVM.
    """
    d = with_decoded(df.select(column), column, text=False, leaves=True, max_bytes=max_bytes)
    return _distinct_leaves(d.select(F.explode(F.col(DECODED)["leaves"]).alias("l")))


def infer_payload_schema(df: DataFrame, column: str = "gzip", max_bytes: int | None = None) -> T.DataType | None:
    """Merged type of every payload that decodes to exactly one JSON value."""
    return merge_type_leaves(payload_leaves(df, column, max_bytes))


def as_type(schema) -> T.DataType:
    """A DataType from a DataType or a DDL string such as ``a STRING, b BIGINT``."""
    if isinstance(schema, T.DataType):
        return schema
    return T.DataType.fromDDL(schema) if hasattr(T.DataType, "fromDDL") else T._parse_datatype_string(schema)


def record_type(lines: DataFrame, line: str = "line") -> tuple[T.StructType, bool]:
    """Merged type of all lines that are exactly one JSON object, and whether other non-blank lines exist.

    One pass and one parse per line: the schema leaves of a line also tell
    whether it is one JSON object (its root leaf is an object).
    """
    text = F.col(line)
    found = lines.where(~text.rlike(BLANK)).select(udfs.type_leaves(F.when(F.is_valid_utf8(text), text)).alias("ls"))
    is_object = F.coalesce(F.exists("ls", lambda l: (F.size(l["path"]) == 0) & (l["kind"] == "object")), F.lit(False))
    bad = F.array(F.struct(F.array().cast("array<string>").alias("path"), F.lit("bad").alias("kind")))
    leaves = found.select(F.explode(F.when(is_object, F.col("ls")).otherwise(bad)).alias("l")).distinct().collect()
    pairs = [(r["l"]["path"], r["l"]["kind"]) for r in leaves]
    dtype = merge_type_leaves([(p, k) for p, k in pairs if k != "bad"])
    return dtype if isinstance(dtype, T.StructType) else T.StructType([]), any(k == "bad" for _, k in pairs)


def parse_json(text: Column, dtype: T.DataType) -> Column:
    """Struct ``value, bad``: text parsed as ``dtype``, and whether it failed to fit.

    The text is wrapped as ``{"p": <text>}`` so objects, arrays and scalars
    all parse the same way. Field names match exactly (case-sensitive); a
    JSON number or object under a string field gives its JSON text; a value
    that cannot take its declared type marks the whole document as bad.
    """
    schema = T.StructType([T.StructField("p", dtype, True), T.StructField(CORRUPT, T.StringType(), True)])
    wrapped = F.concat(F.lit('{"p":'), text, F.lit("}"))
    parsed = F.from_json(wrapped, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    return F.struct(
        F.when(parsed[CORRUPT].isNull(), parsed["p"]).alias("value"),
        (text.isNotNull() & parsed[CORRUPT].isNotNull()).alias("bad"),
    )


def extract_nested(
    df: DataFrame,
    column: str = "gzip",
    output: str = "extractedJson",
    schema=None,
    on_error: str = "fail",
    max_bytes: int | None = None,
) -> DataFrame:
    """Replace a payload column, in place, by its parsed document.

    With no schema, one distributed inference pass merges the types of all
    payloads that decode to exactly one JSON value. With a schema (DDL or
    DataType) the data is read once and nothing is inferred. A payload that
    does not decode, is not exactly one JSON value or does not fit the
    schema fails the query (``on_error="fail"``, the default) or gives null
    (``on_error="null"``). Null payloads give null. Other columns keep their
    values and positions; a payload can never add or change outer columns.
    Keys that differ only in case are fields of their own. To select, write or
    read back both, open ``df`` in a session from ``session.exact_names``.
    With ``max_bytes``, a payload that inflates beyond it counts as one that
    does not decode: the guard against expansion bombs, which also bounds
    the memory one value can take in a task.
    """
    if on_error not in ("null", "fail"):
        raise ValueError("on_error must be 'null' or 'fail'")
    check_payload_column(df, column)
    dtype = as_type(schema) if schema is not None else infer_payload_schema(df, column, max_bytes)
    if dtype is None:
        dtype = T.StringType()
    d = with_decoded(df, column, text=True, kind=True, max_bytes=max_bytes)
    dec = F.col(DECODED)
    good_text = F.when(dec["kind"].isNotNull(), dec["text"])
    parsed = parse_json(good_text, dtype)
    value = parsed["value"]
    if on_error == "fail":
        bad = F.col(f"`{column}`").isNotNull() & (dec["kind"].isNull() | parsed["bad"])
        value = F.when(bad, F.raise_error(F.lit(f"undecodable payload in column {column}"))).otherwise(value)
    return replace_in_place(d, column, value, output).drop(DECODED)


def assemble_nested_json(
    df: DataFrame, column: str = "gzip", keep=(), output: str = "extractedJson", on_error: str = "null"
) -> DataFrame:
    """One JSON document per row: the kept columns plus the payload's document as a JSON value.

    The kept columns are serialised by ``to_json`` (nulls written, strings
    escaped); the document is spliced in as its own text, so it stays exactly
    the JSON value that was sent. Payloads that do not decode to exactly one
    JSON value give ``null`` (``on_error="null"``) or fail the query
    (``on_error="fail"``).
    """
    if on_error not in ("null", "fail"):
        raise ValueError("on_error must be 'null' or 'fail'")
    outer = F.to_json(F.struct(*[F.col(c) for c in keep]), {"ignoreNullFields": "false"})
    d = with_decoded(df, column, text=True, kind=True)
    dec = F.col(DECODED)
    doc_text = F.coalesce(F.when(dec["kind"].isNotNull(), dec["text"]), F.lit("null"))
    if on_error == "fail":
        bad = F.col(f"`{column}`").isNotNull() & dec["kind"].isNull()
        doc_text = F.when(bad, F.raise_error(F.lit(f"undecodable payload in column {column}"))).otherwise(doc_text)
    head = F.expr("substring(__outer, 1, length(__outer) - 1)")
    sep = F.when(F.length("__outer") > 2, F.lit(",")).otherwise(F.lit(""))
    return d.withColumn("__outer", outer).select(
        *[F.col(c) for c in keep],
        F.concat(head, sep, F.lit(f'"{output}":'), doc_text, F.lit("}")).alias("doc"),
    )


def schema_rows(schema: T.StructType, side: str) -> list[tuple]:
    """(side, dotted path, simple type name, nullable) for every field; array elements add no segment."""
    rows: list[tuple] = []

    def simple(dt: T.DataType) -> str:
        if isinstance(dt, T.StructType):
            return "struct"
        if isinstance(dt, T.ArrayType):
            return "array"
        if isinstance(dt, T.MapType):
            return "map"
        return dt.simpleString()

    def walk(dt: T.DataType, prefix: str) -> None:
        while isinstance(dt, T.ArrayType):
            dt = dt.elementType
        if isinstance(dt, T.StructType):
            for f in dt.fields:
                path = f"{prefix}.{f.name}" if prefix else f.name
                rows.append((side, path, simple(f.dataType), True if f.nullable else False))
                walk(f.dataType, path)

    walk(schema, "")
    return rows


def schema_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "side string, path string, data_type string, nullable boolean")
