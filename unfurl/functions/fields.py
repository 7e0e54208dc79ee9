"""Reading top-level fields of JSON object texts by their JSON kind, in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def variant_fields(doc: Column, names) -> Column:
    """Struct of the named top-level values of a JSON object text, each as a VARIANT.

    A parse with VARIANT fields keeps every JSON kind distinct (a string
    "1" is not the number 1) without a Python round trip.
    """
    return F.from_json(doc, ", ".join(f"`{n}` variant" for n in names))


def string_value(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def string_fields(doc: Column, names) -> dict:
    """name -> column holding that key's value when it is a JSON string, else null."""
    parsed = variant_fields(doc, names)
    return {n: string_value(parsed[n]) for n in names}


def integer_value(v: Column) -> Column:
    """The value as bigint when it is a JSON integer that fits in 64 bits, else null."""
    return F.when(F.schema_of_variant(v) == "BIGINT", v.cast("bigint"))


def array_length(v: Column) -> Column:
    """Element count when the value is a JSON array, else null."""
    return F.when(F.schema_of_variant(v).startswith("ARRAY"), F.json_array_length(F.to_json(v))).cast("bigint")


def value_text(v: Column) -> Column:
    """A JSON string as is, JSON null or absent as null, any other value as compact JSON text."""
    kind = F.schema_of_variant(v)
    return F.when(kind == "STRING", v.cast("string")).when(kind != "VOID", F.to_json(v))


def is_respelled(v: Column) -> Column:
    """Whether the value is a number that a VARIANT may spell otherwise: with a fraction, an exponent or over 64 bits."""
    return F.coalesce(F.schema_of_variant(v).rlike("^(DOUBLE|DECIMAL|FLOAT)"), F.lit(False))


def array_items(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``, else null (so exploding it gives no rows)."""
    return F.when(F.schema_of_variant(v).startswith("ARRAY"), v.cast("array<variant>"))


def object_field(v: Column, name: str) -> Column:
    """The value under ``name`` when ``v`` is a JSON object, as a VARIANT; null otherwise or when absent."""
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), F.variant_get(v, f"$['{name}']", "variant"))
