"""Combining extracts that were written apart, each with a document type of its own."""

from __future__ import annotations

import json
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.operators import nesting
from unfurl.sources import files

#: Column metadata that holds the JSON kinds behind a document type.
KINDS = "json_kinds"


def write_extract(df: DataFrame, path: str, column: str = "gzip", output: str = "extractedJson") -> None:
    """Extract payloads leniently, their type inferred from ``df`` alone, and write them as Parquet.

    A string column doesn't tell whether it ever held a string, or only nulls.
    So the JSON kinds behind the type are kept in the column's metadata.
    """
    leaves = nesting.payload_leaves(df, column)
    dtype = nesting.merge_type_leaves(leaves)
    if dtype is None or dtype == T.StructType([]):
        dtype = T.StringType()  # Parquet has no structs without fields
    nested = nesting.extract_nested(df, column, output, schema=dtype, on_error="null")
    files.write_parquet(nested.withMetadata(output, {KINDS: json.dumps(leaves)}), path)


def json_kinds(df: DataFrame, column: str) -> list:
    """The JSON kinds behind a written document column; of other writers' columns, those of its values."""
    known = df.schema[column].metadata.get(KINDS)
    if known is not None:
        return json.loads(known)
    wrapped = nesting.json_leaves(df, F.to_json(F.struct(F.col(f"`{column}`").alias("doc"))))
    return [(path[1:], kind) for path, kind in wrapped if path]


def retyped(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """A document value of type ``source`` as ``target``, which merges ``source`` with other types.

    Fields that ``source`` lacks are null. Where an object or array meets a string in
    another extract, it becomes JSON text without its null fields.
    """
    if source == target:
        return value
    if isinstance(target, T.StructType) and isinstance(source, T.StructType):
        have = {f.name: f.dataType for f in source.fields}
        fields = [
            (retyped(value.getField(f.name), have[f.name], f.dataType) if f.name in have else F.lit(None).cast(f.dataType))
            .alias(f.name)
            for f in target.fields
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(target, T.ArrayType) and isinstance(source, T.ArrayType):
        return F.transform(value, lambda item: retyped(item, source.elementType, target.elementType))
    if isinstance(target, (T.StructType, T.ArrayType)):
        return F.from_json(value.cast("string"), target)  # only nulls, or objects that are all empty
    if isinstance(source, (T.StructType, T.ArrayType)):
        return F.to_json(value)
    return value.cast(target)


def combine_extracts(spark: SparkSession, paths: list[str], column: str = "extractedJson") -> DataFrame:
    """All rows of several Parquet extracts, their documents under one merged type.

    Types merge as if all documents had been extracted together. ``spark`` must tell
    names apart by case (``session.exact_names``). Extracts of the same type
    are read together, so the plan grows with the types, not with the extracts.
    """
    alike, leaves = defaultdict(list), set()
    for path in paths:
        df = spark.read.parquet(path)
        alike[df.schema.simpleString()].append(path)
        leaves |= {(tuple(p), kind) for p, kind in json_kinds(df, column)}
    target = nesting.merge_type_leaves(leaves) or T.StringType()
    parts = []
    for same in alike.values():
        df = spark.read.parquet(*same)
        value = retyped(F.col(f"`{column}`"), df.schema[column].dataType, target)
        parts.append(df.withColumn(column, value).withMetadata(column, {KINDS: json.dumps(sorted(leaves))}))
    return reduce(DataFrame.unionByName, parts)
