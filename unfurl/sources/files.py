"""Folders of JSON-lines files in, JSON-lines or Parquet folders out.

Writers never change session settings: marker and summary files are turned
off per write through the writer's options, which Spark passes to the
Hadoop job configuration of that write only. Every overwrite first checks
that the plan does not read from the folder it is about to replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl import session
from unfurl.operators import nesting
from unfurl.sources.lines import line_class

# Per-write options: no _SUCCESS marker, no Parquet summary files.
NO_MARKERS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "parquet.summary.metadata.level": "NONE",
}

# JSON text options that keep our values exact: microsecond timestamps in UTC.
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class UnsafeOutputPath(ValueError):
    """The output folder is read by the plan that would overwrite it."""


def scan_json_dir(spark: SparkSession, path: str, schema=None, mode: str = "PERMISSIVE", **options) -> DataFrame:
    """Read every JSON-lines file in a folder as one table.

    Every line that is not empty gives one row. Without a schema, all lines
    together give one (fields sorted by name, integers bigint, fractions double,
    other conflicts string), with ``_corrupt_record`` in front. A line that is not
    exactly one JSON object has null fields and stands in that column. Only line
    feeds end a line. Keys that differ only in case are columns of their own.
    With a schema no inference pass runs and Spark's own JSON reader decides
    what it accepts. ``mode="FAILFAST"`` fails on the first malformed line.
    """
    spark = session.exact_names(spark)
    if schema is not None or mode.upper() != "PERMISSIVE":
        reader = spark.read.options(mode=mode, lineSep="\n", **JSON_TIME_OPTIONS, **options)
        return (reader.option("samplingRatio", 1.0) if schema is None else reader.schema(schema)).json(path)
    lines = spark.read.options(**options).text(path, lineSep="\n").select(F.col("value").alias("line"))
    # With Windows line ends, an empty line still holds its carriage return.
    lines = lines.where(~F.col("line").isin("", "\r"))
    dtype, _ = nesting.record_type(lines)
    good = line_class(F.col("line")) == "record"
    rows = lines.withColumn("good", good).select(
        F.when(~F.col("good"), F.col("line")).alias("_corrupt_record"),
        nesting.parse_json(F.when(F.col("good"), F.col("line")), dtype)["value"].alias("r"),
    )
    fields = [F.col(f"r.`{f.name}`").alias(f.name) for f in dtype.fields]
    return rows.select("_corrupt_record", *fields)


def check_output_path(df: DataFrame, path: str) -> None:
    """Refuse to write into a folder that the plan reads from (it would be deleted first)."""
    import re

    spark = df.sparkSession
    if not session.exists(spark, path):
        return
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    out = re.sub(scheme, "", session.qualified(spark, path))
    for f in df.inputFiles():
        bare = re.sub(scheme, "", f)
        if bare == out or bare.startswith(out + "/"):
            raise UnsafeOutputPath(f"refusing to overwrite {path}: the query reads {f}")


def write_json(df: DataFrame, path: str, single_file: bool = True, mode: str = "overwrite", stored: bool = False) -> None:
    """Write JSON lines; ``single_file`` gives exactly one part file.

    For a single file, all tasks first store the finished rows as compressed
    Parquet, and one writer then reads those columns, which are far smaller than
    shuffled rows. ``stored`` tells that ``df`` only reads such files. Use
    ``single_file=False`` for outputs too large for one task.
    """
    check_output_path(df, path)
    spark = df.sparkSession
    staged = session.scratch_path(spark, "single_file") if single_file and not stored else None
    try:
        if staged:
            write_parquet(df, staged, compression="zstd")
            df = spark.read.schema(df.schema).parquet(staged)
        out = df.coalesce(1) if single_file else df
        out.write.mode(mode).options(**NO_MARKERS, **JSON_TIME_OPTIONS).json(path)
    finally:
        if staged:
            session.discard_scratch(spark, staged)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None, compression: str | None = None) -> None:
    """Write Parquet, keeping the input's parallelism and nested types."""
    check_output_path(df, path)
    w = df.write.mode(mode).options(**NO_MARKERS)
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.parquet(path)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a folder (not hidden, not markers)."""
    return [n for n in session.list_names(spark, path) if not n.startswith((".", "_"))]


def marker_files(spark: SparkSession, path: str) -> list[str]:
    """Names of files starting with an underscore (_SUCCESS, _metadata, _common_metadata)."""
    return [n for n in session.list_names(spark, path) if n.startswith("_")]
