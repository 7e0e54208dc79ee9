"""Raw JSON-lines records: numbering lines of files and reading them as envelopes.

A line is a record when it is exactly one JSON object (checked strictly);
empty and white-space-only lines are not records; anything else is
malformed. Field values are read by JSON kind through VARIANT parsing in
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unfurl.functions import udfs

BLANK = r"^[ \t\r\n]*$"


def line_class(line: Column) -> Column:
    """'blank', 'record' (exactly one JSON object) or 'malformed'."""
    valid = F.is_valid_utf8(line)
    return F.when(line.rlike(BLANK), F.lit("blank")).when(
        udfs.json_kind(F.when(valid, line)) == "object", F.lit("record")
    ).otherwise(F.lit("malformed"))


def text_of(v: Column) -> Column:
    """A JSON string as is, a number as its digits, anything else null."""
    kind = F.schema_of_variant(v)
    return F.when(kind == "STRING", v.cast("string")).when(
        kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL"), F.to_json(v)
    )


def numbered_lines(spark: SparkSession, path: str, chosen=None, root: str | None = None) -> DataFrame:
    """The chosen lines of every file under ``path`` with (file_name, line_no, line).

    ``chosen`` maps the column of lines to a condition; the default takes all.
    Line numbers are 1-based within a file. Rows of one file split are read
    consecutively by one task, so a line's index in its split is its
    ``monotonically_increasing_id`` less the split's first id. One aggregate per
    split counts its lines and gathers the chosen ones, and a running sum over
    a file's splits gives the numbers; the files are read once. ``file_name``
    is the path relative to ``root`` (default: ``path``).
    """
    root = (root or path).rstrip("/")
    raw = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n").select(
        F.col("value").alias("line"),
        # Paths in the metadata are URL-encoded, but a plus sign stands for itself.
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
    )
    if chosen is not None:
        raw = raw.withColumn("chosen", chosen(F.col("line")))
    wanted = F.lit(True) if chosen is None else F.col("chosen")
    per_split = raw.groupBy("file_path", "block").agg(
        F.min("seq").alias("first"), F.count(F.lit(1)).alias("n"),
        F.collect_list(F.when(wanted, F.struct("seq", "line"))).alias("found"),
    )
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    numbered = per_split.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return numbered.select("file_path", "offset", "first", F.explode("found").alias("x")).select(
        _relative(F.col("file_path"), _qualified_prefix(spark, root)).alias("file_name"),
        (F.col("offset") + F.col("x.seq") - F.col("first") + 1).cast("bigint").alias("line_no"),
        F.col("x.line").alias("line"),
    )


SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _qualified_prefix(spark: SparkSession, root: str) -> str:
    import re

    from unfurl.session import qualified

    return re.sub(SCHEME, "", qualified(spark, root)) + "/"


def _relative(path: Column, prefix: str) -> Column:
    bare = F.regexp_replace(path, SCHEME, "")
    return F.when(bare.startswith(prefix), F.substring(bare, len(prefix) + 1, 1 << 30)).otherwise(bare)


def envelope_fields(line: Column, names=("cty", "nm", "yrs", "gzip", "hse", "sent")) -> Column:
    """Struct of the named top-level values of a line, each as a VARIANT (null when absent)."""
    return F.from_json(line, ", ".join(f"`{n}` variant" for n in names))


def payload_of(fields: Column) -> Column:
    """The gzip value when it is a JSON string, else null."""
    g = fields["gzip"]
    return F.when(F.schema_of_variant(g) == "STRING", g.cast("string"))
