"""Structured Streaming jobs over a folder where JSON-lines envelope files arrive.

For jobs that need line numbers each arriving file is read whole (``wholetext``)
and split into numbered lines, so the numbers need no state; the arrival time is
the file's modification time. Such files must fit in one row (under 2 GB), which
holds for feed files; use ``unfurl.job`` for arbitrarily large batch input.
Counts need no line numbers: they read files of any size line by line, in splits.

Sinks are idempotent per micro-batch: each batch writes its own
``batch_id=N`` folder with overwrite, so a batch replayed after a failure
replaces its own output and progress lives in the checkpoint. The same
query run with ``availableNow`` is a daily batch job that only ever reads
files it has not processed before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions import udfs
from unfurl.functions.payload import decoded, status_of
from unfurl.operators import nesting
from unfurl.operators.payload import with_decoded
from unfurl.session import exact_names, few_tasks
from unfurl.sources.files import NO_MARKERS
from unfurl.sources.lines import SCHEME, envelope_fields, line_class, payload_of, text_of

SENT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z$"


def line_stream(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None,
    state_partitions: int | None = None, numbered: bool = True,
) -> DataFrame:
    """Streaming lines of files arriving under root: file_name (relative), line_no, line, arrived_at.

    With ``numbered=False`` there is only ``line``, which keeps a carriage return at its end.

    Every micro-batch has a fixed cost, so for many small files limit its bytes rather than its files.
    Each partition of an aggregate's state is written in every micro-batch, even when it is empty;
    ``state_partitions`` limits them for aggregates with few groups.
    """
    import re

    from unfurl.session import qualified

    prefix = re.sub(SCHEME, "", qualified(spark, root)) + "/"
    reader = few_tasks(spark, state_partitions).readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if not numbered:
        return reader.option("lineSep", "\n").load(root).select(F.make_valid_utf8("value").alias("line"))
    files = reader.option("wholetext", "true").load(root).select(
        "value",
        F.regexp_replace(F.col("_metadata.file_path"), SCHEME, "").alias("path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )
    rel = F.when(F.col("path").startswith(prefix), F.substring("path", len(prefix) + 1, 1 << 30)).otherwise(F.col("path"))
    lines = files.select(
        rel.alias("file_name"), "arrived_at",
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")).alias("pos", "line"),
    )
    return lines.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line", "arrived_at")


def extract_lines(lines: DataFrame, payload_schema) -> tuple[DataFrame, DataFrame]:
    """(records, malformed) of a lines DataFrame, documents parsed leniently with ``payload_schema``."""
    dtype = nesting.as_type(payload_schema)
    cls = lines.withColumn("__class", line_class(F.col("line")))
    malformed = cls.where(F.col("__class") == "malformed").select("file_name", "line_no", "line")
    rec = cls.where(F.col("__class") == "record").withColumn("__f", envelope_fields(F.col("line")))
    rec = rec.withColumn("__p", payload_of(F.col("__f")))
    d = decoded(F.col("__p"), text=True, kind=True)
    rec = rec.withColumn("__d", d)
    doc = nesting.parse_json(F.when(F.col("__d")["kind"] == "object", F.col("__d")["text"]), dtype)["value"]
    records = rec.select(
        "file_name", "line_no",
        text_of(F.col("__f")["cty"]).alias("cty"), text_of(F.col("__f")["nm"]).alias("nm"),
        text_of(F.col("__f")["yrs"]).alias("yrs"),
        doc["nm"].alias("doc_nm"), doc["hse"].alias("doc_hse"),
    )
    return records, malformed


def run_extract_stream(
    spark: SparkSession,
    root: str,
    out: str,
    quarantine: str,
    checkpoint: str,
    payload_schema,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the lenient extract stream; returns the StreamingQuery.

    Records go to ``out`` and malformed lines to ``quarantine``, both as
    Parquet folders of ``batch_id=N`` parts written idempotently.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        records, malformed = extract_lines(batch, payload_schema)
        records.write.mode("overwrite").options(**NO_MARKERS).parquet(f"{out}/batch_id={batch_id}")
        malformed.write.mode("overwrite").options(**NO_MARKERS).parquet(f"{quarantine}/batch_id={batch_id}")
        batch.unpersist()

    # The schema may hold keys that differ only in case.
    w = line_stream(exact_names(spark), root, max_files_per_trigger).writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by the batch sink, without the batch_id column."""
    return spark.read.parquet(path).drop("batch_id")


def _records(lines: DataFrame) -> DataFrame:
    return lines.where(line_class(F.col("line")) == "record")


def realm_hourly_counts(lines: DataFrame) -> DataFrame:
    """Streaming count of records per realm and UTC hour of sending; no watermark, so late records count."""
    # A filter is not moved below explode, where it would parse each line again.
    rec = _records(lines).select(F.explode(F.array(envelope_fields(F.col("line"), ("cty", "sent")))).alias("__f"))
    sent = F.col("__f")["sent"]
    rec = rec.withColumn("sent", F.when(F.schema_of_variant(sent) == "STRING", sent.cast("string")))
    good = rec.where(F.col("sent").rlike(SENT_PATTERN))
    cty = F.col("__f")["cty"]
    realm = F.when(F.schema_of_variant(cty) == "STRING", udfs.realm_key(cty.cast("string")))
    ts = F.try_to_timestamp("sent", F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"))
    timed = good.select(ts.alias("ts"), realm.alias("realm")).where("ts is not null")
    return timed.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "realm").agg(F.count(F.lit(1)).alias("n"))


def payload_status_counts(lines: DataFrame) -> DataFrame:
    """Streaming count of record lines by payload status (missing, not_string, or the decode status)."""
    rec = _records(lines).withColumn("__f", envelope_fields(F.col("line"), ("gzip",)))
    g = F.col("__f")["gzip"]
    has_gzip = F.array_contains(F.json_object_keys(F.col("line")), "gzip")
    # A projection for each step: branches of a CASE WHEN would each parse the line again.
    rec = rec.select((g.isNull() & ~has_gzip).alias("missing"), F.schema_of_variant(g).alias("kind"), payload_of(F.col("__f")).alias("gzip"))
    status = (
        F.when(F.col("missing"), F.lit("missing"))
        .when((F.col("kind") != "VOID") & (F.col("kind") != "STRING"), F.lit("not_string"))
        .otherwise(status_of(F.col("__d")))
    )
    return with_decoded(rec, text=False, into="__d").groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Streaming state per distinct line text: its first delivery and how many times it arrived."""
    nonblank = lines.where(~F.col("line").rlike(r"^\s*$"))
    first = F.min(F.struct("arrived_at", "file_name", "line_no"))
    return nonblank.groupBy(F.sha2(F.col("line"), 256).alias("key")).agg(
        first.alias("first"), F.count(F.lit(1)).alias("copies")
    )


def run_aggregate_stream(
    spark: SparkSession,
    aggregate: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Run a streaming aggregate in update mode; each batch writes its changed groups to ``out/batch_id=N``.

    Read the current result with ``latest_groups``: per group, the row of the
    greatest batch id.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").options(**NO_MARKERS).parquet(f"{out}/batch_id={batch_id}")

    w = aggregate.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def latest_groups(spark: SparkSession, out: str, keys) -> DataFrame:
    """Current value of every group of an update-mode changelog written by ``run_aggregate_stream``."""
    log = spark.read.parquet(out)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *cols)).alias("__w"))
    return latest.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in cols])

