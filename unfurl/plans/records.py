"""Queries about envelope records as delivered: copies, versions, realms and arrival lag.

Record-level work groups by ``env_id`` with partial aggregation (max of a
struct picks the winning version without a sort), and distinct counts are
planned by Spark as a two-level aggregate keyed first on (group, value), so
a realm holding a third of all rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unfurl.functions import udfs
from unfurl.functions.fields import string_fields
from unfurl.functions.times import seconds_between, utc_date
from unfurl.operators import versions
from unfurl.plans.documents import with_documents
from unfurl.sources.tables import read_table


def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "envelopes")


def duplicate_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical envelope rows (all columns, nulls equal) delivered more than once."""
    return versions.exact_copies(envelopes(spark, folder)).select("env_id", "src_file", "received_at", "copies")


DUPLICATE_ENVELOPES_SQL = """
SELECT env_id, src_file, received_at, count(*) AS copies
FROM envelopes
GROUP BY env_id, src_file, cty, gzip, nm, yrs, sent_at, received_at
HAVING count(*) > 1
"""


def dedupe_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct envelope row; corrected re-sends that differ in any column are all kept."""
    return envelopes(spark, folder).distinct()


DEDUPE_ENVELOPES_SQL = "SELECT DISTINCT * FROM envelopes"


def latest_envelope_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of each record and how many distinct versions it has."""
    return versions.latest_per_key(envelopes(spark, folder))


LATEST_ENVELOPE_PER_ID_SQL = """
WITH d AS (SELECT DISTINCT * FROM envelopes),
r AS (
  SELECT *,
         row_number() OVER (PARTITION BY env_id ORDER BY received_at DESC, src_file DESC,
                            gzip DESC NULLS LAST, cty DESC NULLS LAST, nm DESC NULLS LAST,
                            yrs DESC NULLS LAST, sent_at DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY env_id) AS n_versions
  FROM d)
SELECT env_id, src_file, cty, gzip, nm, yrs, sent_at, received_at, n_versions FROM r WHERE rn = 1
"""


def payload_changes_between_versions(spark: SparkSession, folder: str) -> DataFrame:
    """For records sent more than once, the top-level document keys that changed between versions."""
    return versions.changed_keys(envelopes(spark, folder))


def top_realms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k realms (trimmed, case-folded outer cty) with the most distinct records."""
    df = envelopes(spark, folder).where(F.col("cty").isNotNull()).select(
        udfs.realm_key(F.col("cty")).alias("realm"), "env_id"
    )
    per_realm = df.groupBy("realm").agg(
        F.count_distinct("env_id").alias("n_ids"), F.count(F.lit(1)).alias("n_rows")
    )
    order = [F.col("n_ids").desc(), F.col("realm").asc()]
    top = per_realm.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "realm", "n_ids", "n_rows"
    )


def ingest_lag_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC receive day: rows, rows with a send time, late (over a day) and ahead-of-receipt rows, worst lag."""
    df = envelopes(spark, folder).select("received_at", "sent_at")
    lag = seconds_between(F.col("received_at"), F.col("sent_at"))
    return df.groupBy(utc_date(F.col("received_at")).alias("received_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("sent_at").alias("n_timed"),
        F.count_if(lag > 86400).alias("n_late"),
        F.count_if(lag < 0).alias("n_ahead"),
        F.max(lag).alias("max_lag_s"),
    )


INGEST_LAG_BY_DAY_SQL = """
SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_date,
       count(*) AS n,
       count(sent_at) AS n_timed,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 86400000000) AS n_late,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) < 0) AS n_ahead,
       max((epoch_us(received_at) - epoch_us(sent_at)) / 1e6) AS max_lag_s
FROM envelopes GROUP BY 1
"""


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope rows received more than 24 hours after they were sent, with the lag in hours."""
    df = envelopes(spark, folder).select("env_id", "cty", "sent_at", "received_at")
    lag_h = seconds_between(F.col("received_at"), F.col("sent_at")) / 3600.0
    return df.where(lag_h > 24).withColumn("lag_h", lag_h)


LATE_ARRIVALS_SQL = """
SELECT env_id, cty, sent_at, received_at,
       (epoch_us(received_at) - epoch_us(sent_at)) / 3.6e9 AS lag_h
FROM envelopes
WHERE epoch_us(received_at) - epoch_us(sent_at) > 86400000000
"""


def resend_changes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC receive day of the newer version: re-sends with a changed payload and the document keys they change.

    n_resends counts consecutive version pairs whose payloads differ;
    n_compared those where both documents are usable objects; n_keys_changed
    sums their changed top-level keys; n_unchanged_docs counts compared pairs
    whose documents are equal as JSON values although the payload text changed.
    """
    pairs = versions.changed_keys(envelopes(spark, folder))
    n_changed = F.size("changed_keys")
    return pairs.groupBy(utc_date(F.col("received_at")).alias("received_date")).agg(
        F.count(F.lit(1)).alias("n_resends"),
        F.count("changed_keys").alias("n_compared"),
        F.coalesce(F.sum(F.when(F.col("changed_keys").isNotNull(), n_changed)), F.lit(0)).cast("bigint").alias("n_keys_changed"),
        F.count_if(F.col("changed_keys").isNotNull() & (n_changed == 0)).alias("n_unchanged_docs"),
    )


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    """What each record's document said, as dated periods: one row per run of versions with equal fields."""
    docs = with_documents(envelopes(spark, folder).select("env_id", "src_file", "received_at", "gzip")).where("kind = 'object'")
    fields = string_fields(F.col("doc"), ["nm", "cty", "hse", "yrs"])
    states = docs.select("env_id", "src_file", "received_at", "gzip", *[v.alias(f"doc_{n}") for n, v in fields.items()])
    return versions.state_periods(states, [f"doc_{n}" for n in fields])
