"""Record versions: exact copies, the current version per key and changes between versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unfurl.functions import udfs
from unfurl.operators.payload import DECODED, with_decoded

ORDER = ("received_at", "src_file", "gzip")


def exact_copies(df: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (nulls equal) that occur more than once, with ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def latest_per_key(
    df: DataFrame, key: str = "env_id", order=ORDER, versions_col: str | None = "n_versions"
) -> DataFrame:
    """One row per key: the greatest by ``order`` then the remaining columns (nulls lowest).

    ``max(struct(...))`` is an ordinary partial aggregate, so a key with many
    rows is reduced inside each task before the shuffle; no sort or window
    is needed. ``versions_col`` (omit with None) counts distinct rows per key.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    ranked = F.struct(*[F.col(c) for c in (*order, *rest)])
    aggs = [F.max(ranked).alias("__w")]
    if versions_col:
        aggs.append(F.count_distinct(F.struct(*[F.col(c) for c in df.columns if c != key])).alias(versions_col))
    agg = df.groupBy(key).agg(*aggs)
    extra = [versions_col] if versions_col else []
    return agg.select(key, *[F.col(f"__w.{c}").alias(c) for c in df.columns if c != key], *extra).select(
        *df.columns, *extra
    )


def changed_keys(df: DataFrame, key: str = "env_id", payload: str = "gzip") -> DataFrame:
    """Consecutive versions of a record whose payloads differ, with the top-level keys that changed.

    Versions are the distinct rows of a key, ordered by received_at, then
    src_file, then the payload (null lowest). changed_keys compares the
    values of each top-level key as JSON values (key order, spacing and
    number spelling do not matter); it is null unless both
    documents are usable JSON objects.
    """
    # Copies are removed first, hashed on every column with a map-side partial
    # step, so a record delivered many times never lands in one task as copies;
    # only its distinct versions meet in the window.
    distinct = df.distinct()
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in (*ORDER, *[c for c in df.columns if c not in ORDER and c != key])])
    paired = distinct.select(
        key, "received_at", payload,
        F.lag("received_at").over(w).alias("prev_received_at"),
        F.lag(payload).over(w).alias("prev_payload"),
        F.row_number().over(w).alias("__rn"),
    ).where((F.col("__rn") > 1) & ~F.col(payload).eqNullSafe(F.col("prev_payload")))

    cur = with_decoded(paired, payload, text=True, kind=True, into="__cur")
    prev = with_decoded(cur, "prev_payload", text=True, kind=True, into="__prev")

    def entries(name: str):
        d = F.col(name)
        e = udfs.object_entries(F.when(d["kind"] == "object", d["text"]), canon=True)
        return F.map_from_entries(F.transform(e, lambda x: F.struct(x["key"], x["canon"])))

    both = prev.withColumn("__a", entries("__prev")).withColumn("__b", entries("__cur"))
    a, b = F.col("__a"), F.col("__b")
    keys = F.array_union(F.map_keys(a), F.map_keys(b))
    changed = F.array_sort(F.filter(keys, lambda k: ~F.element_at(a, k).eqNullSafe(F.element_at(b, k))))
    return both.select(
        key, "prev_received_at", "received_at",
        F.when(a.isNotNull() & b.isNotNull(), changed).alias("changed_keys"),
    )


def state_periods(df: DataFrame, state, key: str = "env_id", at: str = "received_at") -> DataFrame:
    """(key, valid_from, valid_to, state): the periods in which a record's state stayed the same.

    Of versions that came at the same time the greatest by src_file and gzip
    counts. A period begins with the first version of a run of equal states
    (nulls equal) and ends where the next begins; the last one has no end.
    """
    # Copies and ties are reduced inside each task, so only distinct times reach the windows.
    ranked = F.struct("src_file", "gzip", F.struct(*state).alias("state"))
    versions = df.groupBy(key, at).agg(F.max(ranked)["state"].alias("state"))
    in_order = Window.partitionBy(key).orderBy(at)
    before = versions.withColumn("before", F.lag("state").over(in_order))
    begun = before.where(~F.col("state").eqNullSafe(F.col("before")))
    return begun.select(
        key, F.col(at).alias("valid_from"), F.lead(at).over(in_order).alias("valid_to"), *[F.col(f"state.{c}").alias(c) for c in state]
    )
