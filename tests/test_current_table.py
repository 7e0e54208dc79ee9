"""The versioned upsert against the latest-version query, and the pack job's exact round trip."""

import pandas as pd

from unfurl import session
from unfurl.operators import merge
from unfurl.plans import current, records


def test_many_batches_do_not_store_the_table_many_times(spark):
    store = session.scratch_path(spark, "test_store")
    for day in range(12):
        # Each batch brings ten new keys and a newer row of key 0.
        rows = [(0, day)] + [(10 * day + i, day) for i in range(1, 11)]
        merge.upsert(spark, store, spark.createDataFrame(rows, "id bigint, at bigint").coalesce(1), "id", ("at",))
    # A batch that failed midway leaves a part without its marker.
    spark.createDataFrame([(0, 99)], "id bigint, at bigint").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/changes=000099")
    now = {r["id"]: r["at"] for r in merge.current(spark, store, "id", ("at",)).collect()}
    assert now == {0: 11} | {10 * day + i: day for day in range(12) for i in range(1, 11)}
    stored = sum(spark.read.parquet(f"{store}/{name}").count() for name in session.list_names(spark, store))
    assert stored < 5 * len(now)


def test_merge_equals_latest_version_per_id(spark, sf001):
    merged = {r["env_id"]: (r["src_file"], r["received_at"]) for r in current.merge_into_current(spark, sf001).collect()}
    latest = {r["env_id"]: (r["src_file"], r["received_at"]) for r in records.latest_envelope_per_id(spark, sf001).collect()}
    assert merged == latest


def test_pack_job_round_trip(spark, sf001):
    reg = pd.read_parquet(f"{sf001}/registry_entries.parquet")
    got = {r["entry_id"]: r for r in current.pack_job(spark, sf001).collect()}
    assert set(got) == set(reg["entry_id"])
    for rec in reg.to_dict("records"):
        r = got[rec["entry_id"]]
        for c in ("nm", "cty", "hse", "yrs", "notes"):
            want = None if rec[c] is None or (isinstance(rec[c], float) and pd.isna(rec[c])) else rec[c]
            assert r[c] == want, c
        assert r["titles"] == (None if rec["titles"] is None else list(rec["titles"]))
        assert pd.Timestamp(r["updated_at"]) == pd.Timestamp(rec["updated_at"]).tz_localize(None)
