"""Reviews and registry entries held against the feed's documents, compared with plain Python."""

import json

import pytest

from tests import brute
from unfurl.functions import codec
from unfurl.plans import reconcile


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def versions(spark, folder):
    """env_id -> its versions as (order, document or None), oldest first."""
    found = {}
    for r in spark.read.parquet(f"{folder}/envelopes.parquet").collect():
        status, _, _, text = brute.classify(r.gzip)
        order = r.received_at, r.src_file, r.gzip is not None, r.gzip or ""
        found.setdefault(r.env_id, []).append((order, [json.loads(text)] if status == "ok" else None))
    return {k: sorted(v, key=lambda x: x[0]) for k, v in found.items()}


def test_outdated_reviews(spark, folder, versions):
    want = []
    for r in spark.read.parquet(f"{folder}/review_labels.parquet").collect():
        every = versions.get(r.env_id, [])
        seen = [v for v in every if v[0][0] <= r.reviewed_at]
        last = (*seen[-1][0][:2], seen[-1][1] != every[-1][1]) if seen else (None, None, None)
        want.append((r.label_id, r.env_id, *last))
    assert sorted(map(tuple, reconcile.outdated_reviews(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_review_of_corrected_reformatted_and_reverted_documents(spark, tmp_path):
    # Made-up records: 1 is corrected after the review, 2 only reformatted, 3 corrected and back again,
    # 4 breaks, 5 is broken in two ways, 6 comes after its review.
    texts = {1: ['{"a":1}', '{"a":2}'], 2: ['{"a":1,"b":2}', '{ "b": 2.0, "a": 1 }'], 3: ['{"a":1}', '{"a":2}', '{"a":1}'],
             4: ['{"a":1}', None], 5: ["{", None], 6: [None, '{"a":1}']}
    rows = [(k, f"2024-01-0{1 + 2 * i}", "f", t and codec.gzip_text(t)) for k, ts in texts.items() for i, t in enumerate(ts) if k < 6 or i]
    env = spark.createDataFrame(rows + rows[:3], "env_id long, received_at string, src_file string, gzip string")
    env.withColumn("received_at", env.received_at.cast("timestamp")).write.parquet(f"{tmp_path}/envelopes.parquet")
    labels = spark.createDataFrame([(10 * k, k, "2024-01-01") for k in texts], "label_id long, env_id long, reviewed_at string")
    labels.withColumn("reviewed_at", labels.reviewed_at.cast("timestamp")).write.parquet(f"{tmp_path}/review_labels.parquet")
    found = {r.env_id: r.outdated for r in reconcile.outdated_reviews(spark, str(tmp_path)).collect()}
    assert found == {1: True, 2: False, 3: False, 4: True, 5: False, 6: None}


def test_reconcile_registry(spark, folder, versions):
    def ruler(nm, cty, yrs):
        return codec.name_key(nm), codec.name_key(cty), "".join(yrs.split())

    rows = []
    for r in spark.read.parquet(f"{folder}/registry_entries.parquet").collect():
        rows.append(("registry", r.entry_id, None if None in (r.nm, r.cty, r.yrs) else ruler(r.nm, r.cty, r.yrs)))
    for env_id, every in versions.items():
        doc = every[-1][1] and every[-1][1][0]
        if isinstance(doc, dict) and all(isinstance(doc.get(k), str) for k in ("nm", "cty", "yrs")):
            rows.append(("feed", env_id, ruler(doc["nm"], doc["cty"], doc["yrs"])))
    by_name = {}
    for source, _, key in rows:
        if key:
            by_name.setdefault((source, key[:2]), []).append(key)
    want = []
    for source, i, key in rows:
        others = by_name.get(("feed" if source == "registry" else "registry", key[:2]), []) if key else []
        n_agree = sum(o == key for o in others)
        outcome = "incomplete" if not key else "absent" if not others else "confirmed" if n_agree else "contradicted"
        want.append((source, i, outcome, len(others), n_agree))
    found = sorted(map(tuple, reconcile.reconcile_registry(spark, folder).collect()), key=str)
    assert found == sorted(want, key=str)
    for column in (3, 4):
        assert sum(r[column] for r in found if r[0] == "feed") == sum(r[column] for r in found if r[0] == "registry")
