"""Record history, overlapping reigns and the redacted feed, against plain Python."""

import json
import random
import re
from collections import Counter
from itertools import groupby

import pytest

from tests import brute
from unfurl.functions import codec
from unfurl.operators.intervals import count_overlaps
from unfurl.plans import houses, packing, records


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, folder):
    """(envelope row, document or None) for every row."""
    out = []
    for r in spark.read.parquet(f"{folder}/envelopes.parquet").collect():
        status, _, _, text = brute.classify(r.gzip)
        value = json.loads(text) if status == "ok" else None
        out.append((r, value if isinstance(value, dict) else None))
    return out


def text(doc, key):
    return doc.get(key) if isinstance(doc.get(key), str) else None


def test_overlaps_match_all_pairs(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice("ab"), a, a + rng.randrange(9)) for i in range(200) for a in [rng.randrange(60)]]
    df = spark.createDataFrame(rows, "id long, k string, first long, last long")
    found = {r.id: r.n for r in count_overlaps(df, ["k"], "first", "last", "n").collect()}
    assert found == {i: sum(j != i and l == k and c <= b and a <= d for j, l, c, d in rows) for i, k, a, b in rows}


def test_record_history(spark, folder, documents):
    newest = {}
    for r, doc in documents:
        if doc is not None:
            state = tuple(text(doc, k) for k in ("nm", "cty", "hse", "yrs"))
            key = r.env_id, r.received_at
            newest[key] = max(newest.get(key, ("",)), (r.src_file, r.gzip, state), key=lambda v: v[:2])
    want = []
    for env_id, versions in groupby(sorted(newest), key=lambda k: k[0]):
        runs = [(next(run)[1], state) for state, run in groupby(versions, key=lambda k: newest[k][2])]
        ends = [at for at, _ in runs[1:]] + [None]
        want += [(env_id, at, end, *state) for (at, state), end in zip(runs, ends)]
    assert sorted(map(tuple, records.record_history(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_house_reign_overlaps(spark, folder):
    known = {codec.house_key(r.house_name): r.house_id for r in spark.read.parquet(f"{folder}/houses.parquet").collect()}
    reigns = []
    for r in records.latest_envelope_per_id(spark, folder).collect():
        status, _, _, body = brute.classify(r.gzip)
        doc = json.loads(body) if status == "ok" else None
        if not isinstance(doc, dict) or not text(doc, "hse") or not text(doc, "yrs"):
            continue
        years = re.fullmatch(r"\s*(\d{1,4})\s*-\s*(\d{1,4})\s*", doc["yrs"], re.ASCII)
        house = known.get(codec.house_key(doc["hse"]))
        if years and house is not None and int(years[1]) <= int(years[2]):
            reigns.append((r.env_id, house, int(years[1]), int(years[2]), text(doc, "nm")))
    want = []
    for env_id, house, first, last, name in reigns:
        others = [n for e, h, a, b, n in reigns if h == house and e != env_id and a <= last and first <= b]
        different = sum(None not in (name, n) and codec.name_key(n) != codec.name_key(name) for n in others)
        if others:
            want.append((env_id, house, first, last, name, len(others), different))
    assert sorted(map(tuple, houses.house_reign_overlaps(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_redacted_feed(spark, folder, documents):
    want = Counter()
    for r, doc in documents:
        kept = None if doc is None else {k: v for k, v in doc.items() if k.lower() not in ("notes", "spouses")}
        found = (None, None) if kept is None else (json.dumps(kept, sort_keys=True), tuple(sorted(kept)))
        want[r.env_id, r.received_at, r.nm, *found, kept and text(kept, "nm")] += 1
    got = Counter()
    for r in packing.share_redacted_feed(spark, folder).collect():
        doc = None if r.doc is None else json.dumps(json.loads(r.doc), sort_keys=True)
        got[r.env_id, r.received_at, r.nm, doc, r["keys"] and tuple(r["keys"]), r.doc_nm] += 1
    assert got == want


def test_redacting_keeps_other_values_as_spelled():
    names = frozenset(["notes"])
    cases = {
        ' { "a" : 1.50e2 ,\n"NOTES":{"x":[1,"}"]}, "b":"\\u00e9 }" , "a":12345678901234567890 } ': '{"a" : 1.50e2,"b":"\\u00e9 }","a":12345678901234567890}',
        "{}": "{}", '{"notes":1}': "{}", "{ }": "{}", '{"a":{"notes":1}}': '{"a":{"notes":1}}', "[1]": None, "{bad": None, "": None,
    }
    assert {c: codec.without_keys(c, names) for c in cases} == cases
