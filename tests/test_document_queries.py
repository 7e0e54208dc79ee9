"""Document, house, name and packing queries against plain-Python versions over whole tables."""

import json
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tests import brute
from unfurl.functions import codec
from unfurl.plans import documents, houses, names, packing


def val(x):
    return None if x is None or (isinstance(x, float) and pd.isna(x)) else x


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def docs(folder):
    env = pd.read_parquet(f"{folder}/envelopes.parquet")
    out = []
    for row in env.to_dict("records"):
        status, _, _, text = brute.classify(val(row["gzip"]))
        doc = json.loads(text) if status == "ok" else None
        out.append((row, status, doc if isinstance(doc, dict) else None))
    return out


def as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def test_flatten_payload(spark, folder, docs):
    got = Counter(
        tuple(r) for r in documents.flatten_payload(spark, folder).select(
            "env_id", "doc_nm", "doc_hse", "doc_born", "doc_v", "n_titles", "n_spouses", "notes_chars").collect()
    )
    want = Counter()
    for row, _, doc in docs:
        if doc is None:
            want[(row["env_id"], None, None, None, None, None, None, None)] += 1
            continue
        v = doc.get("v", 1) if "v" in doc else 1
        v = v if isinstance(v, int) and not isinstance(v, bool) else None
        want[(
            row["env_id"], as_text(doc.get("nm")), as_text(doc.get("hse")), as_text(doc.get("born")), v,
            len(doc["titles"]) if isinstance(doc.get("titles"), list) else None,
            len(doc["spouses"]) if isinstance(doc.get("spouses"), list) else None,
            len(doc["notes"]) if isinstance(doc.get("notes"), str) else None,
        )] += 1
    assert got == want


def test_flattened_numbers_keep_their_spelling(spark, tmp_path):
    numbers = ["1e2", "990.0", "990", "-1.50", "123456789012345678901234567890", "true", "null"]
    rows = [(i, None, "c", "n", codec.gzip_text(f'{{"nm": "1e2", "born": {n}}}')) for i, n in enumerate(numbers)]
    table = spark.createDataFrame(rows, "env_id long, received_at timestamp, cty string, nm string, gzip string")
    table.write.parquet(f"{tmp_path}/envelopes.parquet")
    found = documents.flatten_payload(spark, str(tmp_path)).orderBy("env_id").collect()
    assert [r.doc_born for r in found] == [*numbers[:-1], None]
    assert {r.doc_nm for r in found} == {"1e2"}


def test_payload_field_rollup(spark, folder, docs):
    want = defaultdict(lambda: [0, 0, 0, None, None])
    for row, _, doc in docs:
        w = want[val(row["cty"])]
        w[0] += 1
        if doc is None:
            continue
        w[1] += 1
        if isinstance(doc.get("titles"), list):
            w[2] += len(doc["titles"])
        b = doc.get("born")
        if isinstance(b, int) and not isinstance(b, bool):
            w[3] = b if w[3] is None else min(w[3], b)
            w[4] = b if w[4] is None else max(w[4], b)
    got = {r["cty"]: [r["n"], r["n_doc"], r["sum_titles"], r["min_born"], r["max_born"]]
           for r in documents.payload_field_rollup(spark, folder).collect()}
    assert got == dict(want)


def test_field_presence_profile(spark, folder, docs):
    objs = [d for _, _, d in docs if d is not None]
    want = {}
    for d in objs:
        for k, v in d.items():
            kind = ("null" if v is None else "bool" if isinstance(v, bool) else "integer" if isinstance(v, int)
                    else "fraction" if isinstance(v, float) else "string" if isinstance(v, str)
                    else "array" if isinstance(v, list) else "object")
            want.setdefault(k, Counter())[kind] += 1
    got = {r["key"]: r for r in documents.field_presence_profile(spark, folder).collect()}
    assert set(got) == set(want)
    for k, c in want.items():
        r = got[k]
        assert r["n_docs"] == sum(c.values())
        assert (r["n_string"], r["n_integer"], r["n_fraction"], r["n_object"], r["n_array"], r["n_bool"], r["n_null"]) == (
            c["string"], c["integer"], c["fraction"], c["object"], c["array"], c["bool"], c["null"])
        assert abs(r["share"] - sum(c.values()) / len(objs)) < 1e-12


def test_explode_titles_and_spouses(spark, folder, docs):
    want_t, want_s = Counter(), Counter()
    for row, _, doc in docs:
        if doc is None:
            continue
        if isinstance(doc.get("titles"), list):
            for i, t in enumerate(doc["titles"]):
                want_t[(row["env_id"], i, t if isinstance(t, str) else None)] += 1
        if isinstance(doc.get("spouses"), list):
            for i, s in enumerate(doc["spouses"]):
                g = (lambda k: s.get(k) if isinstance(s, dict) and isinstance(s.get(k), str) else None)
                want_s[(row["env_id"], i, g("nm"), g("yrs"))] += 1
    got_t = Counter(tuple(r) for r in documents.explode_titles(spark, folder).select("env_id", "pos", "title").collect())
    got_s = Counter(tuple(r) for r in documents.explode_spouses(spark, folder).select(
        "env_id", "pos", "spouse_nm", "spouse_yrs").collect())
    assert got_t == want_t and got_s == want_s


def merge_types(values):
    """Plain recursive version of the inference rules, for comparison."""
    kinds = set()
    for v in values:
        if v is None:
            continue
        kinds.add("boolean" if isinstance(v, bool) else "bigint" if isinstance(v, int) else "double"
                  if isinstance(v, float) else "string" if isinstance(v, str) else "array"
                  if isinstance(v, list) else "struct")
    if not kinds:
        return "string"
    if kinds <= {"bigint"}:
        return "bigint"
    if kinds <= {"bigint", "double"}:
        return "double"
    if len(kinds) == 1:
        return kinds.pop()
    return "string"


def infer_paths(values, prefix=""):
    t = merge_types(values)
    rows = {}
    if t == "struct":
        keys = set()
        for v in values:
            if isinstance(v, dict):
                keys |= set(v)
        for name in keys:
            sub = [v.get(name) for v in values if isinstance(v, dict)]
            path = f"{prefix}.{name}" if prefix else name
            rows[path] = merge_types(sub)
            rows.update(infer_paths(sub, path))
    elif t == "array":
        rows.update(infer_paths([e for v in values if isinstance(v, list) for e in v], prefix))
    return rows if prefix or t == "struct" else {}


def test_infer_payload_schema(spark, folder, docs):
    values = []
    for row, status, _ in docs:
        if status == "ok":
            values.append(json.loads(brute.classify(row["gzip"])[3]))
    want = infer_paths(values)
    got = {r["path"]: r["data_type"] for r in documents.infer_payload_schema(spark, folder).collect()}
    assert got == want


def tup(x):
    return None if x is None else tuple(x)


def test_extract_nested_values(spark, folder, docs):
    out = documents.extract_nested(spark, folder)
    assert out.columns == ["env_id", "src_file", "cty", "extractedJson", "nm", "yrs", "sent_at", "received_at"]
    got = Counter(
        (r["env_id"], r["nm"], None if r["extractedJson"] is None else (
            r["extractedJson"]["nm"], r["extractedJson"]["v"], tup(r["extractedJson"]["titles"])))
        for r in out.collect()
    )
    want = Counter()
    for row, status, doc in docs:
        if status != "ok":
            want[(row["env_id"], val(row["nm"]), None)] += 1
        else:
            d = json.loads(brute.classify(row["gzip"])[3])
            d = d if isinstance(d, dict) else {}
            want[(row["env_id"], val(row["nm"]), (as_text(d.get("nm")), d.get("v"), tup(d.get("titles"))))] += 1
    assert got == want


def house_key(s):
    return " ".join(s.split()).casefold()


def test_records_per_house_and_unknown(spark, folder, docs):
    hs = pd.read_parquet(f"{folder}/houses.parquet")
    by_key = {house_key(n): (i, r) for i, n, r in zip(hs["house_id"], hs["house_name"], hs["realm"])}
    latest = {}
    for row, status, doc in docs:
        prev = latest.get(row["env_id"])

        def low(x):
            x = val(x)
            return (0, "") if x is None else (1, x)

        # Same total order as the library: received_at, src_file, gzip, then the other columns, nulls lowest.
        cand = (row["received_at"], row["src_file"], low(row["gzip"]), low(row["cty"]), low(row["nm"]),
                low(row["yrs"]), (0, 0) if pd.isna(row["sent_at"]) else (1, row["sent_at"].value))
        if prev is None or cand > prev[0]:
            latest[row["env_id"]] = (cand, row, doc)
    n_rec, n_match = Counter(), Counter()
    for _, row, doc in latest.values():
        if doc is None or not isinstance(doc.get("hse"), str):
            continue
        hit = by_key.get(house_key(doc["hse"]))
        if hit:
            n_rec[hit[0]] += 1
            if val(row["cty"]) is not None and row["cty"].strip().casefold() == hit[1].casefold():
                n_match[hit[0]] += 1
    got = {r["house_id"]: (r["n_records"], r["n_realm_match"]) for r in houses.records_per_house(spark, folder).collect()}
    assert got == {i: (n_rec[i], n_match[i]) for i in hs["house_id"]}
    unknown = defaultdict(lambda: [0, set()])
    for row, _, doc in docs:
        if doc is not None and isinstance(doc.get("hse"), str) and house_key(doc["hse"]) not in by_key:
            u = unknown[house_key(doc["hse"])]
            u[0] += 1
            u[1].add(row["env_id"])
    got_u = {r["hse_norm"]: (r["n_rows"], r["n_ids"]) for r in houses.unknown_houses(spark, folder).collect()}
    assert got_u == {k: (v[0], len(v[1])) for k, v in unknown.items()}


def name_key(s):
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


def test_outer_inner_mismatch_and_components(spark, folder, docs):
    want = Counter()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row, _, doc in docs:
        inner = doc.get("nm") if doc is not None and isinstance(doc.get("nm"), str) else None
        outer = val(row["nm"])
        if outer is not None and inner is not None and name_key(outer) != name_key(inner):
            want[(row["env_id"], outer, inner)] += 1
        a = name_key(outer) if outer is not None else ""
        b = name_key(inner) if inner is not None else ""
        if a:
            find(a)
        if b:
            find(b)
        if a and b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    got = Counter(tuple(r) for r in names.outer_inner_mismatch(spark, folder).select("env_id", "outer_nm", "inner_nm").collect())
    assert got == want
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    want_c = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got_c = {r["name"]: (r["component"], r["size"]) for r in names.name_identity_components(spark, folder).collect()}
    assert got_c == want_c


def test_packing_round_trips(spark, folder):
    reg = pd.read_parquet(f"{folder}/registry_entries.parquet")
    rows = {r["entry_id"]: r for r in packing.pack_records(spark, folder).collect()}
    assert len(rows) == len(reg)
    for rec in reg.to_dict("records"):
        got = rows[rec["entry_id"]]
        assert got["n_keys"] == 8
        for c in ("nm", "cty", "hse", "yrs", "notes"):
            assert got[c] == val(rec[c])
        assert got["born"] == (None if pd.isna(rec["born"]) else int(rec["born"]))
        assert got["titles"] == (None if rec["titles"] is None else list(rec["titles"]))
        assert pd.Timestamp(got["updated_at"]) == pd.Timestamp(rec["updated_at"]).tz_localize(None)
    cc = {r["entry_id"]: r for r in packing.compress_column(spark, folder).collect()}
    for rec in reg.to_dict("records"):
        r = cc[rec["entry_id"]]
        if val(rec["notes"]) is None:
            assert r["payload_ok"] is None
        else:
            assert r["payload_ok"] and r["magic"] == "1f8b08" and r["restored_equal"]
            assert r["isize"] == len(rec["notes"].encode("utf-8")) % 2**32
    audit = {r["cty"]: (r["n"], r["n_null"], r["n_equal"]) for r in packing.roundtrip_audit(spark, folder).collect()}
    for k, (n, n_null, n_equal) in audit.items():
        assert n_equal == n - n_null


def test_grouped_packing(spark, folder):
    reg = pd.read_parquet(f"{folder}/registry_entries.parquet")
    reg = reg[reg["hse"].notna()]
    reg["key"] = reg["hse"].map(lambda s: s.strip())
    want = {k: (len(g), g["entry_id"].min(), g["entry_id"].max()) for k, g in reg.groupby("key")}
    got = {r["hse_key"]: (r["n_entries"], r["min_entry_id"], r["max_entry_id"], r["payload_ok"])
           for r in packing.pack_grouped_records(spark, folder).collect()}
    assert {k: v[:3] for k, v in got.items()} == want
    assert all(v[3] for v in got.values())
    unpacked = {r["entry_id"]: r for r in packing.unpack_array_payloads(spark, folder).collect()}
    assert set(unpacked) == set(reg["entry_id"])
    for rec in reg.to_dict("records"):
        u = unpacked[rec["entry_id"]]
        assert u["hse_key"] == rec["key"] and u["nm"] == val(rec["nm"])


def test_payload_schema_versions(spark, folder, docs):
    want = defaultdict(lambda: [0, set()])
    for row, _, doc in docs:
        if doc is None:
            continue
        v = doc["v"] if "v" in doc else 1
        v = v if isinstance(v, int) and not isinstance(v, bool) else None
        want[v][0] += 1
        want[v][1].add(row["env_id"])
    got = {r["v"]: (r["n_docs"], r["n_ids"]) for r in documents.payload_schema_versions(spark, folder).collect()}
    assert got == {k: (a, len(b)) for k, (a, b) in want.items()}
