"""The relational queries against their reference SQL, run by DuckDB over the same Parquet files."""

import duckdb
import pandas as pd
import pytest

from unfurl.plans import records

CASES = {
    "duplicate_envelopes": (records.duplicate_envelopes, records.DUPLICATE_ENVELOPES_SQL),
    "dedupe_envelopes": (records.dedupe_envelopes, records.DEDUPE_ENVELOPES_SQL),
    "latest_envelope_per_id": (records.latest_envelope_per_id, records.LATEST_ENVELOPE_PER_ID_SQL),
    "ingest_lag_by_day": (records.ingest_lag_by_day, records.INGEST_LAG_BY_DAY_SQL),
    "late_arrivals": (records.late_arrivals, records.LATE_ARRIVALS_SQL),
}


def normalise(df: pd.DataFrame) -> list:
    out = []
    for row in df.itertuples(index=False):
        vals = []
        for v in row:
            if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
                vals.append(None)
            elif isinstance(v, pd.Timestamp):
                vals.append(v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat())
            elif hasattr(v, "isoformat"):
                vals.append(pd.Timestamp(v).isoformat())
            elif isinstance(v, float):
                vals.append(round(v, 6))
            else:
                vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, which):
    folder = f"{data_root}/{which}"
    query, sql = CASES[name]
    got = query(spark, folder).toPandas()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW envelopes AS SELECT * FROM '{folder}/envelopes.parquet'")
    want = con.execute(sql).df()
    want = want[list(got.columns)]
    assert normalise(got) == normalise(want)


def test_top_realms_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    env = pd.read_parquet(f"{folder}/envelopes.parquet")
    env = env[env["cty"].notna()]
    env["realm"] = env["cty"].map(lambda s: s.strip().casefold())
    agg = env.groupby("realm").agg(n_ids=("env_id", "nunique"), n_rows=("env_id", "size")).reset_index()
    agg = agg.sort_values(["n_ids", "realm"], ascending=[False, True]).head(10)
    got = records.top_realms(spark, folder).orderBy("rank").toPandas()
    assert list(got["rank"]) == list(range(1, len(agg) + 1))
    assert list(zip(got["realm"], got["n_ids"], got["n_rows"])) == list(zip(agg["realm"], agg["n_ids"], agg["n_rows"]))
