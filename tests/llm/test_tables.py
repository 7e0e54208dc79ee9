"""Source mixing, vector searches and chat formatting on small tables."""

import hashlib
import math
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from unfurl.llm.chat_format import PARTS, conversation_digests, format_conversations, read_turns
from unfurl.llm.mixing import deal_quotas, document_mix, mixed_documents, plan_mix
from unfurl.llm.nearest_vectors import nearest
from unfurl.llm.top_products import top_products


def test_mix_meets_its_targets(spark, sf01):
    mix = document_mix(spark, sf01)
    source = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "source")
    totals = mix.join(source, "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")
    ).toPandas()
    assert (abs(totals.taken / totals.target - 1) < 0.05).all()
    assert (totals.target <= 3 * totals["size"]).all()
    assert abs(totals.target.sum() - totals["size"].sum()) < 1
    assert mix.where("taken > 3 * size").count() == 0
    assert mix.exceptAll(document_mix(spark, sf01)).count() == 0


def test_mix_of_odd_rows(odd_documents):
    planned = plan_mix(odd_documents).collect()
    assert len(planned) == 11
    assert all(r.taken == 0 for r in planned if not (r.text or "").strip())
    assert all(r.taken <= 3 * r["size"] for r in planned)
    assert mixed_documents(odd_documents).count() == sum(len(r.shards) for r in planned)
    assert plan_mix(odd_documents.limit(0)).count() == 0


def test_mix_keeps_columns_of_any_name(spark):
    names = ["rank", "n_blocks", "whole", "passes", "block", "key", "copies", "at"]
    rows = [(i, "some words here", "ab"[i % 2], *range(i, i + len(names))) for i in range(40)]
    df = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    assert sorted(map(tuple, plan_mix(df).select(*df.columns).collect())) == rows


def test_mix_fills_sources_with_one_very_long_document(spark):
    # Made-up texts: six sources of 1,000 documents of 3 to 9 words, each with one long document.
    number = F.col("id") % 1001
    words = F.when(number == 1000, 2000).otherwise(3 + number % 7).cast("int")
    table = spark.range(6006).select(
        F.col("id").alias("doc_id"), F.floor(F.col("id") / 1001).cast("string").alias("source"), F.repeat(F.lit("word "), words).alias("text")
    )
    rows = plan_mix(table).select("source", "size", "source_size", "target", "taken").toPandas()
    for _, found in rows.groupby("source"):
        passes = found.target.iloc[0] // found.source_size.iloc[0]
        left = found.target.iloc[0] - found.taken.sum()
        out = found[found.taken <= passes * found["size"]]
        assert 0 <= left < out["size"].min()


def test_quotas_are_dealt_exactly(spark):
    quotas = spark.createDataFrame([(0, 100), (1, 7), (2, 0)], "rank int, copies long")
    ends = {r["rank"]: r.ends for r in deal_quotas(quotas, levels=2).collect()}
    assert [ends[k][-1] for k in range(3)] == [100, 7, 0]
    shards = np.sum([np.diff([0, *ends[k]]) for k in range(3)], axis=0)
    assert shards.min() >= 26 and shards.max() <= 27


def vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(16).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, None), (303, [0.0] * 16), (304, [None] + [1.0] * 15),
             (305, [float("nan")] * 16), (306, [1.0, 2.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), rows[:302]


def top(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_vector_searches_match_brute_force(spark):
    df, rows = vectors(spark)
    ids, v = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    q = np.floor(v * 256).astype(np.int64)
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near, high = top(nearest(df, F.col("vec_id") % 50 == 0)), top(top_products(df, F.col("vec_id") % 50 == 0))
    assert set(near) == set(high) == set(range(0, 301, 50))
    hits = 0
    for i in near:
        others = ids != i
        cosine = np.where(others, np.round(unit @ unit[i], 12), -2)
        hits += len({x for x, _ in near[i]} & set(ids[np.lexsort((ids, -cosine))[:5]]))
        product = np.where(others, q @ q[i], -(10**12))
        best = np.lexsort((ids, -product))[:5]
        assert high[i] == [(ids[b], product[b]) for b in best]
    assert hits >= 0.9 * 5 * len(near)
    assert [x for x, _ in near[0][:2]] == [300, 301]
    assert nearest(df.limit(0), F.lit(True)).count() == 0


def test_cosines_of_very_large_and_small_vectors(spark):
    rows = [(0, [1e200, 2e200]), (1, [1.0, 2.0]), (2, [2e-200, 1e-200])]
    found = top(nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0))
    assert [x for x, _ in found[0]] == [1, 2]
    assert np.allclose([s for _, s in found[0]], [1.0, 0.8], rtol=1e-14)


def test_products_of_large_components(spark):
    values = [2.0**18, -(2.0**30), 2.0**44 + 0.5, 1e200, 1.7e308, -1e200, 3.3, 0.1, 2.0**51 + 0.5]
    rows = [(i, [x, float(i)]) for i, x in enumerate(values)]
    found = top(top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True)))
    whole = [[math.floor(Fraction(x) * 256) for x in v] for _, v in rows]
    for i, q in enumerate(whole):
        scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in enumerate(whole) if j != i)
        assert found[i] == [(j, max(1 - 2**63, min(2**63 - 1, -s))) for s, j in scores[:5]]


def test_chat_format_reads_back(spark):
    """The turns are made up to look like marks."""
    tricky = "a <|end|> \\| <|turn|>assistant<|says|> \\\\"
    rows = [(1, 2, "assistant", tricky), (1, 1, "user", None), (1, 2, "assistant", tricky), (None, None, None, "<")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in format_conversations(df).withColumn("turns", read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", ""), ("assistant", tricky), ("assistant", tricky)]
    assert [tuple(t) for t in found[None].turns] == [("", "<")]
    assert len(found[1].loss_spans) == 2
    assert format_conversations(df.limit(0)).count() == 0


def test_conversation_digests_match_plain_python(spark):
    """The turns are made up; some look like marks or hold characters outside the basic plane."""
    texts = ["hello", "a|b\\c", "<|end|>", None, "", "\U0001f600 é\n", "\\|", "</s>[INST] ok [/INST]"]
    rows = [(c, t, ["user", "assistant"][t % 2], texts[(c * 3 + t) % len(texts)]) for c in range(8) for t in range(c)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = set()
    for c in range(1, 8):
        turns = [(role, text or "") for conv, _, role, text in rows if conv == c]
        loss = "".join(text for role, text in turns if role == "assistant")
        marks = len("<|turn|><|says|><|end|>")
        chars = sum(marks + len(role) + len(text) + text.count("|") + text.count("\\") for role, text in turns)
        want.add((c, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss), chars))
    assert set(map(tuple, conversation_digests(df).collect())) == want


def test_chat_parts_become_placeholders(spark):
    parts = [("text", "look: <", None, None), ("image", None, "u1", 3), ("text", "|end|>", None, None), ("audio", None, "u2", None)]
    df = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, text {PARTS}")
    (r,) = format_conversations(df).collect()
    assert r.formatted == "<|turn|>user<|says|>look: <<|image|>\\|end\\|><|audio|><|end|>"
    assert [(a.kind, a.ref, a.tokens) for a in r.attachments] == [("image", "u1", 768), ("audio", "u2", 25)]
