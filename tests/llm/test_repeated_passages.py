"""Removal of repeated passages, against a count of all substrings."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from unfurl.llm.prefix_intervals import repeated_starts
from unfurl.llm.repeated_passages import document_passages, remove_repeated_passages


def expected(texts, length):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    for b in bodies:
        gone = np.zeros(len(b) + 2, bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        yield list(zip(edges[::2], edges[1::2])), bytes(x for x, g in zip(b, gone[1:]) if not g)


def test_repeated_starts_match_a_count():
    rng = np.random.default_rng(1)
    for _ in range(200):
        length, letters = rng.integers(1, 12), rng.integers(0, rng.integers(1, 4), rng.integers(1, 90))
        data = np.append(letters, 9).astype(np.uint8)
        parts = [data[i : i + length].tobytes() for i in range(len(data) - length + 1)]
        count = Counter(parts)
        assert repeated_starts(data, length).tolist() == [count[p] > 1 for p in parts] + [False] * (len(data) - len(parts))


@pytest.mark.parametrize("bucket_bytes", [2 << 20, 1000])
def test_spans_match_a_count_of_all_substrings(spark, bucket_bytes):
    """Small buckets send most anchors down the distributed count."""
    rng = random.Random(5)
    words = ["tree", "é", "house", "日本", "of", "a", "stone", "river"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(n))
    passage = prose(30)
    texts = [prose(rng.randrange(60)) + passage[rng.randrange(9) : rng.randrange(60, 150)] + prose(rng.randrange(40)) for _ in range(80)]
    texts += [texts[0]] * 5 + [None, "", "short", "word " * 70, "ab" * 45, passage, passage + passage, "x" * 300_000]
    rows = [(None if i % 9 == 0 else i // 2, t, i, "kept") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, row long, spans string")
    found = remove_repeated_passages(df, length=60, anchor=20, bucket_bytes=bucket_bytes).orderBy("row").collect()
    assert [([tuple(s) for s in r.spans], bytes(r.kept)) for r in found] == list(expected(texts, 60))
    assert found[0].__fields__ == ["doc_id", "text", "row", "spans", "kept"]


def test_documents_match_a_count(spark, odd, sf001):
    for folder in (odd, sf001):
        rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        found = sorted(map(tuple, document_passages(spark, folder).collect()), key=str)
        wanted = [
            (r.doc_id, len((r.text or "").encode()), sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest())
            for r, (spans, kept) in zip(rows, expected([r.text for r in rows], 400))
        ]
        assert found == sorted(wanted, key=str)


def test_empty_table(spark, odd_documents):
    assert remove_repeated_passages(odd_documents.limit(0)).count() == 0
