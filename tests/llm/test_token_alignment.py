"""Token alignment against the tokenizer libraries and a plain merge."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from unfurl.llm.bpe import load_vocabulary
from unfurl.llm.merge_path import shared
from unfurl.llm.token_alignment import align_tokens, document_alignments, piece_bytes, rate_links, summarize_alignment


@pytest.fixture(scope="module")
def pieces_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def expected(texts, vocabulary, pieces_path):
    """Per text: figures and digest, from the libraries' tokens and sets of their ends."""
    bytewise = Tokenizer.from_file(vocabulary)
    bytewise.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
    a_bytes = load_vocabulary(vocabulary).token_bytes
    groups, counts = [], Counter()
    for text in texts:
        a = bytewise.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        spelled = [a_bytes[i] for i in a], [piece_bytes(pieces.id_to_piece(i)) for i in b]
        found = []
        if text and b"".join(spelled[0]) == b"".join(spelled[1]) == f" {text}".encode():
            ends = [{int(end): k + 1 for k, end in enumerate(np.cumsum(list(map(len, s))))} for s in spelled]
            start = 0, 0
            for end in sorted(ends[0].keys() & ends[1].keys()):
                stop = ends[0][end], ends[1][end]
                found.append((a[start[0] : stop[0]], b[start[1] : stop[1]]))
                start = stop
        groups.append(found)
        counts.update((x[-1], y[-1]) for x, y in found)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    for found in groups:
        links = [(x[-1], y[-1]) for x, y in found]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        yield (sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), len(links),
               sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links),
               hashlib.sha256(text.encode()).hexdigest() if found else "")


def test_merge_in_pieces_finds_what_both_hold():
    rng = np.random.default_rng(4)
    for _ in range(300):
        a, b = (np.flatnonzero(rng.random(rng.integers(1, 200)) < rng.random()) for _ in "ab")
        i, j = shared(a, b, steps=int(rng.integers(1, 40)))
        both = np.intersect1d(a, b)
        assert a[i].tolist() == b[j].tolist() == both.tolist()


def test_alignment_matches_the_libraries(spark, odd_documents, vocabulary, pieces_path):
    """The texts are made up to have odd blanks, marks and letters."""
    texts = [r.text for r in odd_documents.collect()] + [
        " lead", "trail ", "a  b   c", "x\n  y", "tab\t z", "a\n \n b", " ", "  ", "\n", "it's we'll", "a ▁ b", "　 wide", "null\0 byte",
        "  x", "<s> </s> [INST]", "é é", "\U0001f600 12345 67", "ab\r\n  cd  \r\n", "=" * 500, " " * 3000, "<0x41> <unk>", "a \x1c b \x85 c",
    ]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = rate_links(summarize_alignment(df, vocabulary, pieces_path)).orderBy("doc_id").select(*names).collect()
    assert list(map(tuple, found)) == list(expected(texts, vocabulary, pieces_path))
    for r, figures in zip(align_tokens(df, vocabulary, pieces_path).orderBy("doc_id").collect(), found):
        assert (len(r.a), len(r.b), len(r.a_sizes), len(r.b_sizes)) == figures[:4]
        assert (sum(r.a_sizes), sum(r.b_sizes)) == figures[:2]
    assert rate_links(summarize_alignment(df.limit(0), vocabulary, pieces_path)).count() == 0


def test_documents_match_the_libraries(spark, sf001, vocabulary, pieces_path):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    found = document_alignments(spark, sf001).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == [r.doc_id for r in rows]
    assert [tuple(r)[1:] for r in found] == list(expected([r.text for r in rows], vocabulary, pieces_path))
