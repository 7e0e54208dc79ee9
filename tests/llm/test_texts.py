"""Token counts, encoding, line dedup, near duplicates, languages and licences on small tables."""

import hashlib
import json
import random
import re
from array import array

import pyarrow as pa
import pytest
from pyspark import SparkFiles
from tokenizers import Tokenizer

from unfurl.llm import encoding, language_id
from unfurl.llm.bpe import load_vocabulary, merge_word, worker_state
from unfurl.llm.encoding import KnownPieces, build_lexicon, decode, encode, frequent_pieces, merged_ids
from unfurl.llm.language_id import document_languages, learn, with_language
from unfurl.llm.lexicon import Lexicon, compile_lexicon
from unfurl.llm.licences import KNOWN, known_licences, scan_licences
from unfurl.llm.line_dedup import BLANKS, dedupe_lines, deduped_document_lines
from unfurl.llm.near_duplicates import document_near_duplicates, near_duplicates
from unfurl.llm.token_counts import with_token_counts
from unfurl.llm.word_merges import SHORT_WORD, WordMerges

A_TO_Z = {c: c + 32 for c in range(65, 91)}


def test_tokens_match_the_tokenizers_library(odd_documents, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    found = decode(encode(with_token_counts(odd_documents, vocabulary), vocabulary), vocabulary).collect()
    assert len(found) == 11
    for r in found:
        expected = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.ids, r.n_tokens, r.decoded) == (expected, len(expected), r.text or "")
    assert with_token_counts(odd_documents.limit(0), vocabulary).count() == 0


def test_replaced_vocabulary_takes_effect(spark, vocabulary, tmp_path):
    spec = json.load(open(vocabulary, encoding="utf-8"))
    path, df = tmp_path / "vocabulary.json", spark.createDataFrame([("hello there",)], "text string").coalesce(1)
    found = []
    for merges in (spec["model"]["merges"], []):
        spec["model"]["merges"] = merges
        path.write_text(json.dumps(spec), encoding="utf-8")
        row = encode(with_token_counts(df, str(path)), str(path)).first()
        found.append((row.n_tokens, len(row.ids)))
    assert found == [(2, 2), (11, 11)]


def test_decoding_lets_go_of_the_pieces_kept_for_encoding(spark, vocabulary, monkeypatch):
    steps, real = [], encoding.arrow_udf
    monkeypatch.setattr(encoding, "arrow_udf", lambda fn, kind: steps.append(fn) or real(fn, kind))
    decode(spark.createDataFrame([([1],)], "ids array<int>"), vocabulary)
    monkeypatch.setitem(worker_state(), "tables", (("encode", "digest"), "pieces"))
    assert len(steps[0](pa.array([[1], None]))) == 2
    assert "pieces" not in worker_state()["tables"]


def test_language_steps_free_what_a_worker_kept(spark, monkeypatch):
    steps, real = [], language_id.arrow_udf
    monkeypatch.setattr(language_id, "arrow_udf", lambda fn, kind: steps.append(fn) or real(fn, kind))
    texts = spark.createDataFrame([("a text", "en"), ("ein Text", "de")], "text string, lang string")
    with_language(texts, learn(texts))
    monkeypatch.setitem(worker_state(), "tables", (("encode", "digest"), "pieces"))
    assert len(steps[0](pa.array(["a text", None]))) == 2
    assert "tables" not in worker_state()


def test_short_and_long_words_merge_alike(vocabulary):
    vocab = load_vocabulary(vocabulary)
    for word in [b"", b"a", b" the", b"aaaaaaaaaaaa", " straßenbahn".encode(), "日本語".encode(), b"x" * SHORT_WORD, b"=" * 47]:
        assert merged_ids(word, vocab) == [s for s in merge_word(word, vocab)[0] if s >= 0]


def test_lexicon_finds_exactly_its_words(tmp_path):
    words = {w.encode(): [i, i + 1] for i, w in enumerate(["tap", "taps", "top", "tops", "é", "stop"])}
    (tmp_path / "lexicon").write_bytes(compile_lexicon(words))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    assert {w: lexicon.get(w) for w in words} == words
    assert [lexicon.get(w) for w in (b"", b"ta", b"tapse", b"x")] == [None] * 4


def test_lexicon_counts_the_words_of_all_documents(spark, vocabulary):
    texts = [("first " * 250_000,), ("later " * 1000,)]
    name = build_lexicon(spark.createDataFrame(texts, "text string").coalesce(1), load_vocabulary(vocabulary))
    assert Lexicon(SparkFiles.get(name)).get(b" later") is not None


def expected_lines(rows):
    key = lambda line: line.strip(BLANKS).translate(A_TO_Z)
    owner, last = {}, {}
    for doc, text in rows:
        for k in map(key, (text or "").split("\n")):
            owner[k], last[k] = min(doc, owner.get(k, doc)), max(doc, last.get(k, doc))
    gone = lambda doc, k: len(k) >= 10 and owner[k] < last[k] and owner[k] != doc
    return {doc: [x for x in (text or "").split("\n") if not gone(doc, key(x))] for doc, text in rows}


@pytest.mark.parametrize("table", ["odd", "small"])
def test_line_dedup_matches_brute_force(spark, odd_documents, odd, table):
    if table == "odd":
        df, rows = odd_documents, [(r.doc_id, r.text) for r in odd_documents.collect()]
        found = {r.doc_id: r.text for r in dedupe_lines(df).collect()}
        assert found == {doc: "\n".join(kept) for doc, kept in expected_lines(rows).items()}
        assert dedupe_lines(df.limit(0)).count() == 0
        return
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    found = {r.doc_id: r.kept_sha256 for r in deduped_document_lines(spark, odd).collect()}
    assert found == {d: hashlib.sha256("\n".join(k).encode()).hexdigest() for d, k in expected_lines(rows).items()}


def expected_groups(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(A_TO_Z))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    holders = {}
    for doc, shingles in sets.items():
        for s in shingles:
            holders.setdefault(s, []).append(doc)
    links = set()
    for doc, shingles in sets.items():
        for other in {o for s in shingles for o in holders[s] if o > doc}:
            both = len(shingles & sets[other])
            if 100 * both >= 75 * (len(shingles) + len(sets[other]) - both):
                links.add((doc, other))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_near_duplicates_match_brute_force(spark, odd_documents, odd):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    found = near_duplicates(odd_documents).collect()
    assert len(found) == 11
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(rows)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in document_near_duplicates(spark, odd).collect()}
    assert found == expected_groups(rows)


def test_near_duplicates_of_a_whole_corpus(spark, sf01):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in document_near_duplicates(spark, sf01).collect()}
    assert found == expected_groups(rows)


@pytest.mark.parametrize("length, edits", [(60, 2), (400, 10), (3000, 75)])
def test_near_duplicates_among_many_versions_of_a_text(spark, length, edits):
    """Made-up versions of one text, whose similarities lie on both sides of the threshold."""
    rng = random.Random(length)
    base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
    rows = []
    for doc in range(60):
        words = list(base)
        for _ in range(rng.randrange(edits // 2, 2 * edits)):
            words[rng.randrange(length)] = f"x{rng.randrange(10**6)}"
        rows.append((doc, " ".join(words)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = expected_groups(rows)
    assert 1 < len({group for _, group in want.values()}) < 60
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want


def test_languages_of_held_out_documents(spark, sf01, odd_documents):
    documents = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf01).join(documents, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 0
    model = learn(spark.read.parquet(f"{sf01}/documents.parquet"))
    odd = {r.doc_id: (r.lang_pred, r.score) for r in with_language(odd_documents, model).collect()}
    assert [odd[d] for d in (1, 2, 3, 10)] == [("und", 0.0)] * 4
    nothing = learn(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in with_language(odd_documents, nothing).collect()} == {"und"}


def test_licence_texts_in_other_spelling(spark, odd_documents):
    mit = dict(reversed(KNOWN))["MIT"]
    changed = "Copyright (c) 2001 A. Nobody\n\n" + mit.replace("License", "Licence").upper().replace(",", " ,")
    rows = [(1, changed), (2, changed + " and more"), (3, "Some prose.\nlicensed under the APACHE licence, version 2.0"), (4, None)]
    found = {r.doc_id: (r.licence, r.notices) for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ("MIT", []), 2: (None, []), 3: (None, ["Apache-2.0"]), 4: (None, [])}
    assert scan_licences(odd_documents).where("licence is not null").count() == 0


def test_texts_in_other_scripts_are_no_licence(spark):
    """The lines around the licence are made up. Many short lines must not slow the scan down."""
    mit = dict(reversed(KNOWN))["MIT"]
    texts = ["Это другой текст.\n" + mit, "これは別の文章です。\n" + mit, mit + "\nИ ещё.", "да нет\n" * 20_000, "\n\n" + mit]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.licence for r in scan_licences(df).orderBy("doc_id").collect()] == [None] * 4 + ["MIT"]


def test_whole_licences_under_usual_titles(spark):
    texts = {r.licence: r.text for r in known_licences(spark).collect() if len(r.text) > 500}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(texts)
    mit, bsd, apache = texts["MIT"].split("\n", 1)[1], texts["BSD-3-Clause"], texts["Apache-2.0"]
    # Made-up copyright lines.
    owner = "\n\nCopyright (c) 2001 A. Nobody\n\n"
    rows = list(texts.items()) + [
        ("MIT", mit), ("MIT", "The MIT License (MIT)" + owner + mit), ("MIT", "MIT License" + owner + mit),
        ("BSD-3-Clause", "BSD 3-Clause License" + owner + bsd), ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2001 A. Nobody")),
        ("Apache-2.0", apache[:apache.index("APPENDIX")]), ("Apache-2.0", apache[:apache.index("END OF TERMS")]),
        (None, apache + "\nand more"), (None, "MIT License\n\nSome prose."),
    ]
    table = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.licence for r in scan_licences(table).collect()}
    assert [found[i] for i in range(len(rows))] == [name for name, _ in rows]
    own = spark.createDataFrame([("Own", "Own License\nDo as you like.\nTell nobody.")], "licence string, text string")
    one = spark.createDataFrame([(1, "do as you like; tell nobody"), (2, mit)], "doc_id long, text string")
    assert {r.doc_id: r.licence for r in scan_licences(one, known=own).collect()} == {1: "Own", 2: None}


def test_words_merged_together_equal_words_merged_alone(vocabulary, tmp_path):
    vocab = load_vocabulary(vocabulary)
    rng = random.Random(4)
    words = ["".join(rng.choices("aeinrst ée日*1\n", k=rng.choice([1, 2, 5, 9, 30, 60]))).encode() for _ in range(3000)]
    words += [b"aaaa", b" the", b"x" * 400, b"\xff"] * 2
    (tmp_path / "lexicon").write_bytes(compile_lexicon({w: merged_ids(w, vocab) for w in words[::7]}))
    (tmp_path / "empty").write_bytes(compile_lexicon({}))
    for name in ("lexicon", "empty"):
        ids_of = WordMerges(vocab, Lexicon(str(tmp_path / name)))
        assert [array("i", ids).tolist() for ids in ids_of(words)] == [merged_ids(w, vocab) for w in words]
        assert ids_of([]) == []


def test_remembered_pieces_are_bounded(vocabulary, tmp_path):
    (tmp_path / "lexicon").write_bytes(compile_lexicon({}))
    vocab = load_vocabulary(vocabulary)
    known = KnownPieces(vocab, Lexicon(str(tmp_path / "lexicon")))
    known.LIMIT = 5_000
    for k in range(100):
        known.learn([[" the", f" w{k}", "<|endoftext|>"], [f"x{k}, y"]])
        assert array("i", known[f" w{k}"]).tolist() == [i for w in (b" w", str(k).encode()) for i in merged_ids(w, vocab)]
        assert array("i", known["<|endoftext|>"]).tolist() == [vocab.added["<|endoftext|>"]]
    assert len(known) < 60


def test_frequent_pieces_cover_all_texts(spark):
    rows = [(f"a common word{k}" + " rare rare" * (k == 399),) for k in range(400)] + [(None,), ("",)]
    found = frequent_pieces(spark.createDataFrame(rows, "text string").repartition(5))
    assert set(found) == {"a", " common", " rare"}
    assert frequent_pieces(spark.createDataFrame([], "text string")) == []
