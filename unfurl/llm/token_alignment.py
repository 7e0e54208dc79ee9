"""Aligns the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes. Where a token of each ends at the same
byte, the text is cut; the tokens between two cuts form a group, and the two that
end it are linked. Common ends come from a merge in equal pieces (see
``merge_path``). How often two tokens are linked anywhere in the corpus tells which
token of one vocabulary stands best for one of the other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.functions.udfs import ship_by_value
from unfurl.llm.bpe import WORD_PATTERN, Vocabulary, load_vocabulary, worker_tables
from unfurl.llm.encoding import merged_ids
from unfurl.llm.merge_path import shared
from unfurl.session import scratch_path
from unfurl.sources.tables import read_table

#: Texts are aligned together up to so many characters; a longer text goes alone.
_CHUNK = 1 << 19
#: Rows whose links are counted or rated together.
_ROWS = 512
_LISTS = ("a", "b", "a_sizes", "b_sizes")
_FIGURES = ("n_a", "n_b", "n_groups", "n_links")

#: Runs of blanks on which the pattern matcher of the byte-level library gives up.
_LONG_BLANKS = re.compile(r"\s{1000}")


class TwoTokenizers:
    """Token ids of texts with a leading space, by a byte-level and by a SentencePiece vocabulary."""

    def __init__(self, vocabulary: Vocabulary, model: bytes):
        import sentencepiece
        import tiktoken

        special = set(vocabulary.added.values())
        self.vocabulary = vocabulary
        self.a_bytes = {i: token for i, token in vocabulary.token_bytes.items() if i not in special}
        ranks = {token: i for i, token in self.a_bytes.items()}
        self.bytewise = tiktoken.Encoding("bytewise", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b_bytes = {i: piece_bytes(self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())}
        self.a_lengths, self.b_lengths = map(_lengths, (self.a_bytes, self.b_bytes))
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.a_lengths), len(self.b_lengths)))]

    def _bytewise(self, text: str) -> list[int]:
        if not _LONG_BLANKS.search(text):
            return self.bytewise.encode_ordinary(text)
        return [i for word in regex.findall(WORD_PATTERN, text) for i in merged_ids(word.encode(), self.vocabulary)]

    def __call__(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both id sequences per text; both empty where one of them doesn't spell the text."""
        a, b = [], []
        for text, in_pieces in zip(texts, self.pieces.encode(texts, num_threads=1)):
            # SentencePiece adds the leading space itself.
            in_bytes, whole = self._bytewise(f" {text}") if text else [], f" {text}".encode()
            same = all(b"".join(map(spelled.__getitem__, ids)) == whole
                       for ids, spelled in ((in_bytes, self.a_bytes), (in_pieces, self.b_bytes)))
            a.append(in_bytes if same else [])
            b.append(in_pieces if same else [])
        return a, b


def piece_bytes(piece: str) -> bytes:
    """The text bytes that a SentencePiece vocabulary entry stands for."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def _lengths(token_bytes: dict[int, bytes]) -> np.ndarray:
    out = np.zeros(max(token_bytes) + 1, np.int64)
    for i, token in token_bytes.items():
        out[i] = len(token)
    return out


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a row, and where each list begins and ends in it."""
    ends = np.cumsum([0, *map(len, lists)])
    return np.fromiter((i for ids in lists for i in ids), np.int64, int(ends[-1])), ends


class Alignment:
    """Tokens and groups of some texts, all in a row, with the bounds of each text."""

    def __init__(self, texts: list[str], tokenizers: TwoTokenizers):
        ids_a, ids_b = tokenizers(texts)
        (self.a, self.a_ends), (self.b, self.b_ends) = _flat(ids_a), _flat(ids_b)
        # Both sequences of a text cover the same bytes, so texts end together.
        self.last_a, self.last_b = shared(np.cumsum(tokenizers.a_lengths[self.a]), np.cumsum(tokenizers.b_lengths[self.b]))
        self.groups = np.searchsorted(self.last_a, self.a_ends)

    def lists(self) -> list[pa.Array]:
        """Both id sequences, and how many tokens of each every group has."""
        sizes = (np.diff(last, prepend=-1) for last in (self.last_a, self.last_b))
        return [_lists(self.a, self.a_ends), _lists(self.b, self.b_ends), *(_lists(n, self.groups) for n in sizes)]

    def links(self) -> list[pa.Array]:
        """The two ids of every link."""
        return [_lists(self.a[self.last_a], self.groups), _lists(self.b[self.last_b], self.groups)]

    def group_texts(self, names: list[str]) -> Iterator[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2``; ``names`` are all ids with a comma, then with a bar, then a semicolon."""
        width = len(names) // 3
        sizes_a, sizes_b = (np.diff(last, prepend=-1) for last in (self.last_a, self.last_b))
        order = np.empty(len(self.a) + len(self.b), np.int64)
        # A group's tokens of ``a`` stand behind all earlier groups, those of ``b`` behind them.
        place_a = np.arange(len(self.a)) + np.repeat(self.last_b + 1 - sizes_b, sizes_a)
        place_b = np.arange(len(self.b)) + np.repeat(self.last_a + 1, sizes_b)
        order[place_a], order[place_b] = self.a, self.b
        order[place_a[self.last_a]] += width
        order[place_b[self.last_b]] += 2 * width
        ends = self.a_ends + self.b_ends
        for start, end in zip(ends, ends[1:]):
            yield "".join(map(names.__getitem__, order[start:end].tolist()))[:-1]


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype(np.int32)))


def _chunks(sizes: list[int]) -> Iterator[tuple[int, int]]:
    start = held = 0
    for k, size in enumerate(sizes):
        held += size
        if held >= _CHUNK:
            yield start, k + 1
            start, held = k + 1, 0
    if start < len(sizes):
        yield start, len(sizes)


def _with_alignment(
    df: DataFrame, bytewise_path: str, pieces_path: str, text: str, added: list[T.StructField],
    columns_of: Callable[[Alignment, TwoTokenizers], list[pa.Array]],
) -> DataFrame:
    """Add columns made from the alignment of each text; they replace existing ones with their names."""
    ship_by_value()
    vocabulary = load_vocabulary(bytewise_path)
    if vocabulary.merged != sorted(vocabulary.merged):
        raise ValueError(f"ids in {bytewise_path} don't follow the order of merges")
    with open(pieces_path, "rb") as f:
        model = f.read()
    digest = vocabulary.digest, hashlib.sha256(model).hexdigest()
    tables = df.sparkSession.sparkContext.broadcast((vocabulary, model))
    names = [field.name for field in added]
    kept = [c for c in df.columns if c.lower() not in names]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = worker_tables(("alignment", digest), lambda: TwoTokenizers(*tables.value))
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for start, end in _chunks(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
                part = batch.slice(start, end - start)
                found = Alignment([t or "" for t in part.columns[-1].to_pylist()], tokenizers)
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + columns_of(found, tokenizers), [*kept, *names])

    rows = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("_aligned_text"))
    return rows.mapInArrow(align, T.StructType([*rows.schema.fields[:-1], *added]))


def align_tokens(df: DataFrame, bytewise_path: str, pieces_path: str, text: str = "text") -> DataFrame:
    """Add the tokens of a space and each whole text by two vocabularies, and their common groups.

    ``a`` and ``b`` (array of int) are the ids by the byte-level vocabulary (JSON)
    and by the SentencePiece model; ``a_sizes`` and ``b_sizes`` say how many
    tokens of each every group has. Special tokens in a text are plain text.
    Null and empty texts, and texts that one vocabulary cannot spell exactly, have
    empty arrays. Other columns pass through; existing ones with these names are
    replaced. Repeated rows each get their tokens; an empty table stays empty.
    """
    added = [T.StructField(c, T.ArrayType(T.IntegerType())) for c in _LISTS]
    return _with_alignment(df, bytewise_path, pieces_path, text, added, lambda found, _: found.lists())


def summarize_alignment(df: DataFrame, bytewise_path: str, pieces_path: str, text: str = "text") -> DataFrame:
    """Add counts, a digest and the links of the alignment that ``align_tokens`` describes.

    n_a, n_b, n_groups and n_links count tokens, groups and links; groups_sha256
    digests the groups as ``a1,a2|b1;a3|b2`` ('' without tokens). ``link_a`` and
    ``link_b`` are the two ids of every link.
    """

    def columns_of(found: Alignment, tokenizers: TwoTokenizers) -> list[pa.Array]:
        digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in found.group_texts(tokenizers.names)]
        counts = [np.diff(ends) for ends in (found.a_ends, found.b_ends, found.groups, found.groups)]
        return [*(pa.array(n, pa.int64()) for n in counts), pa.array(digests, pa.string()), *found.links()]

    added = [*[T.StructField(c, T.LongType()) for c in _FIGURES], T.StructField("groups_sha256", T.StringType()),
             *[T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("link_a", "link_b")]]
    return _with_alignment(df, bytewise_path, pieces_path, text, added, columns_of)


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    """The linked ids of all rows, as one number each: a * 2**32 + b."""
    a, b = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("link_a", "link_b"))
    return a << 32 | b


def link_counts(linked: DataFrame) -> DataFrame:
    """(a, b, count): how many links join each pair of ids in the whole corpus.

    Of two linked tokens the shorter ends the longer, so a pair is a token and one
    of its endings: the rows are bounded by the letters of both vocabularies.
    """
    ship_by_value()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                pairs, n = np.unique(_pairs(batch.slice(start, _ROWS)), return_counts=True)
                both, place = np.unique(np.append(known, pairs), return_inverse=True)
                known, counts = both, np.bincount(place, np.append(counts, n), len(both)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (known >> 32, known & 0xFFFFFFFF, counts)], ["a", "b", "count"])

    found = linked.select("link_a", "link_b").mapInArrow(count, "a long, b long, count long")
    return found.groupBy("a", "b").agg(F.sum("count").alias("count"))


def rate_links(linked: DataFrame) -> DataFrame:
    """Replace ``link_a`` and ``link_b`` by how common the links are in the whole table.

    n_best counts the links whose pair is the most frequent in the table for its
    ``b`` (ties included), and count_sum adds the links' counts in the table.
    ``linked`` is read twice.
    """
    ship_by_value()
    # Bounded by the vocabularies, not by the texts.
    pairs = link_counts(linked).toPandas()
    codes = pairs["a"].to_numpy(np.int64) << 32 | pairs["b"].to_numpy(np.int64)
    turn = np.argsort(codes)
    best = pairs.groupby("b")["count"].transform("max").to_numpy() == pairs["count"].to_numpy()
    known = linked.sparkSession.sparkContext.broadcast((codes[turn], best[turn].astype(np.int64), pairs["count"].to_numpy(np.int64)[turn]))
    kept = [c for c in linked.columns if c not in ("link_a", "link_b")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, *values = known.value
        for whole in batches:
            for start in range(0, len(whole), _ROWS):
                batch = whole.slice(start, _ROWS)
                links = np.searchsorted(codes, _pairs(batch))
                ends = np.cumsum(np.append(0, pc.list_value_length(batch.column("link_a")).to_numpy(zero_copy_only=False)))
                sums = [pa.array(np.diff(np.append(0, np.cumsum(v[links]))[ends]), pa.int64()) for v in values]
                yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, *sums], [*kept, "n_best", "count_sum"])

    added = [T.StructField(c, T.LongType()) for c in ("n_best", "count_sum")]
    rows = linked.select(*kept, "link_a", "link_b")
    return rows.mapInArrow(rate, T.StructType([*rows.schema.fields[:-2], *added]))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how its tokens by two public vocabularies line up."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    stored = scratch_path(spark, "links")
    summarize_alignment(documents, *paths).drop("text").write.option("compression", "zstd").parquet(stored)
    return rate_links(spark.read.parquet(stored)).select("doc_id", *_FIGURES, "n_best", "count_sum", "groups_sha256")
