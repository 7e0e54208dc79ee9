"""Byte-pair encoding and decoding of whole texts.

Frequent words are looked up in a memory-mapped automaton that yields their
token ids (see ``lexicon``); every other word is merged exactly. The lexicon
only saves time: with any word list the ids are the same.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.udfs import arrow_udf, ship_by_value
from unfurl.llm.bpe import WORD_PATTERN, Vocabulary, load_vocabulary, merge_word, piece_splitter, worker_tables
from unfurl.llm.lexicon import Lexicon, compile_lexicon
from unfurl.llm.word_merges import SHORT_WORD, WordMerges
from unfurl.session import discard_scratch, scratch_path, write_bytes
from unfurl.sources.tables import read_table

#: So many of the most frequent words are looked up; this affects speed, never the ids.
LEXICON_WORDS = 50_000

#: Texts are encoded together up to so many characters; a longer text goes alone.
_CHUNK = 1 << 19

#: Rows whose texts are joined together.
_ROWS = 512


def merged_ids(word: bytes, vocab: Vocabulary) -> list[int]:
    """The token ids of one word, merged exactly."""
    if len(word) > SHORT_WORD:
        return [s for s in merge_word(word, vocab)[0] if s >= 0]
    rank_of, merged, none = vocab.ranks.get, vocab.merged, len(vocab.merged)
    ids = [vocab.byte_ids[b] for b in word]
    ranks = [rank_of(a << 32 | b, none) for a, b in zip(ids, ids[1:])]
    while ranks and (rank := min(ranks)) < none:
        at = ranks.index(rank)
        ids[at] = joined = merged[rank]
        del ids[at + 1], ranks[at]
        if at < len(ranks):
            ranks[at] = rank_of(joined << 32 | ids[at + 1], none)
        if at:
            ranks[at - 1] = rank_of(ids[at - 1] << 32 | joined, none)
    return ids


def frequent_pieces(df: DataFrame, text: str = "text") -> list[str]:
    """The most frequent pieces of all texts, ``LEXICON_WORDS`` at most.

    A histogram of the counts, a few hundred rows, tells from which count on they are
    few enough; only those reach the driver.
    """
    spark = df.sparkSession
    pieces = df.select(F.explode(F.split(F.col(f"`{text}`"), r"(?= \S)")).alias("w")).where(F.length("w").between(1, 32))
    path = scratch_path(spark, "words")
    # What occurs once is no use in the lexicon, and most of the distinct words do.
    counted = pieces.groupBy("w").count().where("count > 1")
    counted.select("w", F.floor(F.log2("count") * 8).alias("level")).write.parquet(path)
    levels = spark.read.schema("w string, level long").parquet(path)
    taken, lowest = 0, None
    for row in levels.groupBy("level").count().orderBy(F.desc("level")).collect():
        taken += row["count"]
        if taken > LEXICON_WORDS:
            break
        lowest = row["level"]
    found = [] if lowest is None else [row["w"] for row in levels.where(F.col("level") >= lowest).collect()]
    discard_scratch(spark, path)
    return found


def build_lexicon(df: DataFrame, vocab: Vocabulary, text: str = "text") -> str:
    """Compile the most frequent words of all texts; returns the file's name for tasks.

    The file is written to the session's shared folder and Spark copies it to
    every executor.
    """
    spark = df.sparkSession
    find = regex.compile(WORD_PATTERN).findall
    parts = {w.encode() for piece in frequent_pieces(df, text) for w in find(piece)}
    path = scratch_path(spark, "lexicon")
    write_bytes(spark, path, compile_lexicon({w: merged_ids(w, vocab) for w in parts}))
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(df: DataFrame, vocabulary_path: str, text: str = "text", output: str = "ids") -> DataFrame:
    """Add column ``output``: the token ids of each whole text (array of int).

    Null and empty texts give an empty array. A string in the text that equals
    an added token becomes that token. Other columns pass through, and an
    existing column named ``output`` is replaced. Repeated rows each get their
    ids; an empty table stays empty.
    """
    ship_by_value()
    vocabulary = load_vocabulary(vocabulary_path)
    name = build_lexicon(df, vocabulary, text)
    vocab, digest = df.sparkSession.sparkContext.broadcast(vocabulary), vocabulary.digest

    def ids(texts: pa.Array) -> pa.Array:
        split, known = worker_tables(("encode", digest), lambda: (
            piece_splitter(vocab.value), KnownPieces(vocab.value, Lexicon(SparkFiles.get(name)))
        ))
        packed, ends, held, size = bytearray(), [0], [], 0
        for k, t in enumerate(texts, 1):
            t = t.as_py() or ""
            held.append(split(t))
            size += len(t)
            if size >= _CHUNK or k == len(texts):
                known.learn(held)
                for pieces in held:
                    packed += b"".join(map(known.__getitem__, pieces))
                    ends.append(len(packed) // 4)
                held, size = [], 0
        flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(packed)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)

    return df.withColumn(output, arrow_udf(ids, "array<int>")(F.col(f"`{text}`")))


class KnownPieces(dict):
    """piece -> its token ids, packed as 32-bit integers; forgets rare ones when it holds too much."""

    #: Characters kept at most, each piece counted with 100 more for its objects.
    LIMIT = 35_000_000

    def __init__(self, vocab: Vocabulary, lexicon: Lexicon):
        self.added = {piece: array("i", [i]).tobytes() for piece, i in vocab.added.items()}
        self.words, self.ids_of = regex.compile(WORD_PATTERN).findall, WordMerges(vocab, lexicon)
        self.held = 0
        self.update(self.added)

    def learn(self, texts: list[list[str]]) -> None:
        """Find the ids of all pieces of these texts."""
        wanted = set().union(*texts)
        if self.held > self.LIMIT:
            # Frequent pieces are among those wanted now, and stay.
            kept = {piece: self[piece] for piece in wanted if piece in self}
            self.clear()
            self.update(kept | self.added)
            self.held = sum(map(len, kept)) + 100 * len(kept)
        new = list(wanted.difference(self))
        words, ends = [], [0]
        for piece in new:
            if piece.isalpha() or piece[:1] == " " and piece[1:].isalpha():
                words.append(piece.encode())
            else:
                words += map(str.encode, self.words(piece))
            ends.append(len(words))
        ids = self.ids_of(words)
        self.update(zip(new, [ids[a] if b == a + 1 else b"".join(ids[a:b]) for a, b in zip(ends, ends[1:])]))
        self.held += sum(map(len, new)) + 100 * len(new)


def joined_texts(lists: pa.Array, spelled: pa.Array) -> pa.Array:
    """The text of each list of ids; ``spelled`` holds the bytes of every id."""
    ids = lists.flatten()
    ids = pc.if_else(pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(spelled))), ids, None)
    # Taken one after the other, the tokens' bytes already are the joined texts.
    _, offsets, data = spelled.take(ids).buffers()
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
    bounds = np.frombuffer(offsets, np.int64)[ends] if len(ids) else np.zeros(len(ends), np.int64)
    joined = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(bounds.tobytes()), data])
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:  # some bytes are not valid UTF-8
        return pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())


def decode(df: DataFrame, vocabulary_path: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Add column ``output``: the text that the token ids stand for.

    Added tokens are written out. Null and empty arrays give an empty text, ids
    outside the vocabulary and null ids stand for nothing, and bytes that are
    not valid UTF-8 become U+FFFD.
    """
    ship_by_value()
    vocabulary = load_vocabulary(vocabulary_path)
    known, digest = vocabulary.token_bytes, vocabulary.digest
    tokens = df.sparkSession.sparkContext.broadcast([known.get(i) for i in range(max(known) + 1)])

    def texts(lists: pa.Array) -> pa.Array:
        # A worker that encoded before lets go of its pieces here.
        spelled = worker_tables(("decode", digest), lambda: pa.array(tokens.value, pa.large_binary()))
        return pa.concat_arrays([joined_texts(lists[k : k + _ROWS], spelled) for k in range(0, max(len(lists), 1), _ROWS)])

    return df.withColumn(output, arrow_udf(texts, "string")(F.col(f"`{ids}`")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: token count and digests of its ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encoding_digests(read_table(spark, folder, "documents").select("doc_id", "text"), path)


def encoding_digests(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode and decode each text, and reduce both results to digests."""
    decoded = decode(encode(documents, vocabulary_path), vocabulary_path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
