"""Token counts: how many tokens a text has, without producing any identifiers.

Each word starts as its bytes; a heap yields the adjacent pair of lowest rank
and a linked list joins it, until no pair has a rank. The count is the number
of bytes minus the number of merges.
"""

from __future__ import annotations

import os

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.udfs import arrow_udf, ship_by_value
from unfurl.llm.bpe import (
    WORD_PATTERN, PieceMemo, Vocabulary, load_vocabulary, merge_word, piece_splitter, worker_tables,
)
from unfurl.sources.tables import read_table

CONTEXT_TOKENS = 512


def piece_counter(vocab: Vocabulary):
    """A function giving the number of tokens of one piece."""
    words = regex.compile(WORD_PATTERN).findall

    def count(piece: str) -> int:
        if piece in vocab.added:
            return 1
        return sum(len(w) - merge_word(w, vocab)[1] for w in map(str.encode, words(piece)))

    return count


def with_token_counts(
    df: DataFrame, vocabulary_path: str, text: str = "text", output: str = "n_tokens"
) -> DataFrame:
    """Add column ``output``: the token count of each whole text (long).

    A null text counts as empty and has 0 tokens. A string in the text that
    equals an added token counts as that one token. Every other column passes
    through; an existing column named ``output`` is replaced. Empty tables give
    empty results. Repeated rows each get their count.
    """
    ship_by_value()
    vocabulary = load_vocabulary(vocabulary_path)
    vocab, digest = df.sparkSession.sparkContext.broadcast(vocabulary), vocabulary.digest

    def counts(texts: pa.Array) -> pa.Array:
        split, memo = worker_tables(("counts", digest), lambda: (piece_splitter(vocab.value), PieceMemo(piece_counter(vocab.value))))
        lookup = memo.__getitem__
        return pa.array((sum(map(lookup, split(t.as_py() or ""))) for t in texts), pa.int64(), size=len(texts))

    return df.withColumn(output, arrow_udf(counts, "long")(F.col(f"`{text}`")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it is too long for one context window."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return with_token_counts(documents, path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
