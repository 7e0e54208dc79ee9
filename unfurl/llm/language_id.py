"""Language identification with error-correcting output codes.

Each language has a codeword. For every bit, one binary classifier over byte
trigrams tells the languages with a 1 from those with a 0; its weights are log
odds of trigram counts, which one aggregate over all labelled texts yields.
Decoding picks the codeword with the least logistic loss, so a confident bit
weighs more than an unsure one and single wrong bits are outvoted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.udfs import arrow_udf, ship_by_value
from unfurl.llm.bpe import drop_worker_tables
from unfurl.sources.tables import read_table

BUCKETS = 1 << 13
UNKNOWN = "und"
#: Below this score the two nearest codewords are too close to tell apart.
AMBIGUOUS = 0.6


def trigram_buckets(text: str) -> np.ndarray:
    """The hashed byte trigrams of a whole text, without regard to case."""
    data = np.frombuffer(f" {text} ".lower().encode(), np.uint8).astype(np.uint32)
    code = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)
    code ^= code >> np.uint32(15)
    return (code * np.uint32(0x27D4EB2F)) >> np.uint32(32 - 13)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language.

    Up to seven languages get every split of them into two sides; more get
    random balanced splits, 15 for each doubling of their number.
    """
    if languages <= 7:
        bits = np.arange(1, 1 << max(0, languages - 1))
        return np.array([(bits >> k & 1) * 2 - 1 for k in range(languages)]).reshape(languages, len(bits))
    rng = np.random.default_rng(7)
    half = np.where(np.arange(languages) % 2, 1, -1)
    return np.stack([rng.permutation(half) for _ in range(15 * languages.bit_length())], axis=1)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """The model: language names, codewords and one weight column per bit.

    All rows with a text and a language count. The driver receives one vector
    of trigram counts per language.
    """
    ship_by_value()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_worker_tables()
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for t, name in zip(batch[0], batch[1].to_pylist()):
                found = np.bincount(trigram_buckets(t.as_py()), minlength=BUCKETS)
                totals[name] = totals.get(name, 0) + found
        for name, counts in totals.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": [name] * BUCKETS, "bucket": np.arange(BUCKETS, dtype=np.int32), "n": counts.astype(np.int64)}
            )

    rows = labelled.select(F.col(f"`{text}`").alias("t"), F.col(f"`{lang}`").alias("l")).dropna()
    table = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    per_language = table.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias("v"))
    found = per_language.select("lang", F.col("v.n").alias("n")).orderBy("lang").collect()
    names = [r["lang"] for r in found]
    counts = np.array([r["n"] for r in found], float).reshape(len(names), BUCKETS)
    share = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * BUCKETS)
    codes = codewords(len(names))
    ones, zeros = (codes.T > 0).astype(float), (codes.T < 0).astype(float)
    mean = lambda side: side @ share / np.maximum(side.sum(1, keepdims=True), 1)
    return {"names": names, "codes": codes, "weights": np.log(mean(ones) / mean(zeros)).T}


def decode(text: str | None, model: dict) -> tuple[str, float]:
    """The nearest language of one text and its score."""
    if not model["names"] or not text or not regex.search(r"\p{L}", text):
        return UNKNOWN, 0.0
    found = np.bincount(trigram_buckets(text), minlength=BUCKETS)
    # Repeated passages add less and less; a long text is as sure as its variety allows.
    margins = np.log1p(found) @ model["weights"] / np.sqrt(np.log1p(found).sum())
    losses = np.logaddexp(0, -model["codes"] * margins).sum(1)
    odds = np.exp(losses.min() - losses)
    return model["names"][int(losses.argmin())], float(1 / odds.sum())


def with_language(df: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, from each whole text.

    Texts that are null or have no letter, and all texts when nothing was
    learned, are ``und`` with score 0. Only the text is read. Existing columns
    of these names are replaced; repeated rows get equal results.
    """
    ship_by_value()
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        drop_worker_tables()
        found = [decode(t.as_py(), shared.value) for t in texts]
        return pa.array([{"lang": a, "score": b} for a, b in found], pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    found = df.withColumn("__found", arrow_udf(predict, "struct<lang:string,score:double>")(F.col(f"`{text}`")))
    return found.withColumns({
        "lang_pred": F.col("__found.lang"), "score": F.col("__found.score"),
        "ambiguous": F.col("__found.score") < AMBIGUOUS,
    }).drop("__found")


def held_out(id: str = "doc_id") -> Column:
    """A third of the documents, fixed by id, that no model may learn from."""
    return F.crc32(F.col(id).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the predicted language, learned from the documents that are not held out."""
    documents = read_table(spark, folder, "documents")
    model = learn(documents.where(~held_out()))
    return with_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )
