"""Identify the language of texts by naive Bayes over hashed character n-grams.

The model is a matrix of log probabilities, one row per hash bucket and one
column per language. Counting runs on Spark, so every labelled text counts;
only the sums, whose size does not depend on the number of texts, reach the
driver. Scoring looks up the rows of a text's n-grams and adds them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstar.llm import text as tx

BUCKET_BITS = 14
#: Characters per step, which bounds the memory that a long text takes.
STEP = 200_000
UNKNOWN = "und"


def ngram_buckets(text: str) -> np.ndarray:
    """Hash buckets of the text's character trigrams and bigrams, upper and lower case alike.

    Digits, ASCII signs and white space all count as blanks.
    """
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    chars = np.where((chars < 97) | (chars > 122) & (chars < 128), np.uint32(32), chars)
    blank = chars == 32
    chars = chars[~(blank & np.roll(blank, 1)) | (np.arange(len(chars)) == 0)]
    pairs = chars[:-1] * np.uint32(0x9E3779B1) + chars[1:]
    triples = (pairs[:-1] ^ pairs[:-1] >> np.uint32(15)) * np.uint32(0x85EBCA77) + chars[2:]
    grams = np.concatenate([pairs, triples])
    grams = (grams ^ grams >> np.uint32(16)) * np.uint32(0x7FEB352D)
    return grams >> np.uint32(32 - BUCKET_BITS)


def _pieces(text: str) -> Iterator[str]:
    for start in range(0, len(text), STEP):
        yield text[start:start + STEP]


@dataclass
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray

    def score(self, text: str) -> np.ndarray:
        """Probability of each language."""
        total = np.zeros(len(self.languages))
        for piece in _pieces(text):
            total += self.log_probability[ngram_buckets(piece)].sum(axis=0, dtype=np.float64)
        odds = np.exp(total - total.max())
        return odds / odds.sum()


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts by language of all rows of one task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            own = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
            for piece in _pieces(text):
                own += np.bincount(ngram_buckets(piece), minlength=len(own))
    for lang, own in counts.items():
        bucket = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(bucket), pa.string()), pa.array(bucket, pa.int32()),
             pa.array(own[bucket], pa.int64())], names=["lang", "bucket", "n"])


def has_letter(text):
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train_language_model(docs: DataFrame, *, text: str = "text", lang: str = "lang",
                         smoothing: float = 0.5) -> LanguageModel:
    """Model of all rows with a language and a letter in the text; languages count as equally likely."""
    rows = (docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
            .where(F.col("lang").isNotNull() & has_letter(F.col("text"))))
    sums = (rows.mapInArrow(_count, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(sums.column("lang").to_pylist()))
    column = {name: k for k, name in enumerate(names)}
    counts = np.full((1 << BUCKET_BITS, len(names)), smoothing)
    counts[sums.column("bucket").to_numpy(),
           [column[x] for x in sums.column("lang").to_pylist()]] += sums.column("n").to_numpy()
    return LanguageModel(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _predict(texts: pa.Array, lettered: pa.Array, model) -> dict:
    model = LanguageModel(**model.value)
    names, scores = [], []
    for text, known in zip(texts.to_pylist(), lettered.to_pylist()):
        if not known or not model.languages:
            names.append(UNKNOWN)
            scores.append(0.0)
            continue
        p = model.score(text)
        names.append(model.languages[int(p.argmax())])
        scores.append(float(p.max()))
    return {"lang_pred": names, "score": scores}


def identify_language(docs: DataFrame, model: LanguageModel, *, text: str = "text",
                      keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    The whole text counts. Texts that are null or have no letter, and all texts
    if nothing could be learned, get ``und`` and 0. Between equally likely
    languages the first by name wins. New columns replace columns of the same
    name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))
    marked = docs.withColumn("_lettered", has_letter(F.col(text)))
    return tx.add_columns(marked, [text, "_lettered"], partial(_predict, model=sent),
                          "lang_pred string, score double",
                          drop=["_lettered"] if keep_text else ["_lettered", text])
