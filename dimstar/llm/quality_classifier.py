"""Judge text quality by the labels of the nearest labelled texts in latent-semantic space.

A text is the weighted counts of its hashed byte trigrams and of words repeated
at once, projected on the main axes of a labelled sample. Every text is compared with every labelled
vector in blocks of matrix products, and the nearest vote by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstar.llm import text as tx

BUCKET_BITS = 11
AXES = 64
NEIGHBOURS = 15
#: Bytes per step, which bounds the memory that a long text takes.
STEP = 1_000_000


def term_counts(data: np.ndarray | None) -> np.ndarray:
    """Occurrences of the text's byte trigrams by hash bucket, and of words said twice running."""
    counts = np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    for start in range(0, 0 if data is None else len(data) - 2, STEP):
        part = data[start:start + STEP + 2].astype(np.uint32)
        gram = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
        gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        counts += np.bincount(gram, minlength=len(counts))
        words = tx.word_hashes(data[start:start + STEP])
        counts[-1] += np.count_nonzero(words[1:] == words[:-1])
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


@dataclass
class QualityModel:
    """Bucket weights, projection, and the labelled vectors with their labels."""
    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(counts * self.weights) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by similarity."""
        if not len(self.labels):
            return np.ones(len(counts))
        similarity = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
        weight = np.exp(30 * np.take_along_axis(similarity, nearest, axis=1).astype(np.float64))
        score = (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
        return np.where(counts.any(axis=1), score, self.labels.mean())


def _features(texts: pa.Array) -> dict:
    return {"counts": [term_counts(x).tobytes() for x in tx.byte_texts(texts)]}


def fit_quality_model(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id",
                      text: str = "text", label: str = "quality",
                      max_examples: int = 4000) -> QualityModel:
    """Model from at most ``max_examples`` labelled texts, chosen by a hash of their ids.

    Labels that are null are left out. The projection is fitted on the same texts.
    """
    chosen = (labels.select(labels[doc_id].alias("_id"), labels[label].cast("double").alias("label"))
              .dropna().orderBy(F.xxhash64("_id"), "_id", "label").limit(max_examples))
    texts = (docs.select(docs[doc_id].alias("_id"), docs[text].alias("text"))
             .join(F.broadcast(chosen), "_id"))
    rows = (tx.add_columns(texts, ["text"], _features, "counts binary", drop=["text"])
            .orderBy("_id", "label").toArrow())
    # the driver holds the sample's counts once, and works through them in blocks
    blocks = [np.frombuffer(b"".join(part.column("counts").to_pylist()), np.float32).reshape(part.num_rows, -1)
              for part in rows.select(["counts"]).to_batches(max_chunksize=500) if part.num_rows]
    labels = rows.column("label").to_numpy()
    del rows
    width = (1 << BUCKET_BITS) + 1
    found, products = np.zeros(width), np.zeros((width, width), np.float32)
    for counts in blocks:
        found += (counts > 0).sum(axis=0)
    weights = np.log((1 + len(labels)) / (1 + found)).astype(np.float32)
    for counts in blocks:
        sample = _unit(counts * weights)
        products += sample.T @ sample
    axes = np.linalg.eigh(products)[1][:, ::-1][:, :AXES].copy()
    model = QualityModel(weights, axes, np.zeros((0, AXES), np.float32), labels)
    if blocks:
        model.vectors = np.concatenate([model.project(counts) for counts in blocks])
    return model


def _score(texts: pa.Array, model, threshold: float) -> dict:
    counts = np.stack([term_counts(x) for x in tx.byte_texts(texts)])
    score = np.clip(QualityModel(**model.value).score(counts), 0, 1)
    return {"score": score, "predicted": (score >= threshold).astype(np.int32)}


def score_quality(docs: DataFrame, model: QualityModel, *, text: str = "text",
                  threshold: float = 0.7, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 if at least ``threshold``).

    Whole texts count. Null and very short texts, which have no trigram, score
    the mean label; without any labelled text all score 1. New columns replace
    columns of the same name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))
    return tx.add_columns(docs, [text], partial(_score, model=sent, threshold=threshold),
                          "score double, predicted int", drop=[] if keep_text else [text])
