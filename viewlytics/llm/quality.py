"""Document quality by nearest-neighbour voting in a latent semantic space.

A text's terms are its byte trigrams, hashed, and counts of how its words
repeat and are written. A truncated singular value decomposition of labelled
texts gives a small space; the labelled vectors go to every worker, and each
document is scored by its most similar labelled texts, weighted by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.llm import labels as _labels
from viewlytics.llm import words
from viewlytics.llm.tables import batch_of, columns

TRIGRAMS = 4096
HABITS = 6
#: Weight of the counts of word habits beside the trigrams.
HABIT_WEIGHT = 3.0
DIMENSIONS = 48
NEIGHBOURS = 15
#: Labelled texts drawn for each class; the model does not grow beyond them.
SAMPLE_PER_CLASS = 1500
KEEP_SCORE = 0.3


def term_counts(texts: list[bytes]) -> np.ndarray:
    """One row per text: counts of hashed byte trigrams, then shares of word habits.

    The habits: a word equal to the one before it, equal to an earlier word, in
    capitals, without letters, ending in a symbol, and longer than 12 bytes.
    """
    rows = np.zeros((len(texts), TRIGRAMS + HABITS), dtype=np.float32)
    for begin, stop in words.slices(texts):
        part = texts[begin:stop]
        raw = np.frombuffer(b"\n".join(part) + b"\n\n\n", dtype=np.uint8)
        sizes = np.array([len(t) + 1 for t in part])
        owner = np.repeat(np.arange(len(part), dtype=np.int64), sizes)
        n = len(owner)
        code = raw[:n].astype(np.uint32) * 40503 + raw[1:n + 1] * np.uint32(30011) + raw[2:n + 2] * np.uint32(10007)
        code = (code ^ (code >> 12)) % TRIGRAMS
        rows[begin:stop, :TRIGRAMS] = np.bincount(
            owner * TRIGRAMS + code, minlength=len(part) * TRIGRAMS).reshape(len(part), TRIGRAMS)
        found = words.split_words(part)
        total = np.bincount(found.text, minlength=len(part))
        small = raw | 32
        capitals = _inside((raw >= 65) & (raw <= 90), found)
        letters = _inside((small >= 97) & (small <= 122) | (raw > 127), found)
        last = raw[found.end - 1] if len(found.end) else raw[:0]
        again = np.ones(len(found.hashes), dtype=bool)
        keys = found.hashes + found.text.astype(np.uint64) * np.uint64(words.MULTIPLIER)
        again[np.unique(keys, return_index=True)[1]] = False
        before = np.zeros(len(found.hashes), dtype=bool)
        before[1:] = (found.hashes[1:] == found.hashes[:-1]) & (found.text[1:] == found.text[:-1])
        habits = (before, again, (capitals > 1) & (2 * capitals > letters), letters == 0,
                  (last < 128) & np.isin(last, np.frombuffer(b"!#$%&*|", dtype=np.uint8)), found.end - found.start > 12)
        for k, habit in enumerate(habits):
            rows[begin:stop, TRIGRAMS + k] = np.bincount(found.text[habit], minlength=len(part)) / (total + 5)
    return rows


def _inside(marks: np.ndarray, found: words.Words) -> np.ndarray:
    """How many bytes of each word are marked."""
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[found.end] - total[found.start]


class QualityModel(NamedTuple):
    """Term weights, projection, and the labelled vectors with their labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of the latent space; a text without terms is the zero vector."""
        return _unit(_weighted(counts, self.weights) @ self.projection)

    def score(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, by similarity; 0.5 where none is similar."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        similar = np.maximum(self.project(counts) @ self.vectors.T, 0)
        k = min(neighbours, len(self.labels))
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        votes = np.take_along_axis(similar, near, axis=1).astype(np.float64) ** 8
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-300), 0.5)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    grams = _unit(np.sqrt(counts[:, :TRIGRAMS]) * weights)
    return np.hstack([grams, HABIT_WEIGHT * counts[:, TRIGRAMS:]])


def learn(labels: np.ndarray, counts: np.ndarray, seed: int = 7) -> QualityModel:
    """The space that labelled texts span, and their vectors in it. Without texts all scores are 0.5."""
    weights = np.log((1 + len(counts)) / (1 + (counts[:, :TRIGRAMS] > 0).sum(axis=0))).astype(np.float32) + 0.1
    terms = _weighted(counts, weights)
    size = min(DIMENSIONS, *terms.shape)
    basis = np.random.default_rng(seed).standard_normal((terms.shape[1], size + 16 if size else 0)).astype(np.float32)
    for _ in range(4 if size else 0):
        basis = np.linalg.qr(terms.T @ (terms @ basis))[0]
    if size:
        _, _, right = np.linalg.svd(terms @ basis, full_matrices=False)
        basis = (basis @ right.T)[:, :size]
    basis = basis.astype(np.float32)
    return QualityModel(weights, basis, _unit(terms @ basis), labels.astype(np.float64))


def fit(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, seed: int = 7) -> QualityModel:
    """Learn the space and keep the labelled vectors, from at most ``per_class`` texts of each class.

    One task learns from the drawn texts, whose number is bounded; the driver gets
    the finished model. Without any labelled text the model scores every
    document 0.5.
    """
    drawn = _labels.draw(documents, labels, "quality", {0: per_class, 1: per_class})
    counted, learnt = columns("label long, counts binary"), columns("part string, values binary")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = term_counts(words.encode(batch.column("text").to_pylist()))
            yield batch_of([(y, r.tobytes()) for y, r in zip(batch.column("label").to_pylist(), rows)], counted)

    def model_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((y, c) for b in batches for y, c in zip(*(b.column(k).to_pylist() for k in ("label", "counts"))))
        counts = np.frombuffer(b"".join(c for _, c in rows), dtype=np.float32).reshape(-1, TRIGRAMS + HABITS)
        model = learn(np.array([y for y, _ in rows]), counts, seed)
        yield batch_of([(name, part.tobytes()) for name, part in model._asdict().items()], learnt)

    rows = drawn.mapInArrow(count, counted).repartition(1).mapInArrow(model_of, learnt).collect()
    if not rows:
        return learn(np.zeros(0), np.zeros((0, TRIGRAMS + HABITS), dtype=np.float32))
    parts = {r["part"]: np.frombuffer(r["values"], dtype=np.float64 if r["part"] == "labels" else np.float32) for r in rows}
    projection = parts["projection"].reshape(TRIGRAMS + HABITS, -1)
    vectors = parts["vectors"].reshape(-1, projection.shape[1]) if len(parts["labels"]) else projection[:0]
    return QualityModel(parts["weights"], projection, vectors, parts["labels"])


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", name: str = "quality_score") -> DataFrame:
    """Add column ``name``, 0 to 1: how likely the text is of good quality.

    A null text is scored as an empty one. Rows and other columns stay as they are.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            encoded = words.encode(batch)
            parts = [shared.value.score(term_counts(encoded[i:i + 500])) for i in range(0, len(encoded), 500)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return df.withColumn(name, score(F.coalesce(F.col(text), F.lit(""))))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model fitted to the labelled training rows."""
    scored = score_quality(documents.select("doc_id", "text"), fit(documents, labels), name="score")
    return scored.select("doc_id", _labels.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
