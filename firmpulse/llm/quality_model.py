"""Quality scores from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse random vector and describes a
word by the sum of its neighbours' random vectors over the whole corpus. Words
are kept in two hashed tables of fixed size, one by spelling and one by shape
(letters, capitals, digits and symbols, repeats collapsed), so words never
seen still have a vector. A document is the mean of its words' vectors; a
two-layer network in numpy, fitted on a bounded sample of labelled documents,
turns that into a probability, calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmpulse.llm.labels import fit_in_task, labelled_sample
from firmpulse.llm.scoring import score_texts, sum_tables
from firmpulse.llm.text import Texts, mix, span_hashes, texts_of, words_of

SAMPLE_ROWS = 6000
SAMPLE_CHARS = 8000
TERMS = 4096  # rows of each table
DIMENSIONS = 24
REACH = 2  # neighbours on each side
_SLICES = 128  # parts in which tasks' tables are summed
_RUN_BYTES = 1 << 20

_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[ord("a") : ord("z") + 1] = ord("a")
_CLASS[0x80:] = ord("a")
_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_CLASS[ord("0") : ord("9") + 1] = ord("0")


def terms_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of every word in the table by spelling and in the one by shape, and each document's first word."""
    words = words_of(texts)
    kind = _CLASS[texts.data]
    keep = np.ones(len(kind), dtype=bool)
    keep[1:] = kind[1:] != kind[:-1]
    keep[words.start] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    shape = span_hashes(kind[keep], place[words.start], place[words.end])
    return (words.hash % np.uint64(TERMS)).astype(np.int64), TERMS + (shape % np.uint64(TERMS)).astype(np.int64), words.first


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Place and sign of the two non-zero parts of each row's random vector."""
    value = mix(np.arange(4 * TERMS)).reshape(2, -1)
    return (value % np.uint64(DIMENSIONS)).astype(np.int64), np.where(value >> np.uint64(63), 1.0, -1.0)


def context_sums(texts: Texts) -> np.ndarray:
    """Sum of the neighbours' random vectors for each row of both tables, over these texts."""
    spelling, shape, first = terms_of(texts)
    place, sign = _index_vectors()
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    out = np.zeros(2 * TERMS * DIMENSIONS)
    for gap in range(1, REACH + 1):
        pair = np.flatnonzero(doc[gap:] == doc[: len(doc) - gap]) if len(doc) > gap else np.zeros(0, np.int64)
        for word, neighbour in ((pair, pair + gap), (pair + gap, pair)):
            for own in (spelling, shape):
                for part in range(2):
                    at = own[word] * DIMENSIONS + place[part][shape[neighbour]]
                    out += np.bincount(at, sign[part][shape[neighbour]], minlength=len(out))
    return out


def fit_word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Word vectors of unit length from every text of ``docs``; the table has the same size for any corpus.

    Each task sums its own table; the tables are added up in ``_SLICES``
    parallel parts, and only the total comes to the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * TERMS * DIMENSIONS)
        for batch in batches:
            for texts in texts_of(batch.column(0), _RUN_BYTES):
                total += context_sums(texts)
        parts = total.reshape(_SLICES, -1).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array([p.tobytes() for p in parts])], names=["part", "sums"])

    table = sum_tables(docs.select(text_column).mapInArrow(run, "part int, sums binary"), 2 * TERMS * DIMENSIONS, _SLICES)
    vectors = table.reshape(2 * TERMS, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """One row per document: mean word vector by spelling, by shape, and whether it has words at all."""
    spelling, shape, first = terms_of(texts)
    n = np.diff(first)
    out = np.zeros((len(texts), 2 * DIMENSIONS + 1), dtype=np.float32)
    doc = np.repeat(np.arange(len(texts)), n)
    for side, own in enumerate((spelling, shape - TERMS)):
        # Count the rows met by each document, then one product with the table.
        pairs, count = np.unique(doc * TERMS + own, return_counts=True)
        rows = vectors[side * TERMS + pairs % TERMS] * count[:, None]
        has = np.flatnonzero(n)
        if len(has):
            sums = np.add.reduceat(rows, np.searchsorted(pairs, has * TERMS), axis=0)
            out[has, side * DIMENSIONS : (side + 1) * DIMENSIONS] = sums / n[has, None]
    out[:, -1] = n > 0
    return out


@dataclass
class QualityModel:
    """Scaling, both layers and the temperature."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        x = np.clip((pooled - self.mean) / self.scale, -8, 8)
        hidden = np.maximum(np.c_[x, np.ones(len(x))] @ self.first, 0)
        return np.c_[hidden, np.ones(len(x))] @ self.second

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def train(pooled: np.ndarray, labels: np.ndarray, hidden: int = 24, epochs: int = 60, seed: int = 5) -> QualityModel:
    """Fit the network on four fifths of the rows and its temperature on the rest."""
    rng = np.random.default_rng(seed)
    width = pooled.shape[1]
    model = QualityModel(
        pooled.mean(0) if len(pooled) else np.zeros(width),
        pooled.std(0) + 0.02 if len(pooled) else np.ones(width),
        rng.normal(0, width**-0.5, (width + 1, hidden)),
        np.zeros(hidden + 1),
    )
    if len(labels) == 0 or labels.min() == labels.max():
        model.second[-1] = 0.0 if len(labels) == 0 else 4.0 if labels[0] else -4.0
        return model
    fold = rng.permutation(len(labels))
    held, rows = fold[: len(fold) // 5], fold[len(fold) // 5 :]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.first, model.second)]
    step = 0
    for _ in range(epochs):
        rng.shuffle(rows)
        for at in range(0, len(rows), 64):
            batch, step = rows[at : at + 64], step + 1
            x = np.c_[np.clip((pooled[batch] - model.mean) / model.scale, -8, 8), np.ones(len(batch))]
            h = np.maximum(x @ model.first, 0)
            one = np.c_[h, np.ones(len(batch))]
            error = (1 / (1 + np.exp(-np.clip(one @ model.second, -30, 30))) - labels[batch]) / len(batch)
            gradients = (
                x.T @ (error[:, None] * model.second[:-1] * (h > 0)) + 1e-4 * model.first,
                one.T @ error + 1e-4 * model.second,
            )
            for p, g, (mean, square) in zip((model.first, model.second), gradients, moments):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g**2 - square)
                p -= 0.003 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    if len(held):
        z, grid = model.logits(pooled[held]), np.geomspace(0.5, 5, 40)
        loss = [np.logaddexp(0, np.where(labels[held] == 1, -z, z) / t).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
    return model


def fit_quality(
    docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, max_chars: int = SAMPLE_CHARS
) -> tuple[np.ndarray, QualityModel]:
    """Word vectors from all texts, and the network from at most ``rows`` labelled ones (column ``quality``).

    Labels of the held-out part are never read.
    """
    vectors = fit_word_vectors(docs)

    def fit(table: pa.Table) -> QualityModel:
        pooled = [pool(t, vectors) for t in texts_of(table["text"], _RUN_BYTES)]
        return train(np.concatenate([np.zeros((0, 2 * DIMENSIONS + 1), np.float32), *pooled]), table["label"].to_numpy())

    return vectors, fit_in_task(labelled_sample(docs, labels, "quality", rows, max_chars), fit)


def score_quality(
    docs: DataFrame, fitted: tuple[np.ndarray, QualityModel], keep: Sequence[str] = ("doc_id",), text_column: str = "text"
) -> DataFrame:
    """Return ``document`` (struct of ``keep``) and ``score`` (0 to 1, higher: likelier of good quality) for every row.

    Whole texts are read. All null and empty texts share one score.
    """
    vectors, model = fitted
    return score_texts(docs, lambda texts: model.score(pool(texts, vectors)), keep, text_column, _RUN_BYTES)
