"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a
misspelling the model never saw shares most of its vector with the word it
distorts. A document is the mean of its words, scored by a linear softmax.
N-gram vectors and softmax are trained jointly in numpy on a bounded sample of
labelled documents. Every step shortens all vectors by the same amount, so
only the few hundred n-grams that tell toxic texts from others keep one; with
a vector for each of the many others, the model would learn its sample by heart.

As everything up to the softmax is linear, scoring needs one number per n-gram
bucket; only that array travels to the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmpulse.llm.labels import fit_in_task, labelled_sample
from firmpulse.llm.scoring import score_texts
from firmpulse.llm.text import Texts, Words, gather, mix, per_document, texts_of, words_of

SAMPLE_ROWS = 4000
SAMPLE_CHARS = 6000
BUCKETS = 1 << 17
GRAMS = (4, 5, 6, 7, 8, 9)  # bytes
LEAST_WORDS = 16  # shorter texts are averaged as if they had so many words
LEAST_TEXTS = 5
TOXIC_SHARE = 0.4
SPARSITY = 0.1  # share of the strongest n-gram's first gradient that others must exceed to get a vector
_RUN_BYTES = 1 << 21
_WORDS_AT_ONCE = 1 << 13
_DOCS_AT_ONCE = 40


def distinct_words(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct word's first occurrence (as byte span) and every word's place among them."""
    _, first, back = np.unique(words.hash, return_index=True, return_inverse=True)
    return words.start[first], words.end[first], back


def subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character n-grams of words in ``<`` and ``>``: each one's word and bucket."""
    lengths = ends - starts + 2
    edge = np.cumsum(lengths)
    marked = np.empty(int(edge[-1]) if len(edge) else 0, dtype=np.uint64)
    inside = np.ones(len(marked), dtype=bool)
    inside[edge - 1], inside[edge - lengths] = False, False
    marked[edge - 1], marked[edge - lengths] = ord(">"), ord("<")
    marked[inside] = gather(data, starts, ends - starts)
    word = np.repeat(np.arange(len(starts)), lengths)
    owners, buckets = [], []
    value = np.zeros(len(marked), dtype=np.uint64)
    for n in range(1, max(GRAMS) + 1):
        size = len(marked) - n + 1
        if size <= 0:
            break
        value = value[:size] * np.uint64(257) + marked[n - 1 :]
        if n in GRAMS:
            at = np.flatnonzero(word[:size] == word[n - 1 :])
            owners.append(word[at])
            buckets.append((mix(value[at] + np.uint64(n << 56)) % np.uint64(BUCKETS)).astype(np.int64))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(owners), np.concatenate(buckets)


@dataclass
class ToxicityModel:
    """One number per n-gram bucket (its vector's part in the softmax) and the bias."""

    weight: np.ndarray
    bias: float

    def score(self, texts: Texts) -> np.ndarray:
        """Probability that each document is toxic; a text without words gets the bias alone."""
        texts = texts.lower()
        words = words_of(texts)
        starts, ends, back = distinct_words(texts, words)
        owner, bucket = subwords(texts.data, starts, ends)
        n = np.maximum(np.bincount(owner, minlength=len(starts)), 1)
        value = np.bincount(owner, self.weight[bucket], minlength=len(starts)) / n
        logit = self.bias + per_document(value[back], words.first) / np.maximum(np.diff(words.first), LEAST_WORDS)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def gram_scales(texts: Texts) -> np.ndarray:
    """Root mean square, over documents, of each n-gram's share in a document's mean; 0 where too few have it."""
    squares, met = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for at in range(0, len(texts), _DOCS_AT_ONCE):
        edge = texts.offsets[at : at + _DOCS_AT_ONCE + 1]
        part = Texts(at, texts.data[edge[0] : edge[-1]], edge - edge[0])
        words = words_of(part)
        starts, ends, back = distinct_words(part, words)
        owner, bucket = subwords(part.data, starts, ends)
        order = np.argsort(owner, kind="stable")
        n = np.bincount(owner, minlength=len(starts))
        first = np.cumsum(n) - n
        grams = gather(bucket[order], first[back], n[back])
        share = np.repeat(1 / np.maximum(n[back], 1) / np.maximum(np.diff(words.first), LEAST_WORDS)[words.doc], n[back])
        pairs, place = np.unique(np.repeat(words.doc, n[back]) * BUCKETS + grams, return_inverse=True)
        squares += np.bincount(pairs % BUCKETS, np.bincount(place, share, minlength=len(pairs)) ** 2, minlength=BUCKETS)
        met += np.bincount(pairs % BUCKETS, minlength=BUCKETS)
    return np.where(met >= LEAST_TEXTS, np.sqrt(squares / max(len(texts), 1)), 0)


def train(texts: pa.Array | pa.ChunkedArray, labels: np.ndarray, dimensions: int = 4, steps: int = 100, seed: int = 7) -> ToxicityModel:
    """Fit n-gram vectors and softmax together by accelerated gradient steps; rare n-grams get no vector."""
    if len(labels) == 0 or labels.min() == labels.max():
        return ToxicityModel(np.zeros(BUCKETS), 4.0 if len(labels) and labels[0] else -4.0)
    (sample,) = texts_of(texts, 1 << 40)
    sample = sample.lower()
    scale = gram_scales(sample)
    slots = np.flatnonzero(scale)
    slot_of = np.full(BUCKETS, -1, dtype=np.int32)
    slot_of[slots] = np.arange(len(slots))
    words = words_of(sample)
    starts, ends, back = distinct_words(sample, words)
    n_words = len(starts)
    grams, kept = np.ones(n_words), []
    for at in range(0, n_words, _WORDS_AT_ONCE):
        batch = slice(at, min(at + _WORDS_AT_ONCE, n_words))
        owner, bucket = subwords(sample.data, starts[batch], ends[batch])
        grams[batch] = np.maximum(np.bincount(owner, minlength=batch.stop - batch.start), 1)
        used = slot_of[bucket] >= 0
        kept.append((batch, owner[used].astype(np.int32), slot_of[bucket[used]]))
    size = np.maximum(np.diff(words.first), LEAST_WORDS)
    weight = np.where(labels == 1, TOXIC_SHARE / labels.mean(), (1 - TOXIC_SHARE) / (1 - labels.mean())) / len(labels)

    def averaged(part: np.ndarray) -> np.ndarray:
        """Each document's mean over its words' means over their n-grams."""
        value, part = np.zeros(n_words), part / scale[slots]
        for batch, owner, slot in kept:
            value[batch] = np.bincount(owner, part[slot], minlength=batch.stop - batch.start)
        return per_document((value / grams)[back], words.first) / size

    def gathered(by_document: np.ndarray) -> np.ndarray:
        """The same way back: each n-gram's sum over the documents it stands in."""
        by_word = np.bincount(back, (by_document / size)[words.doc], minlength=n_words) / grams
        out = np.zeros(len(slots))
        for batch, owner, slot in kept:
            out += np.bincount(slot, by_word[batch][owner], minlength=len(slots))
        return out / scale[slots]

    rng = np.random.default_rng(seed)
    bend = rng.normal(size=len(slots))  # the steepest the loss can bend bounds the step
    for _ in range(12):
        bend /= max(np.linalg.norm(bend), 1e-30)
        bend = gathered(weight * averaged(bend))
    step = 3 / max(np.linalg.norm(bend), 1e-9)
    shrink = SPARSITY * np.abs(gathered((0.5 - labels) * weight)).max(initial=0.0)
    vectors = ahead = np.zeros((len(slots), dimensions))
    softmax, bias, pace = rng.normal(size=(dimensions, 2)), 0.0, 1.0
    for _ in range(steps):
        difference = softmax[:, 1] - softmax[:, 0]
        difference /= np.linalg.norm(difference)  # lengths belong to the vectors
        error = (1 / (1 + np.exp(-np.clip(averaged(ahead @ difference) + bias, -30, 30))) - labels) * weight
        by_gram = gathered(error)
        moved = ahead - step * by_gram[:, None] * difference
        moved *= np.maximum(0, 1 - step * shrink / np.maximum(np.linalg.norm(moved, axis=1, keepdims=True), 1e-30))
        turn = by_gram @ ahead
        softmax = softmax - 0.1 * np.stack([-turn, turn], 1)
        bias -= 4 * error.sum()
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, vectors, pace = moved + (pace - 1) / following * (moved - vectors), moved, following
    out = np.zeros(BUCKETS, dtype=np.float32)
    out[slots] = vectors @ difference / scale[slots]
    return ToxicityModel(out, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, max_chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Train on at most ``rows`` labelled documents (column ``toxic``) outside the held-out part."""
    sample = labelled_sample(docs, labels, "toxic", rows, max_chars)
    return fit_in_task(sample, lambda table: train(table["text"], table["label"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",), text_column: str = "text") -> DataFrame:
    """Return ``document`` (struct of ``keep``) and ``score`` (0 to 1, higher: likelier toxic) for every row.

    Whole texts are read. Null and empty texts get the model's bias, which is low.
    """
    return score_texts(docs, model.score, keep, text_column, _RUN_BYTES)
