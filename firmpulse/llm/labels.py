"""Labelled documents, and fitting small models on them in a task.

A sample is bounded by the caller's parameters. It goes to one task, which
trains and returns the model, so the driver holds neither texts nor the memory
that training takes, and a lost executor costs a retry.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PASSAGES = 8  # parts taken of a text that is too long
_SLOTS = 1 << 30


def held_out(id_column: str = "doc_id", parts: int = 5) -> Column:
    """True for the one in ``parts`` of ids that no model learns from, told by the id's checksum."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == 0, F.lit(False))


def sampled_labels(labels: DataFrame, label: str, rows: int, id_column: str = "doc_id") -> DataFrame:
    """``key`` and 0/1 ``label`` of at most ``rows`` labelled ids outside the held-out part.

    The sample is even over the labels, as far as there are enough, and the
    same on every run: the ids that come first by a hash. A threshold on the
    hash thins the labels before they are sorted, so no task receives more
    than a small multiple of ``rows``.
    """
    known = labels.select(F.col(id_column).alias("key"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("key").isNotNull() & ~held_out("key")
    )
    slot = F.pmod(F.xxhash64("key"), F.lit(_SLOTS))
    parts = []
    for value, n in sorted(known.groupBy("label").count().collect()):
        enough = min(1.0, (1.5 * rows / 2 + 50) / n)
        part = known.where((F.col("label") == value) & (slot < int(enough * _SLOTS))).distinct()
        parts.append(part.orderBy(slot, "key").limit(rows // 2))
    return parts[0].unionAll(parts[1]) if len(parts) == 2 else parts[0] if parts else known.limit(0)


def spread_passages(text: Column, max_chars: int) -> Column:
    """``text``, or evenly spread passages of it with ``max_chars`` characters in all if it is longer."""
    width = max_chars // _PASSAGES
    gap = (F.length(text) - width) / (_PASSAGES - 1)
    parts = [F.substring(text, (F.lit(k) * gap).cast("int") + 1, F.lit(width)) for k in range(_PASSAGES)]
    return F.when(F.length(text) <= max_chars, text).otherwise(F.concat_ws("\n", *parts))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``key, label, text`` of at most ``rows`` labelled documents outside the held-out part.

    The ids are chosen from ``labels`` alone and, as their number is bounded,
    sent to every task, so no other text moves. Of a text longer than
    ``max_chars`` evenly spread passages are taken: the sample has ``rows *
    max_chars`` characters at most. Of several texts under one id one is taken.
    """
    chosen = F.broadcast(sampled_labels(labels, label, rows, id_column))
    texts = docs.select(F.col(id_column).alias("doc_key"), F.col(text_column).alias("text")).where(F.length("text") > 0)
    found = texts.join(chosen, F.col("doc_key") == F.col("key")).select("key", "label", spread_passages(F.col("text"), max_chars).alias("text"))
    return found.groupBy("key", "label").agg(F.min("text").alias("text"))


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], object]) -> object:
    """``fit`` applied to all rows of a bounded ``sample``, in the order of its columns, by a single task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(pa.Table.from_batches(found)))], pa.binary())], names=["model"])

    row = sample.repartition(1).sortWithinPartitions(*sample.columns).mapInArrow(run, "model binary").first()
    return pickle.loads(row["model"]) if row else fit(sample.limit(0).toArrow())
