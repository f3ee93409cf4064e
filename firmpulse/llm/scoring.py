"""Scoring whole texts with a model held by every task, and adding up what tasks learned."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmpulse.llm.text import Texts, texts_of


def score_texts(
    docs: DataFrame, scorer: Callable[[Texts], np.ndarray], keep: Sequence[str] = ("doc_id",), text_column: str = "text", run_bytes: int = 1 << 20
) -> DataFrame:
    """Return ``document`` (a struct of the columns ``keep``) and ``score`` for every row, in one pass without a shuffle.

    As kept columns travel inside the struct, their names clash with nothing.
    """
    docs = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), F.col(text_column).alias("text"))
    schema = T.StructType([docs.schema[0], T.StructField("score", T.DoubleType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [scorer(t) for t in texts_of(batch.column(1), run_bytes)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], names=schema.names)

    return docs.mapInArrow(run, schema)


def sum_tables(tables: DataFrame, size: int, parts: int) -> np.ndarray:
    """Element-wise sum of the tasks' tables of ``size`` 32-bit floats, each given as ``part`` and ``sums`` in ``parts`` equal parts.

    The parts are added up in parallel; only the total, which has the same size
    for any input, comes to the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(sums, dtype=np.float32).astype(float)
        columns = [pa.array(list(totals), pa.int32()), pa.array([t.astype(np.float32).tobytes() for t in totals.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "sums"])

    out = np.zeros((parts, size // parts), dtype=np.float32)
    for row in tables.repartition(parts, "part").mapInArrow(add, "part int, sums binary").collect():
        out[row["part"]] = np.frombuffer(row["sums"], dtype=np.float32)
    return out.ravel()
