"""Dropping rows by id without moving the rows that stay."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 26  # 8 MB; beyond some ten million ids more rows take the exact way, with the same result
_PART_BITS = 1 << 19


def id_bits(ids: DataFrame, n_bits: int) -> np.ndarray:
    """A bit per slot of a hash, set where one of ``ids`` falls; put together in parts by different tasks."""
    slots = ids.select(F.pmod(F.xxhash64(ids.columns[0]), F.lit(n_bits)).alias("slot")).select(F.expr(f"slot div {_PART_BITS}").alias("part"), (F.col("slot") % _PART_BITS).alias("slot"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            part, slot = (c.to_numpy() for c in batch.columns)
            for k in np.unique(part):
                parts.setdefault(int(k), np.zeros(_PART_BITS, bool))[slot[part == k]] = True
        for k, bits in parts.items():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int64()), pa.array([np.packbits(bits).tobytes()])], names=["part", "bits"])

    out = np.zeros((max(1, n_bits // _PART_BITS), _PART_BITS // 8), np.uint8)
    for row in slots.repartition("part").mapInArrow(run, "part long, bits binary").collect():
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def drop_rows(rows: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``rows`` without those whose ``id_column`` is in the one column of ``ids``.

    A plain anti join of a large table sends every row, texts and all, across
    the network. Here each task first looks its ids up in a small bit table;
    only rows that hit it, the ones to drop and a few others, are joined. Rows
    without an id stay.
    """
    n = ids.count()
    if not n:
        return rows
    n_bits = int(min(MOST_BITS, max(_PART_BITS, 1 << int(32 * n - 1).bit_length())))
    bits = id_bits(ids, n_bits)

    @F.pandas_udf("boolean")
    def may_go(slot: pd.Series) -> pd.Series:
        at = slot.to_numpy()
        return pd.Series((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1)

    hit = may_go(F.pmod(F.xxhash64(id_column), F.lit(n_bits)))
    gone = ids.select(F.col(f"`{ids.columns[0]}`").alias("gone_id"))
    checked = rows.where(hit).join(gone, F.col(f"`{id_column}`") == F.col("gone_id"), "left_anti")
    return rows.where(~hit).unionAll(checked)
