"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, duck_rel, columns_only: bool = False) -> None:
    """Assert equal column names and equal multisets of rows."""
    duck_cols = [d[0] for d in duck_rel.description]
    assert spark_df.columns == duck_cols, f"columns differ:\n spark {spark_df.columns}\n sql   {duck_cols}"
    if columns_only:
        return
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(duck_rel.fetchall())
    if got != want:
        g, w = Counter(got), Counter(want)
        extra = list((g - w).elements())[:5]
        missing = list((w - g).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\n only in spark: {extra}\n only in sql: {missing}"
        )
