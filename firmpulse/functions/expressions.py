"""Scalar column expressions: month keys, month differences, exact rounded
ratios and the tier scales.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly frequency scale: lower bounds (in active days) of the rare, mild,
# frequent and very_frequent levels; zero active days is inactive.
DAYS_BOUNDS = (1, 5, 9, 13)
DAYS_LEVELS = ("inactive", "rare", "mild", "frequent", "very_frequent")

# Monthly volume scale: lower bounds (in queries) of the low, moderate, high
# and very_high levels; zero queries is none.
VOLUME_BOUNDS = (1, 10, 25, 40)
VOLUME_LEVELS = ("none", "low", "moderate", "high", "very_high")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ids_as_text(c: Column | str) -> Column:
    """A 64-bit id as decimal text; NULL stays NULL."""
    return _col(c).cast("string")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or zone-less timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def months_between_boundaries(start: Column | str, end: Column | str) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``.

    31 January to 1 February is 1; the value is negative when ``end`` comes
    first and NULL when either side is NULL.
    """
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("long")


def ratio_half_up(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """``numerator / denominator`` as a true fraction rounded half away from zero.

    The rounding is done in integer arithmetic on the two integral inputs,
    so 323 / 80 gives exactly 4.038 at three places, with no binary
    floating-point error at the halfway points. NULL when the denominator is
    0 or either input is NULL.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    scale = 10**places
    sign = F.signum(n) * F.signum(d)
    an, ad = F.abs(n), F.abs(d)
    units = F.call_function("div", an * (2 * scale) + ad, ad * 2)
    return F.when(d != 0, (sign * units / F.lit(float(scale))).cast("double"))


def tier(value: Column | str, bounds: Sequence[int], labels: Sequence[str]) -> Column:
    """Label ``value`` on a scale with inclusive lower ``bounds``.

    ``labels[0]`` applies below ``bounds[0]`` and ``labels[i + 1]`` from
    ``bounds[i]`` up to the next bound.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("a scale needs one more label than bounds")
    if list(bounds) != sorted(bounds):
        raise ValueError("tier bounds must be ascending")
    v = _col(value)
    expr = F.when(v < bounds[0], F.lit(labels[0]))
    for bound, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(v < bound, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def day_bit(day: Column | str) -> Column:
    """A one-bit mask for the day of the month of a date (bit 0 is the 1st).

    ``bit_or`` of these masks over a user-month, then ``bit_count``, gives the
    number of distinct active days with an ordinary, mergeable aggregate
    instead of a distinct count.
    """
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(_col(day)) - 1)
