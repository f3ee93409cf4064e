"""Column expressions shared by the operators."""

from firmpulse.functions.expressions import (
    DAYS_LEVELS,
    DAYS_BOUNDS,
    VOLUME_LEVELS,
    VOLUME_BOUNDS,
    day_bit,
    ids_as_text,
    month_start,
    months_between_boundaries,
    ratio_half_up,
    tier,
)

__all__ = [
    "DAYS_LEVELS",
    "DAYS_BOUNDS",
    "VOLUME_LEVELS",
    "VOLUME_BOUNDS",
    "day_bit",
    "ids_as_text",
    "month_start",
    "months_between_boundaries",
    "ratio_half_up",
    "tier",
]
