"""Whether a shift is active at an instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_active(start: Column, end: Column, at: Column) -> Column:
    """True when ``at`` lies strictly inside the shift.

    At least one bound must be known; a null start means "started already",
    a null end means "still open".  Equal bounds are not active, and the result
    is never null.
    """
    known = start.isNotNull() | end.isNotNull()
    started = start.isNull() | (start < at)
    open_ = end.isNull() | (end > at)
    return F.coalesce(known & started & open_, F.lit(False))


def active_flag(active: Column, value: Column | None = None) -> Column:
    """Gate a value by activity: ``value`` (or 1) when active, else 0."""
    v = F.lit(1) if value is None else value
    return F.when(active, v).otherwise(F.lit(0)).cast("long")
