"""Formatting of records as text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_record(label: str, key: Column, value: Column) -> Column:
    """``[label]: key, value`` with null shown as ``null``."""
    return F.concat(F.lit(f"[{label}]: "), F.coalesce(key, F.lit("null")), F.lit(", "),
                    F.coalesce(value, F.lit("null")))
