"""Message header lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def header_value(headers: Column, name: str) -> Column:
    """Value of the last header called ``name`` (exact, case-sensitive).

    The last match wins even when its value is null; no match gives null.
    """
    matches = F.filter(headers, lambda h: h["key"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))["value"]
