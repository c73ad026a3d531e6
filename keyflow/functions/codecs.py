"""Byte codecs for record keys and values: UTF-8 text and 64-bit big-endian integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(b: Column) -> Column:
    """Decode UTF-8 bytes to text; malformed sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(b.cast("string"))


def utf8_bytes(s: Column) -> Column:
    """Encode text as UTF-8 bytes; null stays null."""
    return F.encode(s, "UTF-8")


def is_long_bytes(b: Column) -> Column:
    """Whether a value is exactly eight bytes long."""
    return F.length(b) == 8


def long_from_bytes(b: Column) -> Column:
    """Read eight bytes as a signed big-endian two's-complement integer.

    Values of another length give null; callers set those aside first.
    """
    return F.when(is_long_bytes(b), F.conv(F.hex(b), 16, -10).cast("long"))


def long_to_bytes(v: Column) -> Column:
    """Write a 64-bit integer as eight big-endian bytes (two's complement)."""
    return F.unhex(F.lpad(F.hex(v.cast("long")), 16, "0"))


def lenient_long(b: Column) -> Column:
    """A value of eight bytes reads as its integer, null stays null, anything else is 0."""
    return (F.when(b.isNull(), F.lit(None).cast("long"))
             .when(is_long_bytes(b), long_from_bytes(b))
             .otherwise(F.lit(0).cast("long")))
