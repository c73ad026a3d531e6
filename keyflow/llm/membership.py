"""Picking a few texts out of a large table without moving the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the filter that keeps unwanted texts where they are; one bit each.
FILTER_BITS = 1 << 25


def among(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The texts whose ``key`` is in ``keys``, with its columns. A filter of fixed size (4 MB) stops most others before they move."""
    slot = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS)) + 1
    bits = keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    likely = texts.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "bucket").where(F.getbit(byte, (at % 8).cast("int")) == 1)
    return likely.drop("bucket", "bits").join(keys, "key")
