"""Reconciling two keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import computed_once

#: Buckets that keys are dealt into; one digest a bucket is compared, so their table stays this small.
BUCKETS = 65_536


def differences(left: DataFrame, right: DataFrame, key: str = "key", value: str = "value", buckets: int = BUCKETS) -> DataFrame:
    """Keys that only one table holds or whose values differ: ``key`` with the value of ``left`` and of ``right``.

    Both tables hold a key once, without null values. Digests of buckets of keys are compared first. Only the keys of buckets that differ
    are then joined, so tables that mostly agree are hardly moved.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket")
    sides = [computed_once(df.select(F.col(key).alias("key"), F.col(value).alias("value"), bucket)) for df in (left, right)]
    digest = F.struct(F.count("*"), F.sum(F.xxhash64("key", "value").cast("decimal(38,0)")))
    digests = [df.groupBy("bucket").agg(digest.alias(f"digest_{n}")) for n, df in enumerate(sides)]
    unequal = digests[0].join(digests[1], "bucket", "full").where("not (digest_0 <=> digest_1)").select("bucket")
    a, b = (df.join(F.broadcast(unequal), "bucket", "left_semi").select("key", F.col("value").alias(f"value_{n}")) for n, df in enumerate(sides))
    return a.join(b, "key", "full").where("not (value_0 <=> value_1)").select("key", F.col("value_0").alias("left"), F.col("value_1").alias("right"))
